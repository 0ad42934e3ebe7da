"""URL filtering: host-suffix and path-prefix expressions joined with rules on short hashes.

A rule is a host, a path and a verdict. It fits a URL whose host is the rule's or a subdomain of
it and whose path starts with the rule's. Each URL is expanded into its host suffixes combined
with its directory prefixes; rules are filed under their own host and directory. Both sides meet
on the first digits of a SHA-256 digest, the full digest and the rest of the rule's path confirm
the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import unused_name

HASH_PREFIX_DIGITS = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(column):
    return F.translate(column, UPPER, UPPER.lower())


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path``; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    extract = lambda group: F.coalesce(F.regexp_extract(F.col(url), parts, group), F.lit(""))
    host, path = lower_ascii(extract(1)), extract(2)
    return pages.withColumns({"host": host, "path": path})


def _slashes(path: str) -> str:
    return f"length({path}) - length(replace({path}, '/', ''))"


def _filed_rules(rules: DataFrame) -> DataFrame:
    """Rules with the digest of host and directory (the path up to its last slash)."""
    known = rules.where("host IS NOT NULL").select(
        lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("verdict").alias("rule_verdict"))
    directory = F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)
    return known.withColumn("rule_digest", F.sha2(F.concat_ws("\n", "rule_host", directory), 256))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (host and path of the deciding rule, or null) and ``verdict``.

    Columns of these names are replaced. The longest fitting rule decides; of equally long ones
    with different verdicts, ``block``. A URL that no rule fits, a null one and one without
    ``://`` get ``otherwise``. Rules without a host are ignored, a null rule path fits every path.
    """
    parts = with_host_and_path(pages.drop("rule", "verdict"), url)
    filed = _filed_rules(rules)
    labels = "size(split(rule_host, '[.]'))"
    most_labels, least_depth, most_depth = filed.selectExpr(
        f"coalesce(max({labels}), 0)", f"coalesce(min({_slashes('rule_path')}), 0)",
        f"coalesce(max({_slashes('rule_path')}), 0)").first()

    # Only expressions as long as some rule can match; the bounds come from the rules themselves.
    suffixes = f"""transform(sequence(greatest(1, size(labels) - {most_labels} + 1), size(labels)),
                             i -> array_join(slice(labels, i, size(labels)), '.'))"""
    deepest = f"least({most_depth}, {_slashes('path')})"
    prefixes = f"""if({deepest} < {least_depth}, array(),
                      transform(sequence({least_depth}, {deepest}),
                                i -> if(i = 0, '', concat(substring_index(path, '/', i), '/'))))"""
    expressions = (
        parts.select("host", "path").distinct()
        .withColumn("labels", F.split("host", "[.]"))
        .select("host", "path", F.explode(F.expr(suffixes)).alias("suffix"))
        .select("host", "path", "suffix", F.explode(F.expr(prefixes)).alias("prefix"))
        .select("host", "path", F.sha2(F.concat_ws("\n", "suffix", "prefix"), 256).alias("digest")))
    short = lambda c: F.substring(c, 1, HASH_PREFIX_DIGITS)
    matched = (
        expressions.withColumn("short", short("digest")).join(filed.withColumn("short", short("rule_digest")), "short")
        .where("digest = rule_digest AND startswith(path, rule_path)"))
    best = unused_name(pages, "best")
    rank = F.struct(F.length("rule_host") + F.length("rule_path"), F.expr("rule_verdict <=> 'block'"), "rule_verdict")
    decided = matched.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict"), rank).alias(best))
    return (parts.join(decided, ["host", "path"], "left")
            .withColumns({"rule": F.col(best)["rule"], "verdict": F.coalesce(F.col(best)["rule_verdict"], F.lit(otherwise))})
            .drop(best))
