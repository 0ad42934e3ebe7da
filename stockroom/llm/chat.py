"""Chat formatting: turn-aligned training windows within a token budget, with a loss mask.

Running token counts place every turn on a line that is cut into stretches of ``budget`` tokens.
A turn within a stretch belongs to that stretch's window, a turn across a cut forms a window of
its own, so a window's new turns exceed the budget only where a single turn does. Each later
window first repeats the conversation's system turn and the last turns of up to ``history``
tokens; repeated text is never under the loss mask, so each assistant text is learnt once.

A turn reads ``<|turn|>role``, a line break, the text and ``<|end|>``. Control strings inside
roles and texts lose their first character to a percent escape, which reading back reverses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
# Start of this template's own marks, and control strings of other widespread templates.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
# Turns are numbered in slices of this many turn numbers.
SLICE_TURNS = 1024
ESCAPES = {"<": "%3C", "[": "%5B", "\n": "%0A"}


def escaped(text):
    """``text`` without control strings; ``unescaped`` gives it back."""
    text = F.replace(text, F.lit("%"), F.lit("%25"))
    for control in CONTROL_STRINGS:
        text = F.replace(text, F.lit(control), F.lit(ESCAPES[control[0]] + control[1:]))
    return text


def unescaped(text):
    for char, code in ESCAPES.items():
        text = F.replace(text, F.lit(code), F.lit(char))
    return F.replace(text, F.lit("%25"), F.lit("%"))


def token_estimate(text):
    """Words and runs of punctuation: what a tokenizer splits a text into before merging."""
    return F.regexp_count(text, F.lit(r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"))


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", budget: int = 2048, history: int = 512) -> DataFrame:
    """Return the windows (``conv_id``, ``window``, ``formatted``, ``repeated``, ``loss``).

    ``window`` orders a conversation's windows (with gaps), ``repeated`` counts the turns at its
    start that earlier windows hold, ``loss`` lists the spans (start, end) of assistant texts to
    learn, in code points of ``formatted``. Turns go by ``turn``, ties by role and text; repeated
    rows are turns of their own; null roles and texts are empty; rows without ``conv_id`` form
    one conversation. ``history`` must not exceed ``budget``.
    """
    if not 0 <= history <= budget or not budget:
        raise ValueError("history must lie between 0 and budget, and budget must be positive")
    # A conversation may hold a third of all turns, so places and token counts run within slices
    # of it; what earlier slices add comes from one row per slice.
    sliced = turns.select(
        F.struct(F.col(conv_id).alias("conv"), F.floor(F.col(turn) / SLICE_TURNS).alias("slice")).alias("part"),
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("tokens", token_estimate(F.col("text")))
    earlier = Window.partitionBy("part.conv").orderBy("part.slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("part").agg(F.count("*").alias("n"), F.sum("tokens").alias("t")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("places_before"),
        F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("tokens_before"))
    in_order = Window.partitionBy("part").orderBy("turn", "role", "text")
    placed = (
        sliced.withColumns({"place": F.row_number().over(in_order),
                            "stop": F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))})
        .join(offsets, "part")
        .withColumns({"conv": F.col("part.conv"), "place": F.expr("place + places_before"),
                      "stop": F.expr("stop + tokens_before")})
        .withColumn("start", F.expr("stop - tokens"))
        .withColumn("stretch", F.expr(f"greatest(stop - 1, start) div {budget}"))
        # Even windows hold the turn that crosses into a stretch, odd ones the turns within it.
        .withColumn("window", F.expr(f"2 * stretch + int(start div {budget} = stretch)"))
        .select("conv", "place", "role", "text", "start", "window"))
    windows = placed.groupBy("conv", "window").agg(F.min("start").alias("opens"), F.min("place").alias("first_place"))

    system = F.expr("place = 1 AND role = 'system'")
    later = placed.alias("t").join(windows.alias("w"), F.expr("t.conv <=> w.conv AND w.first_place > t.place"))
    # History spans at most one stretch, so it serves windows that open in the turn's stretch or the next.
    near = (placed.where(~system).withColumn("serves", F.explode(F.expr(f"sequence(start div {budget}, start div {budget} + 1)")))
            .alias("t").join(windows.withColumn("opens_in", F.expr(f"opens div {budget}")).alias("w"),
                             F.expr("t.conv <=> w.conv AND t.serves = w.opens_in"))
            .where(f"w.window > t.window AND w.opens - t.start <= {history}"))
    columns = ["t.conv", "w.window", "t.place", "t.role", "t.text"]
    repeats = near.select(*columns).unionByName(later.where("t.place = 1 AND t.role = 'system'").select(*columns))
    everything = (placed.select("conv", "window", "place", "role", "text", F.lit(False).alias("again"))
                  .unionByName(repeats.withColumn("again", F.lit(True))))

    head = F.concat(F.lit(TURN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(ESCAPES["\n"])), F.lit("\n"))
    within = Window.partitionBy("conv", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    written = (
        everything.select("conv", "window", "place", "again", F.expr("role = 'assistant' AND NOT again").alias("learnt"),
                          head.alias("head"), escaped(F.col("text")).alias("body"))
        .withColumn("end", F.sum(F.length("head") + F.length("body") + len(END)).over(within) - len(END))
        .withColumn("part", F.struct("place", F.concat("head", "body", F.lit(END)).alias("part"))))
    span = F.struct(F.expr("end - length(body)").alias("start"), "end")
    return written.groupBy("conv", "window").agg(
        F.array_join(F.array_sort(F.collect_list("part"))["part"], "").alias("formatted"),
        F.count_if("again").alias("repeated"),
        F.array_sort(F.collect_list(F.when(F.col("learnt"), span))).alias("loss"),
    ).withColumnRenamed("conv", conv_id)


def read_windows(windows: DataFrame) -> DataFrame:
    """Parse formatted windows: add ``turns`` (role, text), without repeated ones, and ``learnt``, the texts under the mask."""
    parts = F.expr(f"slice(split(formatted, '<[|]end[|]>'), 1 + int(repeated), greatest(0, size(split(formatted, '<[|]end[|]>')) - 1 - int(repeated)))")
    role = lambda part: F.substring_index(part, "\n", 1)

    def turn(part):
        return F.struct(unescaped(F.substr(role(part), F.lit(len(TURN) + 1))).alias("role"),
                        unescaped(F.substr(part, F.length(role(part)) + 2)).alias("text"))

    learnt = F.transform("loss", lambda s: unescaped(F.substr(F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
    return windows.withColumns({"turns": F.transform(parts, turn), "learnt": learnt})


def round_trip(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Format ``turns`` and sum up per conversation what the formatted windows say when read back."""
    windows = read_windows(format_conversations(turns, budget=budget, history=history))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = windows.select("conv_id", F.size("turns").alias("n"), F.length("formatted").alias("chars"),
                           F.struct("window", said.alias("said"), F.array_join("learnt", "").alias("learnt")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                         F.array_sort(F.collect_list("part")).alias("parts"))
    learnt = F.array_join(F.col("parts")["learnt"], "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join(F.col("parts")["said"], ""), 256).alias("turns_sha256"),
                        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                        "formatted_chars")
