"""Benchmark contamination: passages of benchmark items found word for word in documents.

An item is a set of windows of ``window`` consecutive words. A document can only hold a window
whose words it all holds, so one word per window is enough to find candidates: its rarest by
document frequency. Each occurrence of that word fixes where the window would lie; windows that
would reach over the document's ends are ruled out, and the rest meet the benchmark's windows in
a join on their words, which keeps exact matches only.

Tasks hold tables of a fixed size whatever the benchmark's: words and windows are counted and
looked up by hash, and a collision costs a candidate that the join then refuses. Documents stay
where they are; only candidate windows move.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .common import materialize, unused_name, utf8

# Lower-cases A-Z, keeps a-z, 0-9 and every byte of non-ASCII characters, turns the rest into spaces.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
# Words are told apart by this many hash values where only their rarity matters.
BINS = 1 << 18
# Size of the filter that tells which windows the benchmark may hold, 16 MB.
FILTER_BITS = 1 << 27
ROWS_AT_ONCE = 20_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def _bins(words: list[bytes] | set[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.int64, len(words)) % BINS


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _bins_in_use(texts: DataFrame) -> np.ndarray:
    """Which bins the words of ``texts`` fall into; ``texts`` has one binary column."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BINS, bool)
        for batch in batches:
            for text in batch.column(0):
                found[_bins(set(words_of(text.as_py())))] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found))], ["bin"])

    in_use = np.zeros(BINS, bool)
    in_use[texts.mapInArrow(used, "bin long").distinct().toArrow()["bin"].to_numpy()] = True
    return in_use


def _document_frequencies(texts: DataFrame, in_use: np.ndarray) -> np.ndarray:
    """Per bin in use, in how many texts its words occur, added up over the words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BINS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(found, _bins(set(words_of(text.as_py()))), 1)
        held = np.flatnonzero(found * in_use)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], ["bin", "n"])

    counted = texts.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(BINS, np.int64)
    frequency[counted["bin"].to_numpy()] = counted["n"].to_numpy()
    return frequency


def _filter_bit(window: bytes) -> int:
    return xxh64_intdigest(window) % FILTER_BITS


def _windows(items: DataFrame, window: int, frequency: np.ndarray) -> DataFrame:
    """Every window of the items (item, text) with its length, its rarest word's bin and offset, and its filter bit.

    Windows with a word that no document holds are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for item, text in zip(*batch.columns):
                if not (words := words_of(text.as_py())):
                    continue
                length, bins = min(window, len(words)), _bins(words)
                rarest = np.lib.stride_tricks.sliding_window_view(frequency[bins], length).argmin(axis=1)
                for start, offset in enumerate(rarest.tolist()):
                    if frequency[bins[start + offset]]:
                        part = b" ".join(words[start:start + length])
                        yield item.as_py(), part, length, bins[start + offset], offset, _filter_bit(part)

    schema = pa.schema([("item", pa.string()), ("words", pa.binary()), ("length", pa.int32()), ("bin", pa.int32()),
                        ("offset", pa.int32()), ("bit", pa.int32())])
    return items.select("item", "text").mapInArrow(
        lambda batches: _in_batches(cut(batches), schema),
        "item string, words binary, length int, bin int, offset int, bit int").distinct()


@dataclass
class Places:
    """Where windows of the benchmark may lie in a text; its size does not depend on the benchmark's."""
    offsets: dict[int, tuple[np.ndarray, np.ndarray]]  # window length: least and greatest offset of the rarest word, per bin
    filter: np.ndarray

    def candidates(self, words: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
        """Start, end and words of the windows of a text that the benchmark may hold."""
        bins = _bins(words)
        for length, (least, greatest) in self.offsets.items():
            at = np.flatnonzero(greatest[bins] >= 0)
            low, high = least[bins[at]], greatest[bins[at]]
            starts = [at[(low <= offset) & (offset <= high)] - offset for offset in range(high.max(initial=-1) + 1)]
            starts = np.unique(np.concatenate([at[:0], *starts]))
            for start in starts[(starts >= 0) & (starts + length <= len(words))].tolist():
                part = b" ".join(words[start:start + length])
                bit = _filter_bit(part)
                if self.filter[bit >> 3] >> (bit & 7) & 1:
                    yield start, start + length, part


def _places(windows: DataFrame) -> Places:
    offsets = {}
    ranges = windows.groupBy("length", "bin").agg(F.min("offset").alias("least"), F.max("offset").alias("greatest")).toArrow()
    lengths, bins, least, greatest = (ranges[c].to_numpy() for c in ("length", "bin", "least", "greatest"))
    for length in np.unique(lengths).tolist():
        these = lengths == length
        offsets[length] = np.zeros(BINS, np.int16), np.full(BINS, -1, np.int16)
        offsets[length][0][bins[these]], offsets[length][1][bins[these]] = least[these], greatest[these]
    octets = windows.groupBy(F.expr("bit >> 3").alias("at")).agg(F.expr("bit_or(1 << (bit & 7))").alias("bits")).toArrow()
    held = np.zeros(FILTER_BITS >> 3, np.uint8)
    held[octets["at"].to_numpy()] = octets["bits"].to_numpy()
    return Places(offsets, held)


def _spans(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Per text (key, text) that holds windows, its key and ``spans``: array of (item_id, start, end), merged per item."""
    places = _places(windows)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for key, text in zip(*batch.columns):
                for start, end, part in places.candidates(words_of(text.as_py())):
                    yield key.as_py(), start, end, part

    schema = pa.schema([("key", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("words", pa.binary())])
    candidates = texts.mapInArrow(lambda batches: _in_batches(find(batches), schema), "key string, start int, end int, words binary")
    # Copies of a text have one key and count once from here on.
    hits = candidates.join(windows.select("words", "item"), "words").select("key", "item", "start", "end").distinct()
    in_order = Window.partitionBy("key", "item").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = hits.withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1)).withColumn("span", F.sum("opens").over(in_order))
    merged = apart.groupBy("key", "item", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct(F.col("item").alias("item_id"), "start", "end"))).alias("spans"))


def _digest(text: str):
    return F.sha2(utf8(text), 256)


def _found_spans(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str, window: int) -> DataFrame:
    """Written table of the texts (``key``, their digest) that hold windows of the items, with their ``spans``."""
    wanted = items.select(F.col(item_id).cast("string").alias("item"), utf8(item_text).alias("text")).distinct()
    frequency = _document_frequencies(docs.select(utf8(text)), _bins_in_use(wanted.select("text")))
    windows = materialize(_windows(wanted, window, frequency), "benchmark_windows")
    # Written, so that joins with the documents know how few they are and leave the documents in place.
    return materialize(_spans(docs.select(_digest(text).alias("key"), utf8(text).alias("text")), windows), "benchmark_spans")


def without_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                               item_text: str = "text", window: int = 10) -> DataFrame:
    """The rows of ``docs`` that ``with_benchmark_spans`` finds no span in.

    Only short digests of the texts with spans are joined with the documents.
    """
    short, key = lambda digest: F.unhex(F.substring(digest, 1, 32)), unused_name(docs, "found_text")  # 128 bits
    spans = _found_spans(docs, items, text, item_id, item_text, window)
    found = materialize(spans.select(short("key").alias(key)), "texts_with_spans")
    return docs.join(found, short(_digest(text)) == F.col(key), "left_anti")


def with_benchmark_spans(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                         item_text: str = "text", window: int = 10) -> DataFrame:
    """``docs`` with ``n_words`` and ``benchmark_spans``, an array of (item_id string, start, end) in words.

    Columns of these names are replaced. A span is covered by windows of one item. Items of fewer
    words than a window are one window; null texts and texts without words hold nothing and match nothing; an item id
    may repeat, its texts then count as one item. Spans of items without id have a null ``item_id``.
    """
    spans = _found_spans(docs, items, text, item_id, item_text, window)

    @F.arrow_udf("int")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([len(words_of(t.as_py())) for t in texts], pa.int32())

    key, found = unused_name(docs, "text_digest"), unused_name(docs, "found_spans")
    return (docs.withColumns({"n_words": counted(utf8(text)), key: _digest(text)})
            .join(spans.select(F.col("key").alias(key), F.col("spans").alias(found)), key, "left")
            .withColumn("benchmark_spans", F.coalesce(found, F.expr("cast(array() as array<struct<item_id: string, start: int, end: int>>)")))
            .drop(key, found))


def covered_words(spans: str):
    """Number of words that any of the spans covers."""
    return F.expr(f"""aggregate(array_sort(transform({spans}, s -> struct(s.start, s.end))), struct(0 as n, 0 as upto),
        (a, s) -> struct(a.n + greatest(0, s.end - greatest(s.start, a.upto)) as n, greatest(a.upto, s.end) as upto),
        a -> bigint(a.n))""")
