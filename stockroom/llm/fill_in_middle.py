"""Fill-in-the-middle transformation: the middle of a text moves to its end, so that a model learns to fill gaps.

Two cuts part a text into prefix, middle and suffix, which marks announce in their new order. All
texts of an Arrow batch are rearranged at once: every part moves by some displacement, a
difference array holds where the displacement changes, its cumulative sum gives each byte its new
place, and one scatter writes the output. Reading back finds the marks and gathers the bytes by
the inverse displacements.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import utf8

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3  # bytes of each mark
PLAIN, PSM, SPM = "plain", "psm", "spm"
# Displacements are summed up for this many bytes at a time, whatever the length of a text.
WINDOW = 1 << 20


def _bytes_and_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts; one more start is the end of the last."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0]:starts[-1]]
    return data, starts - starts[0]


def _as_texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def _displacements(starts: np.ndarray, moves: np.ndarray, total: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places 0 to ``total`` and how far each moves, by windows; ``moves`` hold from ``starts`` (ascending) on."""
    changes = np.diff(moves, prepend=0)
    move = 0
    for low in range(0, total, WINDOW):
        places = np.arange(low, min(low + WINDOW, total))
        steps = np.zeros(len(places), np.int64)
        here = slice(*np.searchsorted(starts, [low, low + len(places)]))
        np.add.at(steps, starts[here] - low, changes[here])
        steps[0] += move
        displaced = np.cumsum(steps)
        move = displaced[-1]
        yield places, displaced


def rearrange(texts: pa.Array, first: np.ndarray, second: np.ndarray, forms: np.ndarray) -> pa.Array:
    """Texts (binary) cut at bytes ``first`` and ``second``, with marks and in the order of their form."""
    data, starts = _bytes_and_ends(texts)
    moved, spm = forms != PLAIN, forms == SPM
    prefix, middle, suffix = first, second - first, np.diff(starts) - second
    new_starts = np.concatenate([[0], np.cumsum(np.diff(starts) + 3 * MARK * moved)])
    at = new_starts[:-1]
    to_prefix = np.where(spm, at + 2 * MARK + suffix, at + MARK)
    to_suffix = np.where(spm, at + MARK, at + 2 * MARK + prefix)
    to_middle = at + 3 * MARK + prefix + suffix
    sources = np.stack([starts[:-1], starts[:-1] + first, starts[:-1] + second], axis=1)
    targets = np.where(moved[:, None], np.stack([to_prefix, to_middle, to_suffix], axis=1), sources + (at - starts[:-1])[:, None])
    out = np.empty(new_starts[-1], np.uint8)
    for places, displaced in _displacements(sources.ravel(), (targets - sources).ravel(), len(data)):
        out[places + displaced] = data[places[0]:places[-1] + 1]
    for mark, part in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        out[part[moved, None] - MARK + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    return _as_texts(out, new_starts)


def restore(outputs: pa.Array, forms: np.ndarray) -> pa.Array:
    """The original texts of rearranged ones (binary), from the marks in them and their form alone."""
    data, starts = _bytes_and_ends(outputs)
    moved = forms != PLAIN
    marks = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]) & np.isin(data[1:-1], [PREFIX[1], SUFFIX[1], MIDDLE[1]]))
    text = np.searchsorted(starts, marks, "right") - 1
    marks = marks[moved[text] & (marks + MARK <= starts[text + 1])].reshape(-1, 3)  # a moved text holds each mark once
    begins = np.repeat(starts[:-1, None], 3, axis=1)  # where the parts begin, in the order of the output
    begins[moved] = marks + MARK
    ends = np.stack([begins[:, 1], begins[:, 2], starts[1:]], axis=1) - np.where(moved, MARK, 0)[:, None] * [1, 1, 0]
    ends[~moved] = np.stack([starts[:-1], starts[:-1], starts[1:]], axis=1)[~moved]
    order = np.where((forms == SPM)[:, None], [1, 2, 0], [0, 2, 1])
    begins, sizes = np.take_along_axis(begins, order, 1), np.take_along_axis(ends - begins, order, 1)
    places = np.concatenate([[0], np.cumsum(sizes.ravel())])
    out = np.empty(places[-1], np.uint8)
    for to, displaced in _displacements(places[:-1], begins.ravel() - places[:-1], len(out)):
        out[to[0]:to[-1] + 1] = data[to + displaced]
    return _as_texts(out, places[::3])


def _draw(key: Column, number: int) -> Column:
    """The ``number``-th group of eight hex digits of the key's digest, as a number."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1,
                   moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``docs`` with ``form``, ``prefix_end``, ``middle_end`` (cuts in code points) and ``rearranged``.

    Columns of these names are replaced. Seed and id draw the cuts and the form: ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix first) or ``plain``, a text left as it is. Texts that are
    empty, null (taken as empty) or hold a mark themselves stay plain. Rows that repeat an id draw
    the same numbers; a null id counts as an empty one.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    draw = [_draw(key, i) for i in range(4)]
    length = F.length(whole).cast("long")
    cuts = [draw[i] % (length + 1) for i in (0, 1)]
    marked = F.contains(whole, F.lit(PREFIX.decode())) | F.contains(whole, F.lit(SUFFIX.decode())) | F.contains(whole, F.lit(MIDDLE.decode()))
    form = (F.when((length == 0) | marked | (draw[2] % 100 >= moved_percent), PLAIN)
            .when(draw[3] % 100 < suffix_first_percent, SPM).otherwise(PSM))

    @F.arrow_udf("string")
    def rearranged(texts: pa.Array, first: pa.Array, second: pa.Array, forms: pa.Array) -> pa.Array:
        return rearrange(texts, first.to_numpy().astype(np.int64), second.to_numpy().astype(np.int64),
                         np.array(forms.to_pylist(), object))

    cut = docs.withColumns({"form": form, "prefix_end": F.least(*cuts), "middle_end": F.greatest(*cuts)})
    bytes_to = lambda end: F.octet_length(F.left(whole, F.col(end).cast("int")))
    return cut.withColumn("rearranged", rearranged(utf8(text), bytes_to("prefix_end"), bytes_to("middle_end"), F.col("form")))


def restored(output: str = "rearranged", form: str = "form") -> Column:
    """The original text of a rearranged one."""

    @F.arrow_udf("string")
    def back(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return restore(outputs, np.array(forms.to_pylist(), object))

    return back(utf8(output), F.col(form))
