"""Fill-in-the-middle texts against string slicing of each text, and their exact way back."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from stockroom.llm import fill_in_middle as fim
from stockroom.llm.common import prepare


def plain_version(doc_id, text):
    """(form, prefix, middle, output) of one document by slicing."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", a, b, text
    if h[3] % 100 < 20:
        return "spm", a, b, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", a, b, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def made_up_texts():
    rng = random.Random(11)
    # Made-up texts; some hold marks or parts of marks, which a cut may separate.
    odd = [None, "", "x", "é", "😀", "<P>", "a<S>b", "<M", "P><", "S>", "<", ">", "<<P", "P>>", "日本語の文", "\n\t ", "<P<S<M" * 9]
    return odd * 4 + ["".join(rng.choice("<>PSMaé😀 ") for _ in range(rng.randrange(40))) for _ in range(400)] + ["long é" * 60_000]


def test_texts_equal_slicing_and_come_back(spark):
    prepare(spark)
    texts = made_up_texts()
    rows = [(None if i == 5 else i // 2 * 2, t, "kept", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, first string, form int").repartition(3)
    out = fim.fill_in_middle(docs).withColumn("back", fim.restored()).collect()
    assert len(out) == len(rows) and {r.first for r in out} == {"kept"}
    found = sorted(((r.doc_id, r.text, r.form, r.prefix_end, r.middle_end, r.rearranged) for r in out), key=repr)
    assert found == sorted(((i, t, *plain_version(i, t)) for i, t, *_ in rows), key=repr)
    assert all(r.back == (r.text or "") for r in out)
    assert {r.form for r in out} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("window", [1, 7, 1 << 20])
def test_windows_of_any_size_give_the_same_texts(monkeypatch, window):
    monkeypatch.setattr(fim, "WINDOW", window)
    texts = [(t or "").encode() for t in made_up_texts()[:-1]]
    texts = [t for t in texts if not any(m in t for m in (fim.PREFIX, fim.SUFFIX, fim.MIDDLE))]
    rng = np.random.default_rng(3)
    cuts = np.sort([[rng.integers(len(t) + 1), rng.integers(len(t) + 1)] for t in texts], axis=1)
    forms = rng.choice(np.array(["plain", "psm", "spm"], object), len(texts))
    source = pa.array(texts, pa.binary())
    out = fim.rearrange(source.slice(3), cuts[3:, 0], cuts[3:, 1], forms[3:])
    parts = lambda t, a, b: {"plain": t, "psm": b"<P>" + t[:a] + b"<S>" + t[b:] + b"<M>" + t[a:b],
                             "spm": b"<S>" + t[b:] + b"<P>" + t[:a] + b"<M>" + t[a:b]}
    assert out.cast(pa.binary()).to_pylist() == [parts(t, a, b)[f] for t, (a, b), f in zip(texts[3:], cuts[3:], forms[3:])]
    assert fim.restore(out, forms[3:]).cast(pa.binary()).to_pylist() == texts[3:]


def test_an_empty_table_gives_an_empty_result(spark):
    prepare(spark)
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(none).withColumn("back", fim.restored()).collect() == []
