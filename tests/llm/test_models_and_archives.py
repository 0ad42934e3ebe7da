"""Learnt models on held-out rows, personal data, archives and the pipeline. All texts are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockroom.llm import archives, language, personal_data, toxicity
from stockroom.llm.common import prepare

SYLLABLES = {"aa": "tha ing er on st ".split(), "bb": "oui eau la ré que".split(), "cc": "sch ung ei ß ü".split()}


@pytest.fixture(autouse=True)
def prepared(spark):
    prepare(spark)


def invented(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(invented(rng, lang), lang) for lang in SYLLABLES for _ in range(60)] + [(None, "aa"), ("x", None)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    unseen = [(invented(rng, lang), lang) for lang in SYLLABLES for _ in range(30)] + [(t, "und") for t in (None, "", "12 - ²", "\n")]
    found = language.with_language(spark.createDataFrame(unseen, "text string, lang string"), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= len(found) - 2
    assert all(0 <= r.lang_score <= 1 and (r.lang != "und" or r.lang_pred == "und") for r in found)
    nothing = language.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert nothing.predict("some text") == ("und", 0.0)


def test_ngrams_do_not_depend_on_the_stretch(monkeypatch):
    text = invented(random.Random(4), "bb", 60)
    whole = [x.tolist() for x in language.ngram_counts(text)]
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 7)
    assert [x.tolist() for x in language.ngram_counts(text)] == whole


def test_maximal_segments_equal_a_recursive_search():
    import numpy as np

    def search(scores, at=0):
        best = max(((sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, a, b = best
        return search(scores[:a], at) + [(at + a, at + b)] + search(scores[b:], at + b)

    rng = random.Random(6)
    for _ in range(150):
        scores = [rng.choice([-5.13, -2.07, -1.019, 1.003, 2.0107, 4.0211]) * (1 + rng.random() / 50) for _ in range(rng.randrange(14))]
        assert [s[:2] for s in toxicity.maximal_segments(np.array(scores))] == search(scores)


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(1, "some text", None), (2, "你好", None), (3, "12 - ²", None), (4, "", None), (5, None, None), (None, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, None}


def test_toxic_passages_of_unseen_texts(spark):
    rng = random.Random(2)

    def rows(first, n):
        for i in range(first, first + n):
            words = invented(rng, rng.choice(list(SYLLABLES)), 60).split()
            if i % 4 == 0:
                at = rng.randrange(50)
                words[at:at] = rng.choices(["nastyword", "vileword", "foulwording"], k=5)
            yield i, " ".join(words), int(i % 4 == 0)

    table = lambda data: spark.createDataFrame(data, "doc_id long, text string, toxic int")
    seen = table(list(rows(0, 400)))
    model = toxicity.learn_toxicity(seen.drop("toxic"), seen.drop("text"))
    unseen = table([*rows(400, 100), (900, None, 0), (901, "", 0)])
    found = toxicity.with_toxicity(unseen, model).collect()
    assert all((r.toxicity >= 0.7) == bool(r.toxic) for r in found)
    assert all(bool(r.toxic_passages) for r in found if r.toxic)
    clean = toxicity.learn_toxicity(seen.drop("toxic"), seen.drop("text").where("toxic = 0"))
    assert clean.probability(clean.evidence(b"nastyword")) < 0.1


@pytest.mark.parametrize("letters, parted, abuse", [
    ("的一是不了人我在有他这中大来上个国和也子", "", "坏话骂人"),
    ("กขคงจฉชซญดตถทนบปผพฟม", "", "หยาบคาย"),
    ("абвгдежзиклмнопрстуф", " ", "простофиля"),
])
def test_toxic_words_are_found_anywhere_in_any_script(spark, letters, parted, abuse):
    # Texts of made-up words; one word stands for abuse, late in every fourth text.
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices(letters, k=4)) for _ in range(60)]
    rows = []
    for i in range(300):
        words = rng.choices(vocabulary, k=30) + (["прости"] if parted and i % 4 else [])
        words[20:20] = [abuse] * 3 if i % 4 == 0 else []
        rows.append((i, parted.join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = table.where("doc_id < 200")
    model = toxicity.learn_toxicity(seen.drop("toxic"), seen.drop("text"))
    found = toxicity.with_toxicity(table.where("doc_id >= 200"), model).collect()
    assert all((r.toxicity >= 0.7) == bool(r.toxic) for r in found)
    for r in found:
        tokens = b" ".join(t for p in r.toxic_passages for t in toxicity.split_tokens(r.text.encode())[p.start:p.end]).decode()
        assert not r.toxic or abuse[:2] in tokens


def test_tokens_cover_runs_without_spaces():
    split = lambda text: [t.decode() for t in toxicity.split_tokens(text.encode())]
    assert split("Ein «Wort», 你好世界。ПРИВЕТ กขคง 我") == ["ein", "wort", "你好", "好世", "世界", "привет", "กขค", "ขคง", "我"]


def test_personal_data_follows_the_patterns(spark):
    rng = random.Random(3)
    parts = ["a.b@x.org", "_d@e.f", "@", "1.2.3.4", "999.1.1.1", ".5", "4539 1488 0343 6467", "+1 (555) 010-0199", "+", " ", "-", "12", "text", "(", "é"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(400)] + ["1" * 6000, "0" * 5000 + ".1.1.1", "x" * 50_000 + "@", "", None]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
             "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}
    digits = lambda s: re.sub("[^0-9]", "", s)
    fits = {"email": lambda s: True, "ip": lambda s: all(int(p.lstrip("0")[:4] or 0) < 256 for p in s.split(".")),
            "card": lambda s: 16 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s)), "phone": lambda s: 8 <= len(digits(s)) <= 15}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.with_personal_data(docs, personal_data.learn_candidates(docs)).withColumn("masked", personal_data.masked()).collect()
    for r in found:
        text = r.text or ""
        slow = len(text) > 10_000  # the plain pattern takes quadratic time
        expected = [(k, *m.span()) for k, p in plain.items() if not slow for m in re.finditer(p, text) if fits[k](m.group())]
        assert [(s.kind, s.start, s.end) for s in r.personal_data if s.base] == expected
        assert r.text is None and r.masked is None or ("a.b@x.org" not in r.masked)


def test_archives_convert_and_read_back(spark):
    def arc(version, records):
        more = "" if version == 1 else "200 - - 0 f.arc "
        fields = "1 0 Made Up\nURL\n" if version == 1 else "2 0 Made Up\nURL\n"
        line = lambda url, date, body: f"{url} 192.0.2.1 {date} text/html {more}{len(body)}\n".encode() + body + b"\n"
        return line("filedesc://f.arc", "19960101", fields.encode()) + b"".join(line(*r) for r in records)

    page = lambda body: b"HTTP/1.0 200 OK\r\nX: y\r\n\r\n" + body
    odd = b"\x00\xff\r\n\r\nWARC/1.1\r\n\n"
    files = [("a", arc(1, [("http://x/a b", "19970203040506", page(odd)), ("http://x/2", "1998", page(b"")), ("dns:x", "1999", b"plain")])),
             ("b", arc(2, [("http://y/", "19970101", page(odd)), ("http://y/3", "1997", page(b""))])), ("c", None), ("d", b"")]
    folder = archives.convert_archives(spark.createDataFrame(files, "name string, content binary"))
    with archives.one_archive_per_batch(spark):
        found = {r.url: r for r in archives.read_archives(spark, folder).where("record_type <> 'warcinfo'").collect()}
    assert len(found) == 5
    first, again = found["http://y/"], found["http://x/a b"]
    assert (first.record_type, bytes(first.payload), first.captured) == ("response", odd, "1997-01-01T00:00:00Z")
    assert (again.record_type, again.payload, again.refers_to, again.payload_digest) == ("revisit", None, first.record_id, first.payload_digest)
    assert found["http://x/2"].record_type == found["http://y/3"].record_type == "response"
    assert (found["dns:x"].record_type, bytes(found["dns:x"].payload)) == ("resource", b"plain")
    with pytest.raises(Exception, match="cut off"):
        archives.convert_archives(spark.createDataFrame([("e", arc(1, [("u", "1997", page(odd))])[:-9])], "name string, content binary"))


def test_pipeline_keeps_clean_documents(spark, data_root):
    left = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert 0.8 * docs.select("text").distinct().count() <= left.count() <= docs.count()
    assert left.where(~F.col("exact")).count() == 0
    assert left.join(docs, "doc_id").count() == left.count()


def test_looser_numbers_never_overlap_exact_spans():
    rng = random.Random(9)
    parts = ["+49 30 1234567", "555-010-2030", "10.0.0.1", "4111 1111 1111 1111", "1234567@x.org", " ", "-", "7", " and "]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=12))
        base, loose = personal_data.spans_of(text)
        every = [m.span() for s in personal_data.NUMERIC.finditer(text) if s.end() - s.start() >= 7
                 for m in personal_data.LOOSE_NUMBER.finditer(text, *s.span())]
        assert [s[1:] for s in loose] == [(a, b) for a, b in every if not any(a < end and start < b for _, start, end in base)]


def test_overlapping_spans_are_masked_once():
    spans = [{"start": 6, "end": 9, "kind": "ip"}, {"start": 2, "end": 7, "kind": "phone"}, {"start": 10, "end": 11, "kind": "card"}]
    assert personal_data.mask("a 12345678 x", spans) == "a [PHONE]8[CARD]x"
