import random
import re

import pytest
from pyspark.sql import functions as F

from playlog.llm import boosting, personal_data

# Made-up personal data in all of these texts.
TEXTS = ["write to jo.do@mail.example.com now", "a@b.c_d@e.f and a@b @c.d x@y.z.", "host 10.0.0.255 or 10.0.0.256 or 1.2.3.4.5.6.7.8",
         "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "+1 (614) 555-8001 and +12 and + 12345678901", "é😀 +49 30 1234567 😀 a@b.de",
         "\u0001jo@example.com\u0002 +1 614 555 8001", None, "", "plain words only", "9" * 5000, "x" * 200_000 + " jo@example.com"]


def _digits(s):
    return re.sub("[^0-9]", "", s)


def _luhn(s):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(s))) % 10 == 0


def _expected(text):
    kinds = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([ -]?[0-9])+", lambda s: 13 <= len(_digits(s)) <= 19 and _luhn(_digits(s))),
             (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15)]
    if len(text or "") > 100_000:          # the plain pattern takes too long on these
        at = text.index("jo@")
        return [(0, at, at + len("jo@example.com"))]
    return [(k, m.start(), m.end()) for k, (p, good) in enumerate(kinds) for m in re.finditer(p, text or "") if good(m[0])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("spans", F.lit("other"))


@pytest.fixture(scope="module")
def model(docs):
    return personal_data.fit_span_model(docs)


def test_certain_spans_and_redaction(docs, model):
    found = personal_data.find_personal_data(docs, model)
    found = found.withColumn("clean", personal_data.redact(F.col("text"), F.col("spans")))
    for r in found.collect():
        assert [tuple(s) for s in r.certain_spans] == _expected(r.text)
        assert set(map(tuple, r.certain_spans)) <= set(map(tuple, r.spans))
        assert (r.clean is None) == (r.text is None)
        if r.doc_id == 0:
            assert r.clean == "write to [EMAIL] now"
        if r.doc_id == 9:
            assert r.clean == r.text


def test_model_adds_other_formats(spark, model):
    rows = [(1, "please call 614-555-8002 today"), (2, "in 1914-1918 and 1939-1945 again"), (3, "order 20170809"),
            (4, "card 4111 1111 1111 1112")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), model)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert got == {1: [(3, 12, 24)], 2: [], 3: [], 4: []}


def test_many_settled_numbers_do_not_loosen_the_limits(spark):
    """Made-up phone numbers with a country code, a few and many."""
    docs = lambda n: spark.range(n).selectExpr("id AS doc_id", "concat('call +1 614 555 ', 1000 + id % 70, ' now') AS text")
    few, many = (personal_data.fit_span_model(docs(n)) for n in (70, 7000))
    assert few.limits == pytest.approx(many.limits)
    rows = [(1, "order 20170809"), (2, "on 2017-08-09 11 they left"), (3, "a sum of 2500000 in all"), (4, "please call 614-555-8002 today")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), many)
    assert {r.doc_id: len(r.spans) for r in found.collect()} == {1: 0, 2: 0, 3: 0, 4: 1}


def test_numbers_in_a_row_are_told_apart(spark, model):
    """Made-up cards, phone numbers and an address."""
    rows = ["cards 4111 1111 1111 1111 5500 0000 0000 0004", "call 614-555-8001 614-555-8002", "phone 1.614.555.8001",
            "tel 0049 30 12345679", "card 4111 1111 1111 1112", "host 10.0.0.256",
            "ask jim (at) example.org today"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), model)
    got = {r.doc_id: [(s.kind, r.text[s.start:s.stop]) for s in r.spans] for r in found.collect()}
    assert got == {0: [(2, "4111 1111 1111 1111"), (2, "5500 0000 0000 0004")], 1: [(3, "614-555-8001"), (3, "614-555-8002")],
                   2: [(3, "1.614.555.8001")], 3: [(3, "0049 30 12345679")], 4: [], 5: [],
                   6: [(0, "jim (at) example.org")]}


def test_plain_numbers_stay(spark, model):
    """Lists and tables, in which only a run that is a card as a whole may be taken for one."""
    rng = random.Random(4)
    rows = [" ".join(map(str, range(first, first + 12))) for first in range(1900, 2000, 10)]
    rows += ["  ".join(str(rng.randrange(1000, 10000)) for _ in range(rng.randrange(6, 15))) for _ in range(100)]
    rows += [" ".join(str(rng.randrange(1000, 10000)) for _ in range(rng.randrange(6, 15))) for _ in range(100)]
    rows += [f"part {rng.randrange(1000, 10000)}-{rng.randrange(1000, 10000)}-{rng.randrange(1000, 10000)}" for _ in range(20)]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = [r.text for r in personal_data.find_personal_data(frame, model).where("size(spans) > size(certain_spans)").collect()]
    assert not found
    told = spark.createDataFrame([(1, "My number is 614-555-8001")], "doc_id long, text string")
    assert personal_data.find_personal_data(told, model).first().spans == [(3, 13, 25)]


def test_trees_learn_an_interaction():
    counts = [((a, b), 100.0, 95.0 if a != b else 5.0) for a in (0, 1) for b in (0, 1)]
    counts[0] = ((0, 0), 110.0, 5.0)
    trees = boosting.fit(counts)
    assert all((boosting.log_odds(trees, x) > 0) == (x[0] != x[1]) for x, _, _ in counts)
    assert boosting.precise_limit([(2.0, 10, 10), (1.0, 10, 9), (0.0, 10, 0)], 0.95) == 1.0
    assert boosting.fit([]) == []


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(empty, personal_data.fit_span_model(empty)).count() == 0
