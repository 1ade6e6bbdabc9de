import random
import re
from collections import Counter

import pytest

from playlog.llm import quality


def _measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    n = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\x0c")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_measures(spark):
    texts = [None, "", " \n \t", "one two three four five", "a b c d e f a b c d e", "a a a a a a a", "x # y\nx # y\n\nx # y \n$<>",
             "é\u00a0😀 ß\x0bz", "p q r s t u v w\n" * 3000, "a b c d e " * 2 + "z " + "b c d e a"]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS n_words")
    got = quality.text_measures(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(r.text), r.doc_id


def test_common_lines_deplete_all_documents_but_the_first(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    rows = [(i, "Copyright 2020, all  rights reserved here", "a") for i in range(4)]
    rows += [(10 + i, f"Copyright {i}, all rights reserved here\n{own(i)}\n{own(i + 50)}", "a") for i in range(3)]
    rows += [(20, "copyright 1, all rights reserved here\n" * 2, "b"), (21, own(9), None), (22, None, None), (23, "few words", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in quality.judge_quality(docs, share=0.5).collect()}
    assert {k: r.removed for k, r in got.items() if r.removed} == {1: 6, 2: 6, 3: 6, 10: 6, 11: 6, 12: 6}
    assert {k for k, r in got.items() if r.kept} == {10, 11, 12, 21}
    assert {k for k, r in got.items() if r.base_failed} == {0, 1, 2, 3, 20, 22, 23}


def test_repeated_rows_lose_their_common_lines_once(spark):
    own = lambda i: " ".join("abcd"[i] * k for k in range(1, 13))
    rows = [(i, f"all rights reserved by the {i} owners here\n{own(i)}", "a") for i in range(4)]
    docs = spark.createDataFrame(rows + rows[2:3] * 3, "doc_id long, text string, source string")
    got = quality.judge_quality(docs, share=0.5).collect()
    assert sorted((r.doc_id, r.removed, r.kept) for r in got) == [(0, 0, True), (1, 8, True), *[(2, 8, True)] * 4, (3, 8, True)]


@pytest.mark.parametrize("size", [40, 80, 4000])
def test_verdicts_do_not_depend_on_the_number_of_documents(spark, size):
    name = lambda i: "".join(chr(97 + i // 26 ** d % 26) for d in range(3))
    own = lambda i: " ".join(name(i) + "v" * k for k in range(12))
    line = {0: "we use " + " ".join("x" * k for k in range(1, 43)) + "\n", 1: "all rights are reserved by their owners\n"}
    docs = spark.createDataFrame([(i, line.get(i % 10, "") + own(i), "a") for i in range(size)], "doc_id long, text string, source string")
    got = quality.judge_quality(docs).collect()
    assert Counter((r.removed, r.kept) for r in got) == {
        (0, True): size - size // 5 + 2, (44, False): size // 10 - 1, (7, True): size // 10 - 1}


def test_removed_words_equal_a_plain_count(spark):
    rng = random.Random(2)
    lines = ["Page 1 of 9", "page  22 of 9", "home | about", "", " \t", "read more", "é ü", *(f"only {chr(97 + k)} here" for k in range(26))]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(9))), rng.choice(["a", "a", "b", None])) for i in range(200)]
    plain = lambda x: re.sub("[ \t]+", " ", re.sub("[0-9]+", "0", x)).strip(" ").lower()
    where, size = {}, Counter(source for _, _, source in rows)
    for i, text, source in rows:
        for x in text.split("\n"):
            if x.strip():
                where.setdefault((source, plain(x)), set()).add(i)
    want = {i: sum(len(x.split()) for x in text.split("\n") if x.strip() and i != min(own := where[source, plain(x)])
                   and len(own) >= 3 and len(own) > 0.1 * size[source]) for i, text, source in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: r.removed for r in quality.removed_words(docs, share=0.1).collect()} == {i: n for i, n in want.items() if n}


def test_no_documents(spark):
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
