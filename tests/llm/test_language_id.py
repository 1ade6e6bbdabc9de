import numpy as np
import pytest

from playlog.llm import language_id

ENGLISH = "the quick brown fox jumps over the lazy dog and then it runs through the wood again with the others "
GERMAN = "der schnelle braune fuchs springt über den faulen hund und läuft dann wieder durch den wald mit den anderen "


def _text(base, i):
    words = base.split()
    return " ".join(words[(i * 7 + k * (i % 5 + 1)) % len(words)] for k in range(60))


@pytest.fixture(scope="module")
def models(spark):
    rows = [(i, _text(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de") for i in range(80)]
    rows += [(100, None, "en"), (101, "", "de"), (102, "no language given", None), (103, "123 !!", "en")]
    return language_id.train_language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_languages_scores_and_rejection(spark, models):
    rows = [(1, _text(ENGLISH, 91)), (2, _text(GERMAN, 93).upper()), (3, None), (4, ""), (5, "12 + 30 = 42"), (1, _text(ENGLISH, 91)),
            (6, "Съешь же ещё этих мягких французских булок да выпей чаю " * 5), (7, "the " * 400_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS score")
    out = language_id.identify_languages(docs, models).collect()
    assert len(out) == len(rows)
    got = {r.doc_id: r for r in out}
    assert (got[1].lang_pred, got[2].lang_pred, got[7].lang_pred) == ("en", "de", "en")
    assert got[1].accepted and got[2].accepted and not got[6].accepted
    assert all((got[i].lang_pred, got[i].score, got[i].accepted) == ("und", 0.0, False) for i in (3, 4, 5))
    assert all(0 <= r.score <= 1 for r in out)


def test_wrong_labels_do_not_lift_the_rejection_limit(spark):
    """Made-up corpus in which one document in a hundred is garbled or not in the language that its label says."""
    rng = np.random.default_rng(1)
    mixed = lambda base: " ".join(rng.choice(base.split(), 60))
    garbled = lambda: " ".join("".join(map(chr, rng.integers(0x430, 0x450, 6))) for _ in range(60))
    russian = "потом иди домой через тёмный лес где живёт старый медведь и никого больше нет"
    finnish = "nopea ruskea kettu hyppää laiskan koiran yli ja juoksee sitten taas metsän läpi muiden kanssa"
    rows = [(i, garbled() if i % 100 == 7 else mixed(ENGLISH if i % 2 else GERMAN), "en" if i % 2 else "de") for i in range(1000)]
    models = language_id.train_language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, mixed((ENGLISH, GERMAN, russian, finnish)[i % 4])) for i in range(40)]
    out = language_id.identify_languages(spark.createDataFrame(new, "doc_id long, text string"), models).collect()
    assert {r.doc_id for r in out if r.accepted} == {i for i, _ in new if i % 4 < 2}


def test_probabilities_sum_to_one(models):
    """After any context the probabilities of all characters add up to 1, unseen ones included."""
    seen = sorted({*ENGLISH, *GERMAN} - {" "}) + [" ", "\u0436"]          # the last stands for all unseen ones
    times = np.array([1] * (len(seen) - 1) + [language_id.ALPHABET - len(seen) + 1])
    for context in ("the", "un ", "xqz"):
        codes = np.array([[*(ord(c) if c != " " else 0 for c in context), 0 if c == " " else ord(c)] for c in seen])
        hashes = [h.ravel() for h in language_id._hashes(codes)]
        p = np.exp(models.log_probabilities(hashes, np.arange(len(seen)) * 4 + 3))
        assert np.allclose(times @ p, 1, atol=1e-3)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    models = language_id.train_language_models(docs)
    assert models is None
    assert language_id.identify_languages(docs, models).count() == 0
