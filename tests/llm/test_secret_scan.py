import string

import numpy as np
import pytest

from playlog.llm import secret_scan

# Made-up credentials in all of these texts.
TEXTS = ["token = \"a1b2c3d4e5f6\" and Password:hunter2", "API_KEY=abc12 secret: abcdef", "AKIA" + "Z9" * 8 + " AKIA12",
         "0123456789abcdef01234567 0123456789abcdef0123456", "\u017fecret=abcdef1 é😀 secret=abcdef1", None, "", "nothing here",
         "word " * 100_000 + "token=abcdefgh"]
FOUND = [[(0, 0, 21), (27, 0, 43)], [(14, 0, 28)], [(0, 1, 20)], [(0, 2, 24)], [(18, 0, 32)], [], [], [], [(500_000, 0, 500_014)]]


@pytest.fixture(scope="module")
def trained(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 AS spans")
    return docs, secret_scan.train_network(docs)


def test_certain_finds(trained):
    docs, network = trained
    for r in secret_scan.find_secrets(docs, network).collect():
        assert [tuple(s) for s in r.certain_spans] == FOUND[r.doc_id], r.doc_id
        assert set(map(tuple, r.certain_spans)) <= set(map(tuple, r.spans))


def test_network_on_unseen_examples(trained):
    network = trained[1]
    views, truth = secret_scan.made_up_findings(400, seed=99)
    said = network.scores(views) >= network.limit
    assert said[np.array(truth)].mean() >= 0.9
    assert said[~np.array(truth)].mean() <= 0.05


def test_network_finds_a_key_without_a_name(spark, trained):
    rows = [(1, "and use ghp_9fKx2LmQ7vTz4RbN8sWc1YdE6hJp3GaU0oXi there"), (2, "the file report-final-2019.page and so on")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(
        spark.createDataFrame(rows, "doc_id long, text string"), trained[1]).collect()}
    assert got == {1: [(8, 3, 48)], 2: []}


def test_network_reads_long_candidates_to_their_end(spark, trained):
    """Made-up keys behind paths of any length, and the same paths without them."""
    key, path = "9fKx2LmQ7vTz4RbN8sWc1YdE6hJp3GaU0oXi", "config/production/service/backend/region/north/"
    rows = [(i, f"see {path * 3}"[:4 + 9 * i] + "/" + key + " there") for i in range(1, 15)]
    rows += [(100 + i, f"see {path * i}report-2019.pdf there") for i in range(1, 4)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), trained[1])
    assert {r.doc_id for r in found.where("size(spans) = 1").collect()} == set(range(1, 15))


def test_threshold_keeps_the_recall_below_even_odds():
    network = secret_scan.CharacterNetwork()
    scores = np.append(np.linspace(-3, 1, 100), np.full(50, -2.0))
    secret = np.arange(150) < 100
    network.calibrate(scores, secret, 0.95)
    assert (scores[secret] >= network.limit).mean() >= 0.95 and network.limit < -2
    assert network.precision == pytest.approx(0.66, abs=0.01)


def test_keys_without_a_name_are_not_learned_as_harmless(spark):
    """Made-up keys in forms that no pattern knows, in most documents."""
    rng = np.random.default_rng(3)
    key = lambda n: "".join(rng.choice(list(string.ascii_letters + string.digits), n))
    rows = [(i, f"and use {'ghp_' if i % 2 else 'sk_live_'}{key(36)} there") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.find_secrets(docs, secret_scan.train_network(docs))
    assert found.where("size(spans) = 1").count() >= 0.95 * len(rows)


def test_every_finding_trains_or_tests_the_network(spark):
    """Made-up keys and file names, more than one part holds."""
    rng = np.random.default_rng(8)
    keys = ["".join(rng.choice(list("0123456789abcdef"), 32)) for _ in range(5000)]
    rows = [(i, f"and use {k} there, see report-final-{i}.pdf there") for i, k in enumerate(keys)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    network = secret_scan.train_network(docs, per_part=3000)
    assert network.examples == 2 * len(rows)
    said = lambda texts: network.scores([secret_scan.view(t, 8) for t in texts]) >= network.limit
    assert said([t for _, t in rows]).mean() >= 0.9
    assert said([f"and see report-final-{i}.pdf there" for i in range(5000)]).mean() <= 0.05
    again = secret_scan.train_network(docs.repartition(7), per_part=3000)
    assert again.limit == network.limit and all((a == b).all() for a, b in zip(again.w, network.w))


def test_no_documents(spark, trained):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.find_secrets(empty, secret_scan.train_network(empty)).count() == 0
