from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from playlog.llm.manifest import folded_root, manifest, proof_digest, row_digest


def _h(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(leaves, arity):
    """The root over ``leaves`` and each one's siblings, level by level."""
    proofs, nodes = [""] * len(leaves), [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + arity] for i in range(0, len(nodes), arity)]
        for run in runs:
            for own in run:
                for i in own[1]:
                    proofs[i] += "".join(d for d, under in run if under is not own[1])
        nodes = [(_h("".join(d for d, _ in run)), [i for _, under in run for i in under]) for run in runs]
    return nodes[0][0], proofs


def _expected(rows, arity):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    own = {}
    for g in order:
        leaves = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        own[g] = ([_leaf(r) for r in leaves], *_tree([_leaf(r) for r in leaves], arity))
    root, above = _tree([own[g][1] for g in order], arity)
    return sorted((leaf, own[g][1], root, _h(proof + up)) for g, up in zip(order, above)
                  for leaf, proof in zip(own[g][0], own[g][2]))


@pytest.mark.parametrize("arity", [2, 8])
def test_every_proof_matches_a_plain_tree(spark, arity):
    sizes = {None: 1, "en": 131, "é": 8, "de": 9, "z": 65, "": 2}
    rows = [(i * 7 % 1000, g, f"text {i} é" * (i % 3) if i % 11 else None) for g, n in sizes.items() for i in range(n)]
    rows += [(None, "en", "no id"), (3, "en", "same id"), (3, "en", "same id"), (3, "en", "another")]
    frame = spark.createDataFrame(rows, "id int, lang string, text string").repartition(5)
    leaves = frame.withColumn("leaf", row_digest(F.col("id"), F.col("lang"), F.col("text"))).withColumn("tree", F.lit(1))
    got = manifest(leaves, "id", "lang", arity=arity)
    assert got.columns == ["id", "lang", "text", "leaf", "tree", "subroot", "root", "path"]
    path = F.col("path")
    got = got.select("leaf", "subroot", "root", proof_digest(path), folded_root(F.col("leaf"), path).alias("same"),
                     folded_root(F.sha2(F.lit("x"), 256), path).alias("other")).collect()
    assert sorted(tuple(r)[:4] for r in got) == _expected(rows, arity)
    assert all(r.same == r.root != r.other for r in got)


def test_one_row_and_none(spark):
    schema = "id int, lang string, leaf string"
    one = manifest(spark.createDataFrame([(1, None, _h("a"))], schema), "id", "lang").first()
    assert (one.subroot, one.root, one.path) == (_h("a"), _h("a"), [])
    assert manifest(spark.createDataFrame([], schema), "id", "lang").count() == 0
