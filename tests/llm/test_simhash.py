import random

import xxhash

from playlog.llm import simhash


def _fingerprint(text, shingle=3):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, distance):
    root = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= distance and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_documents_against_all_pairs(spark):
    rng = random.Random(2)
    words = [f"Word{i}" for i in range(300)]
    rows = [(1000, None), (1001, ""), (1002, " \n\t"), (1003, "one"), (1004, "one two"), (1005, "É é\u00a0x y z")]
    for i in range(40):
        text = rng.choices(words, k=400)
        rows += [(i, " ".join(text)), (i + 100, "  ".join(text).lower())]
        text[rng.randrange(400)] = "changed"
        rows.append((i + 200, "\n".join(text)))
    rows.append(rows[10])
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS component_id", "2 AS fingerprint")
    got = simhash.near_duplicates(docs).collect()
    want = {k: _fingerprint(t) for k, t in rows}
    root = _groups(want, 3)
    assert len(got) == len(rows)
    assert all(r.fingerprint % (1 << 64) == want[r.doc_id] and r.component_id == root[r.doc_id] for r in got)
    assert root[1000] == root[1001] == root[1002] == 1000


def test_chains_of_links(spark):
    """Fingerprints three bits apart from the next form one group from end to end."""
    value, chain = 0x0123456789ABCDEF, []
    for i in range(20):
        chain.append(value)
        value ^= 0b111 << (3 * i)
    others = [0xF0F0F0F0F0F0F0F0, 0xF0F0F0F0F0F0F0FF]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v),) for v in chain + others], "fingerprint long")
    found = {r.node: r.root for r in simhash.components(simhash.links(prints)).collect()}
    assert {found[signed(v)] for v in chain} == {min(map(signed, chain))}
    assert not any(signed(v) in found for v in others)


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
