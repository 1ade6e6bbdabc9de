import random
from hashlib import sha256

import pytest

from playlog.llm import prefix_trie as module
from playlog.llm.prefix_trie import ZFastTrie, fattest, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _plain(conversations):
    """All rows from plain sets of members. ``conversations``: lists of (role, text) by id."""
    members = {}
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    children = {n: [m for m in members if len(m) == len(n) + 1 and m[:-1] == n] for n in members}

    def below(n):
        sums = [below(c) for c in children[n]]
        own = (len(members[n]) - 1) * len(n[-1][1].split()) if n else 0
        return sum(s[0] for s in sums) or 1, own + sum(s[1] for s in sums)

    rows = []
    for n, who in members.items():
        ends = ",".join(str(i) for i in sorted(i for i in who if len(conversations[i]) == len(n)))
        rows.append((min(who), len(n), min(members[n[:-1]]) if n else None, len(who), len(children[n]), *below(n),
                     sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def _made_up(seed, n=300, longest=14):
    """Conversations that branch now and then, with exact copies and prefixes of others."""
    rng, out = random.Random(seed), {}
    for i in range(n):
        start = list(out[rng.choice(list(out))]) if out and rng.random() < 0.8 else []
        start = start[:rng.randrange(len(start) + 1)] if rng.random() < 0.7 else start
        out[i] = start + [(rng.choice("ua"), " ".join("w" * rng.randrange(4))) for _ in range(rng.randrange(longest))]
    return out


def test_fattest():
    for low in range(40):
        for high in range(low + 1, 40):
            assert fattest(low, high) == max(range(low + 1, high + 1), key=lambda d: d & -d)


@pytest.mark.parametrize("batch", [1, 50, 1000])
def test_trie_counts_each_prefix(batch):
    conversations = [(i, [(hash(tuple(t[:d + 1])), d) for d in range(len(t))]) for i, t in _made_up(batch).items() if t]
    trie, want = ZFastTrie(), {}
    for start in range(0, len(conversations), batch):
        now = conversations[start:start + batch]
        for i, path, node in [(i, path, trie.locate((0, (0, 0)), path)) for i, path in now]:
            trie.insert(node, 0, path, [0] * len(path), i)
    for i, path in conversations:
        for d, name in enumerate(path):
            n, least = want.get((d + 1, *name), (0, i))
            want[d + 1, *name] = n + 1, min(least, i)
        # A known path is found at once.
        assert trie.end[trie.locate((0, (0, 0)), path)] == len(path)
    assert {r[:3]: (r[6], r[5]) for r in trie.expanded()} == want


@pytest.mark.parametrize("longest", [4, 40])
def test_equals_plain_sets(spark, longest):
    made = _made_up(longest, longest=longest)
    rows = [(i, d, *turn) for i, turns in made.items() for d, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 AS depth")
    turnless = spark.createDataFrame([(i,) for i, turns in made.items() if not turns], "conv_id long")
    got = prefix_trie(frame.repartition(7), turnless)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect()), key=repr) == _plain(made)


def test_long_conversations_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(module, "PIECE_TURNS", 8)
    made = {i: [("u", f"t {d}") for d in range(50)] + [("a", str(i // 3))] * i for i in range(12)}
    rows = [(i, d, *turn) for i, turns in made.items() for d, turn in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert sorted(map(tuple, prefix_trie(frame).collect()), key=repr) == _plain(made)


def test_odd_rows_and_none(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "u", "a b"), (1, 0, "u", "a b"), (1, None, None, None), (2, 5, "", ""), (None, 0, "u", "x")]
    got = sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, schema)).collect()), key=repr)
    assert got == _plain({1: [("", ""), ("u", "a b"), ("u", "a b")], 2: [("", "")]})
    assert prefix_trie(spark.createDataFrame([], schema)).count() == 0
