import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from playlog.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [None, "", " \n\t ", "it's 'S We'LL re-do 12,5% ½²", "<|endoftext|> a <|startoftext|>b", "aaaaaaaaaaaa xxxxxxxxxxx",
         "İstanbul ΑΣ ΑΣΑ ǅ ﬁ 汉字 русский e\u0301 \u0301x 😀", "a" * 3000, "Long text " * 150_000, "\x1c \x85\xa0\x00"]


@pytest.fixture(scope="module")
def both():
    return bpe.load_tokenizer(PATH), Tokenizer.from_file(PATH)


def test_ids_and_round_trip_against_the_library(spark, both):
    mine, library = both
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, TEXTS[3]])], "doc_id long, text string, ids string")
    rows = bpe.decode_ids(bpe.encode_texts(docs, mine), mine).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == library.decode(want, skip_special_tokens=False)


def test_random_words(both):
    mine, library = both
    rng = random.Random(1)
    texts = ["".join(rng.choices("etaoinshrdlu'é1 ", k=500)) for _ in range(300)]
    ids, n = mine.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(n)[:-1])] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_compatibility_equals_exact_merging(both):
    mine, _ = both
    rng = np.random.default_rng(3)
    inner = np.array([i for t, i in mine.proposed.items() if not t.endswith(bpe.END)])
    last = np.array([i for t, i in mine.proposed.items() if t.endswith(bpe.END)])
    a, b = rng.choice(inner, 3000), rng.choice(last, 3000)
    exact = [mine._merged(mine.strings[x] + mine.strings[y]) == [x, y] for x, y in zip(a, b)]
    assert mine.compatible(a, b).tolist() == exact


def test_no_documents(spark, both):
    assert bpe.token_digests(spark.createDataFrame([], "doc_id long, text string"), both[0]).count() == 0
