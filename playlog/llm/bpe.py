"""BPE encoding and decoding of whole texts, for tokenizer files that lower-case words and mark
their ends.

Greedy longest match proposes the tokens of a new word. The proposal is right if no pair of
neighbouring tokens would have merged across their border at any time, which is checked for all
pairs of many words at once. Only words that fail go through the exact merges. Each worker keeps
the tokens of recent words.
"""

from __future__ import annotations

import re
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlog.llm.common import table

END = "</w>"
NEVER = np.int64(1 << 40)
# Texts of these characters are split here; texts with others are split by the library.
WORDS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[A-Za-zªµºÀ-ÖØ-öø-ſ]+|[0-9²³¹¼-¾]|[^\\t-\\r \x85\xa0A-Za-zªµºÀ-ÖØ-öø-ſ0-9²³¹¼-¾]+")
_OTHER = re.compile("[^\\x00-ſ]")
_CACHE = 400_000          # words that a worker keeps
_GROUP = 1 << 20          # characters that are encoded together


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordBpe:
    """The tables of one tokenizer file, and the words encoded so far."""

    def __init__(self, definition: str):
        import json

        self.definition = definition
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        if spec["model"].get("end_of_word_suffix") != END:
            raise ValueError(f"the tokenizer does not mark word ends with {END}")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = vocab
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.strings = np.full(size, "", object)
        for text, i in chain(vocab.items(), self.special.items()):
            self.strings[i] = text
        self.ranks = {}
        self.left, self.right = np.arange(size), np.arange(size)
        self.made = np.full(size, -1, np.int64)
        for rank, pair in enumerate(merges):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            whole = vocab[a + b]
            self.ranks[vocab[a], vocab[b]] = (rank, whole)
            self.left[whole], self.right[whole], self.made[whole] = vocab[a], vocab[b], rank
        pairs = np.array([a * size + b for a, b in self.ranks], np.int64)
        order = pairs.argsort()
        self.size, self.pair_keys = size, pairs[order]
        self.pair_ranks, self.pair_wholes = np.array([*self.ranks.values()], np.int64)[order].T.copy()
        # Tokens that the merges never produce from their own text are never proposed.
        self.proposed = {t: i for t, i in vocab.items() if self._merged(t) == [i]}
        self.longest: dict[str, int] = {}       # by the first two characters
        for t in self.proposed:
            self.longest[t[:2]] = max(len(t.removesuffix(END)), self.longest.get(t[:2], 0))
        self.start()

    def start(self) -> None:
        self.forget()
        self.library = Tokenizer.from_str(self.definition)
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        byte = [*range(33, 127), *range(161, 173), *range(174, 256)]
        spare = iter(range(256, 512))       # bytes that do not print are written as these characters
        self.printed = {b: b if b in byte else next(spare) for b in range(256)}

    def forget(self) -> None:
        """Start with the special tokens as the only known words."""
        self.words = _Numbers((t, k) for k, t in enumerate(self.special))
        self.flat = np.array([*self.special.values()], np.int32)      # tokens of all known words
        self.first, self.count = np.arange(len(self.flat)), np.ones(len(self.flat), np.int64)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("library", "words", "first", "count", "flat", "cut", "printed")}

    def __setstate__(self, state):
        self.__dict__ |= state
        self.start()

    def _merged(self, text: str) -> list[int]:
        """Exact merges, lowest rank and leftmost first, of a word in printed bytes with its end mark."""
        body = text.removesuffix(END)
        if not body or any(c not in self.ids for c in body):
            return [self.ids[text]] if text in self.ids else []
        ids = [self.ids[c] for c in body]
        if text != body:
            ids[-1] = self.ids[body[-1] + END]
        while len(ids) > 1:
            rank, whole, at = min((*self.ranks.get(p, (NEVER, -1)), i) for i, p in enumerate(zip(ids, ids[1:])))
            if rank == NEVER:
                break
            ids[at:at + 2] = [whole]
        return ids

    def _greedy(self, text: str) -> list[int]:
        """Longest match from left to right; the last token takes the end mark."""
        out, at, n, known, longest = [], 0, len(text), self.proposed.get, self.longest.get
        while at < n:
            most = longest(text[at:at + 2], 1)
            if n - at <= most and (i := known(text[at:] + END)) is not None:
                out.append(i)
                return out
            for stop in range(min(n - 1, at + most), at, -1):
                if (i := known(text[at:stop])) is not None:
                    out.append(i)
                    at = stop
                    break
            else:
                if n - at > 1 or (i := known(text[at:] + END)) is None:
                    return []
                out.append(i)
                return out
        return out

    def _ranks_of(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of each pair, NEVER if there is none, and its place in the merge tables."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER), at

    def merge(self, texts: list[str]) -> list[list[int]]:
        """Exact merges of many words at once: in each round every word makes its earliest one."""
        n = np.fromiter(map(len, texts), np.int64, len(texts))
        base = np.fromiter(chain.from_iterable([*(self.ids[c] for c in t[:-1]), self.ids[t[-1] + END]] for t in texts),
                           np.int64, int(n.sum()))
        done: list[list[int]] = [[]] * len(texts)
        word = np.repeat(np.arange(len(texts)), n)
        ranks, at = self._ranks_of(base, np.append(base[1:], 0))
        ranks[np.append(word[1:] != word[:-1], True)] = NEVER
        while len(base):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(word)))
            for k in np.flatnonzero(least == NEVER):
                done[word[starts[k]]] = base[starts[k]:starts[k] + sizes[k]].tolist()
            hit = np.flatnonzero((ranks == np.repeat(least, sizes)) & (ranks < NEVER))
            hit = hit[np.append(True, word[hit[1:]] != word[hit[:-1]])] if len(hit) else hit
            base[hit] = self.pair_wholes[at[hit]]
            keep = np.repeat(least < NEVER, sizes)
            keep[hit + 1] = False
            moved = np.cumsum(keep)[hit] - 1
            base, word, ranks, at = base[keep], word[keep], ranks[keep], at[keep]
            for changed in (moved, moved[moved > 0] - 1):
                inner = changed[changed < len(base) - 1]
                ranks[changed] = NEVER
                inner = inner[word[inner] == word[inner + 1]]
                ranks[inner], at[inner] = self._ranks_of(base[inner], base[inner + 1])
        return done

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of neighbouring tokens whether the merges leave the border between them.

        Undoes the merges beside the border from the last to the first. The border fails if the two
        tokens then beside it merge earlier than the merge just undone; of equal merges the left comes first.
        """
        good = np.ones(len(a), bool)
        open_ = np.arange(len(a))
        a, b, until = a.copy(), b.copy(), np.full(len(a), 2 * NEVER)
        while len(open_):
            merges = 2 * self._ranks_of(a, b)[0] < until
            good[open_[merges]] = False
            ra, rb = self.made[a], self.made[b]
            go = ~merges & ((ra >= 0) | (rb >= 0))
            by_left = ra > rb
            until = np.where(by_left, 2 * ra, 2 * rb + 1)[go]
            a, b = np.where(by_left, self.right[a], a)[go], np.where(by_left, b, self.left[b])[go]
            open_ = open_[go]
        return good

    def learn(self, words: list[str]) -> None:
        """Encode the words that were numbered last."""
        texts = [w.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.printed) for w in words]
        tokens = [self._greedy(t) for t in texts]
        n = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter(chain.from_iterable(tokens), np.int64, int(n.sum()))
        owner = np.repeat(np.arange(len(n)), n)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        failed = n == 0
        failed[owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]] = True
        wrong = np.flatnonzero(failed)
        for i, ids in zip(wrong, self.merge([texts[i] for i in wrong]) if len(wrong) else []):
            tokens[i] = ids
        n = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.first = np.append(self.first, len(self.flat) + np.cumsum(n) - n)
        self.count = np.append(self.count, n)
        self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(tokens), np.int32, int(n.sum())))

    def split(self, text: str) -> list[str]:
        """The words of a text, and special tokens as they stand."""
        if self.cut and any(s in text for s in self.special):
            parts = self.cut.split(text)
            return list(chain.from_iterable([p] if p in self.special else self.split(p) for p in parts))
        if _OTHER.search(text) is None:
            return WORDS.findall(text.lower())
        plain = self.library.normalizer.normalize_str(text)
        return [plain[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of whole texts, one after the other, and how many each text has; null counts as empty."""
        out, count = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
        owners, group, size = [], [], 0
        for i, text in enumerate(texts):
            for part in _parts(text or ""):
                words = self.split(part)
                owners.append((i, len(words)))
                group.append(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))
                size += len(part)
                if size >= _GROUP:
                    out.append(self._encode(owners, group, count))
                    owners, group, size = [], [], 0
        if group:
            out.append(self._encode(owners, group, count))
        return np.concatenate(out), count

    def _encode(self, owners: list[tuple[int, int]], group: list[np.ndarray], count: np.ndarray) -> np.ndarray:
        known = len(self.first)
        if len(self.words) > known:
            self.learn(list(islice(reversed(self.words), len(self.words) - known))[::-1])
        words = np.concatenate(group)
        n = self.count[words]
        np.add.at(count, np.repeat(*np.array(owners).T), n)
        at = np.repeat(self.first[words] - np.cumsum(n) + n, n) + np.arange(n.sum())
        ids = self.flat[at]
        if len(self.words) > _CACHE:
            self.forget()
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings with blanks between, as the tokenizer file has no decoder."""
        return " ".join(self.strings[ids].tolist())


def _parts(text: str):
    """A text in parts of about _GROUP characters that end at a blank, which no word spans."""
    at = 0
    while len(text) - at > _GROUP:
        stop = text.find(" ", at + _GROUP)
        if stop < 0:
            break
        yield text[at:stop]
        at = stop
    yield text[at:]


def load_tokenizer(path: str) -> WordBpe:
    with open(path, encoding="utf-8") as f:
        return WordBpe(f.read())


def _slices(batch: pa.RecordBatch, column: str, most: int):
    """A batch in slices whose ``column`` holds about ``most`` characters or items."""
    length = pc.utf8_length if pa.types.is_string(batch[column].type) else pc.list_value_length
    sizes = pc.fill_null(length(batch[column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes.astype(np.int64)) // most
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _fields(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema.fields)


def encode_texts(docs: DataFrame, tokenizer: WordBpe, text: str = "text") -> DataFrame:
    """``docs`` with the token ids of the text in ``ids``; null texts have none. An ``ids`` column is replaced."""
    docs = docs.drop("ids")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches):
        for whole in batches:
            for b in _slices(whole, text, 4 * _GROUP):
                ids, n = shared.value.encode(b[text].to_pylist())
                offsets = np.concatenate(([0], np.cumsum(n))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.ListArray.from_arrays(offsets, ids)],
                                                 names=[*b.schema.names, "ids"])

    return docs.mapInArrow(encode, _fields(docs) + "ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """``encoded`` with the text of its ``ids`` in ``decoded``. A ``decoded`` column is replaced."""
    encoded = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches):
        for whole in batches:
            for b in _slices(whole, "ids", _GROUP):
                at, ids = b["ids"].offsets.to_numpy(), b["ids"].values.to_numpy()
                texts = [shared.value.decode(ids[i:j]) for i, j in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())],
                                                 names=[*b.schema.names, "decoded"])

    return encoded.mapInArrow(decode, _fields(encoded) + "decoded string")


def token_digests(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """For each document doc_id, n_tokens, and the SHA-256 of its ids, as decimals with blanks
    between, and of the text decoded from them."""
    ids = encode_texts(docs.select("doc_id", "text"), tokenizer).drop("text")
    both = decode_ids(ids, tokenizer)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def tokens_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document with the lower-casing word tokenizer of
    ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    import os

    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(table(spark, root, "documents"), load_tokenizer(path))
