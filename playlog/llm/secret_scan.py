"""Secret scans: patterns for known forms, and a character network for everything else.

Patterns find assignments to names such as ``token``, access key ids and long hexadecimal strings.
Any other long run of key characters with a digit is a candidate. A small convolutional network
reads each candidate with its surroundings, a long one in overlapping views, and rates it by the
most suspicious view. It is trained on everything that the patterns found in the documents, on all
candidates that are harmless by their form, and on made-up keys in further forms. Candidates of
unknown nature teach it nothing. The tasks train on parts of these examples, and their networks are
averaged, round after round. The threshold keeps a given recall on findings held out from training.
"""

from __future__ import annotations

import re
import string
import zlib
from copy import deepcopy

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.common import table, written

KINDS = ("assign", "access", "hex", "other")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = ("passw", "secret", "token", "api")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}+")
_DIGIT = re.compile("[0-9]")
# Candidates that are harmless by their form: plain numbers and dates, addresses, and file names or
# settings made of short words and numbers.
_PART = r"(?:[A-Za-z][a-z]{0,11}[0-9]{0,4}|[0-9]{1,4})"
HARMLESS = re.compile(rf"[0-9+/_.=-]+|[/_.=-]*{_PART}(?:[/_.=-]+{_PART})+[/_.=-]*", re.A)
BEFORE, INSIDE = 24, 40          # characters that the network sees before a view's start, and after it
STEP, AFTER = 20, 8              # from one view of a candidate to the next, and how far they reach past its end
SYMBOLS = string.ascii_letters + string.digits + "+/_.=-\"':@ \n"
TRAINING = 600                   # steps of a whole training
SCORE_STEPS = 100                # steps of a score that the threshold tells apart, for each unit of log odds


def certain(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find, as (start, kind, stop) in order."""
    out = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    low = text.lower()
    if any(n in low for n in _NAMES):
        out += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    return sorted(out)


def candidates(text: str) -> list[tuple[int, int]]:
    """Long runs of key characters that hold a digit."""
    if not _DIGIT.search(text):
        return []
    return [m.span() for m in CANDIDATE.finditer(text) if _DIGIT.search(m[0])]


def view_starts(start: int, stop: int) -> range:
    """Where the views begin that together show a whole candidate and the text after it."""
    return range(start, max(start + 1, stop + AFTER - INSIDE + STEP), STEP)


def view(text: str, start: int) -> str:
    """The text from ``start`` on and what stands before it, as the network sees them."""
    return text[max(0, start - BEFORE):start].rjust(BEFORE) + text[start:start + INSIDE].ljust(INSIDE)


class CharacterNetwork:
    """Embedding, one convolution, maximum over the positions, and a logistic output."""

    def __init__(self, embed: int = 8, width: int = 5, filters: int = 32, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.width = width
        self.at = {c: i + 1 for i, c in enumerate(SYMBOLS)}
        # The second half tells the candidate's own characters from those before it.
        self.w = [rng.normal(0, 0.5, (2 * (len(SYMBOLS) + 1), embed)), rng.normal(0, 0.2, (width * embed, filters)),
                  np.zeros(filters), rng.normal(0, 0.2, filters), np.zeros(1)]
        # Running means of the gradients and of their squares.
        self.mean, self.square = [np.zeros_like(w) for w in self.w], [np.zeros_like(w) for w in self.w]
        self.limit = np.inf
        self.precision = np.nan          # of the held-out examples at or above the limit, the share of secrets
        self.examples = 0                # distinct examples from the documents, held-out ones included

    def codes(self, views: list[str]) -> np.ndarray:
        codes = np.array([[self.at.get(c, 0) for c in v] for v in views]).reshape(-1, BEFORE + INSIDE)
        codes[:, BEFORE:] += len(SYMBOLS) + 1
        return codes

    def _forward(self, codes: np.ndarray):
        e, f, b, out, bias = self.w
        x = e[codes]
        windows = np.concatenate([x[:, k:codes.shape[1] - self.width + 1 + k] for k in range(self.width)], axis=2)
        h = windows @ f + b
        top = h.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(h, top[:, None], 1)[:, 0], 0)
        return windows, top, pooled, pooled @ out + bias[0]

    def scores(self, views: list[str]) -> np.ndarray:
        """Log odds that each view shows a secret."""
        parts = [self._forward(self.codes(views[i:i + 512]))[3] for i in range(0, len(views), 512)]
        return np.concatenate(parts) if parts else np.empty(0)

    def calibrate(self, scores: np.ndarray, secret: np.ndarray, recall: float, counts: np.ndarray | None = None) -> None:
        """Set the highest limit that keeps ``recall`` of the secrets, and the precision that it leaves.
        ``counts`` tells how many examples each score stands for."""
        counts = np.ones(len(scores), int) if counts is None else counts
        order = np.argsort(scores[secret])
        upto = counts[secret][order].cumsum()
        self.limit = float(scores[secret][order][np.searchsorted(upto, int((upto[-1] - 1) * (1 - recall)), "right")])
        self.precision = float(np.average(secret[scores >= self.limit], weights=counts[scores >= self.limit]))

    def train(self, views: list[str], secret: np.ndarray, steps: range = range(TRAINING), batch: int = 64,
              rate: float = 0.01, seed: int = 6) -> None:
        """Adam on the logistic loss, with as many secrets as others in each batch.

        ``steps`` are those of a whole training to take now; the network goes on from the ones before. In a whole
        training each example takes part, if there are at most ``TRAINING * batch / 2`` of its class.
        """
        rng, half = np.random.default_rng(seed), batch // 2
        codes, groups = self.codes(views), [np.flatnonzero(secret), np.flatnonzero(~secret)]
        turns = [np.concatenate([rng.permutation(g) for _ in range(-(-TRAINING * half // len(g)))]) for g in groups]
        mean, square = self.mean, self.square
        for step in steps:
            rows = np.concatenate([t[step * half:(step + 1) * half] for t in turns])
            windows, top, pooled, z = self._forward(codes[rows])
            error = (1 / (1 + np.exp(-z)) - secret[rows]) / batch
            back = error[:, None] * self.w[3] * (pooled > 0)
            chosen = np.take_along_axis(windows, top[:, :, None], 1)             # rows, filters, window
            size = self.w[0].shape[1]
            spread = (back[:, :, None] * self.w[1].T[None]).reshape(-1, size)
            embed = np.zeros_like(self.w[0])
            at = top[:, :, None] + np.arange(self.width)
            np.add.at(embed, codes[rows][np.arange(batch)[:, None, None], at].ravel(), spread)
            grads = [embed, np.einsum("nf,nfw->wf", back, chosen), back.sum(axis=0), error @ pooled, error.sum(keepdims=True)]
            for i, g in enumerate(grads):
                g = g + 1e-4 * self.w[i]
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                self.w[i] -= rate * (mean[i] / (1 - 0.9 ** (step + 1))) / (np.sqrt(square[i] / (1 - 0.999 ** (step + 1))) + 1e-8)


def made_up_findings(n: int = 400, seed: int = 4) -> tuple[list[str], list[bool]]:
    """Made-up examples: random keys in common forms, and harmless runs that also hold digits."""
    rng = np.random.default_rng(seed)
    letters, words = list(string.ascii_letters + string.digits), ["report", "image", "final", "data", "v", "page", "site", "north"]
    pick = lambda chars, k: "".join(rng.choice(chars, k))
    name = lambda k: rng.choice(["-", "_", "."]).join(rng.choice(words, k))
    secrets = [lambda: pick(letters, int(rng.integers(20, 44))), lambda: "sk_live_" + pick(letters, 24),
               lambda: "ghp_" + pick(letters, 36), lambda: pick([*letters, "+", "/"], 38) + "==",
               lambda: pick(list("0123456789ABCDEF"), 32)]
    harmless = [lambda: f"{name(3)}-{rng.integers(1990, 2030)}.{rng.choice(['pdf', 'png', 'html'])}",
                lambda: pick(list(string.digits), int(rng.integers(16, 24))), lambda: f"mail{rng.integers(99)}.{name(2)}.com",
                lambda: f"{rng.integers(1990, 2030)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}_{name(2)}",
                lambda: "=" * int(rng.integers(10, 20)) + str(rng.integers(10, 99)) + "=" * 10]
    fronts = ["see ", "the file ", "with key ", "use: ", "and then ", "= \"", "number ", "(", "\n", "at "]
    texts, truth = [], []
    for i in range(n):
        front, secret = str(rng.choice(fronts)), i % 2 == 0
        value = (secrets if secret else harmless)[int(rng.integers(5))]()
        # Every other pair stands at the end of a path.
        path = "".join(f"{w}/" for w in rng.choice(words, int(rng.integers(1, 12)))) if i % 4 > 1 else ""
        at = view_starts(len(front), len(front + path + value))
        nth = min(len(path) // STEP, len(at) - 1) if secret else int(rng.integers(len(at)))
        texts.append(view(f"{front}{path}{value} and so on", at[nth]))
        truth.append(secret)
    return texts, truth


def _labelled(batches):
    for b in batches:
        views, secret = [], []
        for text in b.column(0).to_pylist():
            known = certain(text)
            for start, stop in candidates(text):
                found = next((s for s, _, e in known if s < stop and start < e), None)
                if found is not None or HARMLESS.fullmatch(text, start, stop):
                    # One view each: the last that begins before the secret does, or any of a harmless run.
                    at = view_starts(start, stop)
                    nth = zlib.crc32(text[start:stop].encode()) if found is None else max(0, found - start) // STEP
                    views.append(view(text, at[nth % len(at) if found is None else min(nth, len(at) - 1)]))
                    secret.append(found is not None)
        yield pa.RecordBatch.from_arrays([pa.array(views, pa.string()), pa.array(secret, pa.bool_())], names=["view", "secret"])


def _train_parts(examples: DataFrame, network: CharacterNetwork, steps: range, views: list[str], secret: np.ndarray) -> None:
    """Train a copy of the network on each ``part`` of the examples, besides the given views, and make the network
    their average."""
    state = [*network.w, *network.mean, *network.square]

    def teach(rows: pd.DataFrame) -> pd.DataFrame:
        rows, copy = rows.sort_values(["view", "secret"]), deepcopy(network)
        copy.train(views + rows["view"].tolist(), np.append(secret, rows["secret"].to_numpy(bool)), steps)
        values = np.concatenate([x.ravel() for x in (*copy.w, *copy.mean, *copy.square)])
        return pd.DataFrame({"at": np.arange(len(values)), "value": values})

    # Decimals add up to the same sum in any order.
    mean = examples.groupBy("part").applyInPandas(teach, "at int, value double").groupBy("at").agg(
        F.avg(F.col("value").cast("decimal(30,20)")).cast("double").alias("value"))
    flat = np.array([r["value"] for r in sorted(mean.collect())])
    new = [x.reshape(old.shape) for x, old in zip(np.split(flat, np.cumsum([x.size for x in state])[:-1]), state)]
    n = len(network.w)
    network.w, network.mean, network.square = new[:n], new[n:2 * n], new[2 * n:]


def _held_out_scores(examples: DataFrame, network: CharacterNetwork) -> DataFrame:
    """How many examples have each score, in steps."""
    def rate(batches):
        for b in batches:
            steps = np.floor(network.scores(b.column("view").to_pylist()) * SCORE_STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), b.column("secret")], names=["step", "secret"])

    return examples.select("view", "secret").mapInArrow(rate, "step long, secret boolean").groupBy("step", "secret").count()


def train_network(docs: DataFrame, text: str = "text", recall: float = 0.95, rounds: int = 6,
                  per_part: int = 10_000) -> CharacterNetwork:
    """A network trained on all distinct findings and harmless candidates of the documents, besides the made-up ones.

    Each task trains on a part of about ``per_part`` examples; after each round the average of their networks
    goes on. A quarter of all examples is held out: the threshold keeps ``recall`` of their secrets, whatever
    precision that costs; see ``precision``.
    """
    examples = written(docs.select(text).where(F.regexp_like(text, F.lit("[0-9]")))
                       .mapInArrow(_labelled, "view string, secret boolean").distinct(), "secret-examples")
    views, truth = made_up_findings()
    truth, held = np.array(truth), np.arange(len(views)) % 8 < 2
    known = [v for v, h in zip(views, held) if not h]
    network = CharacterNetwork()
    network.examples = examples.count()
    test = F.pmod(F.xxhash64("view"), F.lit(4)) == 0
    taught = examples.where(~test)
    if taught.isEmpty():
        network.train(known, truth[~held])
    else:
        parts = -(-network.examples // per_part)
        taught = taught.withColumn("part", F.pmod(F.xxhash64("view", F.lit("part")), F.lit(parts))).repartition(parts, "part")
        size = TRAINING if parts == 1 else -(-TRAINING // rounds)
        for first in range(0, TRAINING, size):
            _train_parts(taught, network, range(first, min(first + size, TRAINING)), known, truth[~held])
    rows = _held_out_scores(examples.where(test), network).collect()
    own = np.floor(network.scores([v for v, h in zip(views, held) if h]) * SCORE_STEPS)
    network.calibrate(np.append(own, [r["step"] for r in rows]) / SCORE_STEPS,
                      np.append(truth[held], [r["secret"] for r in rows]).astype(bool), recall,
                      np.append(np.ones(len(own)), [r["count"] for r in rows]).astype(int))
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``certain_spans`` and ``spans``: arrays of (start, kind, stop), sorted.

    ``kind`` is a position in KINDS; positions count code points from 0 and ``stop`` is exclusive.
    ``spans`` adds to the patterns' finds each candidate that touches none of them and that the network
    rates at its threshold or above in any view. Null and empty texts have no spans. Columns of ``docs`` with these
    names are replaced.
    """
    docs = docs.drop("certain_spans", "spans")
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32())]))

    def scan(batches):
        for b in batches:
            sure, more, views = [], [], []
            for i, t in enumerate(b.column(text).to_pylist()):
                sure.append(certain(t or ""))
                for start, stop in candidates(t or ""):
                    if not any(s < stop and start < e for s, _, e in sure[i]):
                        more.append((i, start, stop, len(views)))
                        views += [view(t, at) for at in view_starts(start, stop)]
            spans = [list(s) for s in sure]
            highest = np.maximum.reduceat(shared.value.scores(views), [m[3] for m in more]) if more else []
            for (i, start, stop, _), score in zip(more, highest):
                if score >= shared.value.limit:
                    spans[i].append((start, len(KINDS) - 1, stop))
            row = lambda s: [dict(zip(("start", "kind", "stop"), x)) for x in sorted(s)]
            yield pa.RecordBatch.from_arrays([*b.columns, *(pa.array(map(row, x), kind) for x in (sure, spans))],
                                             names=[*b.schema.names, "certain_spans", "spans"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema.fields)
    span = "array<struct<start:int,kind:int,stop:int>>"
    return docs.mapInArrow(scan, f"{fields}certain_spans {span}, spans {span}")


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined with commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: doc_id, the number of finds of each pattern, the SHA-256 of their list, and
    the list of all spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_network(docs)).drop("text")
    n = lambda kind: F.size(F.filter("certain_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *(n(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])),
                        F.sha2(written_spans(F.col("certain_spans")), 256).alias("base_sha256"),
                        written_spans(F.col("spans")).alias("spans"))
