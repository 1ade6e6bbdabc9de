"""Language identification with interpolated Kneser-Ney character models.

Texts are lower-cased and reduced to letters with one separator between words, so that
digits, symbols and markup say nothing about the language. One model of four-character
sequences per language gives each character its probability after the three before it. The
models of all languages share sorted arrays of sequence hashes: one binary search finds the
probabilities in every language. The language with the lowest cross-entropy per character wins.

The models are fitted on a sample of labelled documents that is bounded by ``per_language``;
every document is judged by its whole text. A fifth of the sample calibrates the score and the
limit beyond which a text looks like none of the languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlog.llm.common import pieces, table

ORDER = 4
DISCOUNT = 0.75
# Characters that a text may use, for the share of characters never seen in training.
ALPHABET = 5000
UNKNOWN = "und"
# Share of the calibration texts that counts as free of wrong labels and garbled text.
USUAL = 0.98
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_letters: np.ndarray | None = None


def _is_letter() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters


def _codes(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters and single separators (0) of all parts in one array, and where each part begins.
    Three separators stand before each part."""
    lead = "\0" * ORDER
    lowered = [lead + p.lower() + "\0" for p in parts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0, *map(len, lowered[:-1])])
    codes = np.where(_is_letter()[codes], codes, 0)
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    for k in range(ORDER):
        keep[starts + k] = True
    return codes[keep], np.concatenate(([0], np.cumsum(keep)))[starts]


def _hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For each length from 1 to ORDER the hash of the sequence that ends at each position.
    Works along the last axis."""
    out = [codes.astype(np.uint64) + np.uint64(1)]
    for _ in range(ORDER - 1):
        longer = out[0].copy()
        longer[..., 1:] += out[-1][..., :-1] * _FACTOR
        out.append(longer)
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Hash arrays and natural-log probabilities of every language, and the calibration."""
    languages: list[str]
    keys: list[np.ndarray]            # by length: hashes of seen sequences, sorted
    log_p: list[np.ndarray]           # by length: log probability of each in each language
    context_keys: list[np.ndarray]    # by length: hashes of what came before, sorted
    log_backoff: list[np.ndarray]     # by length: log weight of the shorter model after it
    log_unseen: np.ndarray            # a character never seen
    sharpness: float = 1.0
    mean: float = 0.0
    spread: tuple[float, float] = (1.0, 1.0)
    limit: float = float("inf")

    def log_probabilities(self, hashes: list[np.ndarray], at: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Log probability in each language of the characters at the positions ``at``."""
        if length == 0:
            return np.broadcast_to(self.log_unseen, (len(at), len(self.languages)))
        found, hit = _find(self.keys[length - 1], hashes[length - 1][at])
        out = self.log_p[length - 1][found]
        if not hit.all():
            miss = ~hit
            shorter = self.log_probabilities(hashes, at[miss], length - 1)
            if length > 1:
                ctx, known = _find(self.context_keys[length - 1], hashes[length - 2][at[miss] - 1])
                shorter = shorter + np.where(known[:, None], self.log_backoff[length - 1][ctx], 0)
            out[miss] = shorter
        return out

    def cross_entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text in each language, and its number of characters (letters
        and separators). A text without letters has 0 characters."""
        total = np.zeros((len(texts), len(self.languages)))
        count = np.zeros(len(texts), np.int64)
        for at, parts in pieces(texts):
            codes, starts = _codes(parts)
            hashes = _hashes(codes)
            inside = np.ones(len(codes), bool)
            for k in range(ORDER):
                inside[starts + k] = False
            where = np.flatnonzero(inside)
            owner = np.repeat(at, np.diff(np.append(starts, len(codes))) - ORDER)
            log_p = self.log_probabilities(hashes, where)
            for i in range(len(self.languages)):
                total[:, i] += np.bincount(owner, log_p[:, i], len(texts))
            letters = np.bincount(owner, codes[where] != 0, len(texts))
            count += np.where(letters > 0, np.bincount(owner, minlength=len(texts)), 0)
        return -total / np.maximum(count, 1)[:, None], count

    def judge(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and acceptance of each text."""
        ce, n = self.cross_entropies(texts)
        best = ce.argmin(axis=1)
        lowest = ce[np.arange(len(ce)), best]
        score = 1 / np.exp(-self.sharpness * (ce - lowest[:, None])).sum(axis=1)
        has = n > 0
        langs = [self.languages[b] if h else UNKNOWN for b, h in zip(best, has)]
        return langs, np.where(has, score, 0.0), has & (self.oddness(lowest, n) <= self.limit)

    def oddness(self, ce: np.ndarray, n: np.ndarray) -> np.ndarray:
        """How far a cross-entropy lies above the usual one, in units of what its length explains."""
        between, within = self.spread
        return (ce - self.mean) / np.sqrt(between ** 2 + within ** 2 / np.maximum(n, 1))


def _pick(df: DataFrame, per_language: int, key: str) -> DataFrame:
    """At most ``per_language`` rows of each language, by the hash of the key."""
    n = {r["lang"]: r["count"] for r in df.groupBy("lang").count().collect()}
    rank = F.pmod(F.xxhash64(F.lit("language sample"), F.col(key)), F.lit(1 << 40)) / float(1 << 40)
    share = F.lit(0.0)
    for lang, rows in n.items():
        share = F.when(F.col("lang") == lang, 2 * per_language / rows).otherwise(share)
    first = Window.partitionBy("lang").orderBy("rank", F.col(key))
    return (df.withColumn("rank", rank).where(F.col("rank") < share)
            .withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= per_language))


def _sequences(batches):
    """Counts of four-character sequences per language, of one task's texts."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text").to_pylist()
        for lang in dict.fromkeys(langs):
            for _, parts in pieces([t for t, x in zip(texts, langs) if x == lang]):
                codes, starts = _codes(parts)
                top = _hashes(codes)[-1]
                inside = np.ones(len(codes), bool)
                for k in range(ORDER):
                    inside[starts + k] = False
                where = np.flatnonzero(inside)
                _, first, n = np.unique(top[where], return_index=True, return_counts=True)
                cols = [pa.array(codes[where[first] - k].astype(np.int32)) for k in reversed(range(ORDER))]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), *cols, pa.array(n)],
                                                 names=["lang", *(f"c{k}" for k in range(ORDER)), "n"])


def _fit(languages: list[str], lang: np.ndarray, grams: np.ndarray, n: np.ndarray) -> LanguageModels:
    """Kneser-Ney models from the counts ``n`` of the character sequences ``grams``."""
    size = len(languages)
    levels = []                       # longest first: the counts that each length is built on
    counts = n.astype(float)
    while grams.shape[1]:
        levels.append((lang, grams, counts))
        shorter, back = np.unique(np.column_stack((lang, grams[:, 1:])), axis=0, return_inverse=True)
        counts = np.bincount(back.ravel()).astype(float)     # in how many contexts each was seen
        lang, grams = shorter[:, 0], shorter[:, 1:]
    keys, log_p, context_keys, log_backoff = [], [], [], []
    below = np.full((1, size), 1 / ALPHABET)
    log_unseen = None
    for lang, grams, counts in reversed(levels):
        length = grams.shape[1]
        hashes = _hashes(grams)
        own = hashes[length - 1][:, -1]
        key, at = np.unique(own, return_inverse=True)
        seen = np.zeros((len(key), size))
        seen[at, lang] = counts
        before = hashes[length - 2][:, -2] if length > 1 else np.zeros(len(grams), np.uint64)
        ctx, ctx_at = np.unique(before, return_inverse=True)
        total, kinds = np.zeros((len(ctx), size)), np.zeros((len(ctx), size))
        np.add.at(total, (ctx_at, lang), counts)
        np.add.at(kinds, (ctx_at, lang), 1)
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        first = np.zeros(len(key), np.int64)
        first[at] = np.arange(len(grams))
        of = ctx_at[first]
        if length > 1:
            lower = below[_find(keys[-1], hashes[length - 2][first, -1])[0]]
        else:
            lower = np.broadcast_to(below, seen.shape)
            log_unseen = np.log(backoff[0] / ALPHABET)
        p = np.maximum(seen - DISCOUNT, 0) / np.maximum(total[of], 1) + backoff[of] * lower
        keys.append(key)
        log_p.append(np.log(p).astype(np.float32))
        context_keys.append(ctx)
        log_backoff.append(np.log(backoff).astype(np.float32))
        below = p
    return LanguageModels(languages, keys, log_p, context_keys, log_backoff, log_unseen)


def train_language_models(docs: DataFrame, key: str = "doc_id", per_language: int = 1000,
                          slack: float = 2.0) -> LanguageModels | None:
    """Models of every value of ``lang``, from at most ``per_language`` documents of each.

    ``docs`` has ``key``, ``text`` and ``lang``; rows with a null text or language are left out.
    None if nothing is left. A fifth of the sample fits no counts: on it the score's sharpness
    is chosen, and the rejection limit lies at ``slack`` times the oddness that ``USUAL`` of its texts
    with the predicted language as their label do not exceed. A few wrong labels or garbled texts do not move it.
    """
    usable = docs.select(key, "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sample = _pick(usable, per_language, key)
    counted = sample.where("nth % 5 != 0 OR nth < 5").select("text", "lang")
    columns = [f"c{k}" for k in range(ORDER)]
    schema = "lang string, " + ", ".join(f"{c} int" for c in columns) + ", n long"
    rows = counted.mapInArrow(_sequences, schema).groupBy("lang", *columns).agg(F.sum("n").alias("n")).toPandas()
    if rows.empty:
        return None
    languages = sorted(rows["lang"].unique())
    code = {x: i for i, x in enumerate(languages)}
    models = _fit(languages, rows["lang"].map(code).to_numpy(), rows[columns].to_numpy(np.int64),
                  rows["n"].to_numpy())

    def measure(batches):
        for b in batches:
            ce, n = models.cross_entropies(b.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([b.column("lang"), pa.array(ce.tolist(), pa.list_(pa.float64())),
                                              pa.array(n)], names=["lang", "ce", "n"])

    held = sample.where("nth % 5 = 0").select("text", "lang").mapInArrow(
        measure, "lang string, ce array<double>, n long").where("n > 0").toPandas()
    held = held[held["lang"].isin(code)]
    if len(held):
        _calibrate(models, np.array(held["ce"].tolist()), held["lang"].map(code).to_numpy(),
                   held["n"].to_numpy(), slack)
    return models


def _calibrate(models: LanguageModels, ce: np.ndarray, lang: np.ndarray, n: np.ndarray, slack: float) -> None:
    def loss(sharpness):
        z = -sharpness * (ce - ce.min(axis=1, keepdims=True))
        return -(z[np.arange(len(z)), lang] - np.log(np.exp(z).sum(axis=1))).mean()

    models.sharpness = min((1.0, 2.0, 4.0, 8.0, 16.0, 32.0), key=loss)
    agree = ce.argmin(axis=1) == lang
    if not agree.any():
        return
    own, n = ce[agree].min(axis=1), n[agree]
    models.mean = float(np.median(own))
    # Medians, scaled to the standard deviation of a normal distribution, ignore the odd ones.
    off = 1.4826 * np.abs(own - models.mean)
    models.spread = (float(np.median(off[n >= np.median(n)])) + 1e-3, float(np.median(off * np.sqrt(n))) + 1e-3)
    # Unusual texts of known languages lie several spreads off, those of others far beyond.
    models.limit = max(6.0, slack * float(np.quantile(models.oddness(own, n), USUAL)))


def identify_languages(docs: DataFrame, models: LanguageModels | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``.

    ``lang_pred`` is ``und`` with score 0, and the document is not accepted, if the text is null
    or has no letter, or if there are no models. Ties go to the first language by name. Columns
    of ``docs`` with these names are replaced.
    """
    out = ["lang_pred", "score", "accepted"]
    docs = docs.drop(*out)
    if models is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def judge(batches):
        for b in batches:
            langs, score, accepted = shared.value.judge(b.column(text).to_pylist())
            arrays = [pa.array(langs, pa.string()), pa.array(score), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays([*b.columns, *arrays], names=[*b.schema.names, *out])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(judge, f"{fields}, lang_pred string, score double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id; no model learns from these."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def language_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, predicted from its whole text by models that never saw the
    held-out fifth: doc_id, held_out, lang_pred, score, accepted."""
    docs = table(spark, root, "documents")
    models = train_language_models(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
