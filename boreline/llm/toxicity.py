"""Toxicity scores from class-conditional Kneser-Ney language models."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boreline.llm.arrow_rows import with_columns
from boreline.llm.words import words_of

# Labelled rows of each class that the models are fitted on at most, and as many again to
# calibrate the scores.  They bound the model: a number per word of these rows.
FIT_ROWS = 5_000
DISCOUNT = 0.75
# Share of a class's own counts in its model; the rest comes from counts that both classes share.
OWN_SHARE = 0.1
# A word speaks for a class only by what its rate there exceeds this multiple of both classes' mean by, so
# from about twice its rate in the other class on.  Else the languages in each class would decide.
COMMON = 1.36
# Added to every shared count, so that a rare word needs more than one or two sightings to speak for a class.
SHARED_EXTRA = 100
SHORT_TEXT = 50  # words without weight added to each text, so that one word decides no short text
TOXIC_FROM = 0.3


def fold(of: int = 4) -> Column:
    """A document's fold by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def word_keys(text: str | None) -> np.ndarray:
    """Each word as a 64-bit number made of two checksums."""
    words = words_of(text)
    high, low = (np.fromiter(map(f, words), np.int64, len(words)) for f in (zlib.crc32, zlib.adler32))
    return high << 32 | low


def followed(text: str | None) -> np.ndarray:
    """The text's words, each as often as there are different words before it; repeated passages add nothing."""
    words = word_keys(text)
    before = np.append(0, words)[:len(words)]
    order = np.lexsort((before, words))
    words, before = words[order], before[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (before[1:] != before[:-1])
    return words[new]


def places(keys: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Where in sorted ``keys`` those of the sought ones are that occur there."""
    at = np.searchsorted(keys, sought)
    return at[keys[np.minimum(at, len(keys) - 1)] == sought] if len(keys) else at[:0]


class ToxicityModel:
    """Per word, the log ratio of its probabilities in toxic and in ordinary text.

    Words count by how many different words they follow in each text of a
    class (continuation counts), so a passage that a text repeats counts once.
    What discounting takes from these counts, and most of the rest,
    goes to counts that both classes share: in how many documents of the whole corpus a word occurs.
    """

    def __init__(self, keys: np.ndarray, follows: np.ndarray, documents: np.ndarray):
        """Sorted word keys; per word and class (toxic, ordinary) the continuation counts; and the shared counts."""
        shared = (documents + SHARED_EXTRA) / max((documents + SHARED_EXTRA).sum(), 1)
        rates = np.maximum(follows - DISCOUNT, 0) / np.maximum(follows.sum(axis=0), 1)
        own = OWN_SHARE * np.maximum(rates - COMMON * rates.mean(axis=1, keepdims=True), 0)
        likely = own + (1 - own.sum(axis=0)) * shared[:, None]
        self.keys, self.ratios = keys, np.log(likely[:, 0] / likely[:, 1])

    def ratio(self, text: str | None) -> float:
        """The difference of both log-likelihoods per word, repeated passages counted once.

        Words of neither class say nothing.
        """
        sought = followed(text)
        return float(self.ratios[places(self.keys, sought)].sum() / (len(sought) + SHORT_TEXT))


def _rows_to_fit(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Texts of at most ``most`` labelled documents of each class, chosen by a hash of the id."""
    toxic, ordinary = (labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (1, 0))
    chosen = toxic.unionByName(ordinary)
    # At most 2 * most ids, so this side is small whatever the corpus.
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")


def _continuation_counts(rows: DataFrame) -> DataFrame:
    """How many different words each word follows in a text, added up over toxic and over ordinary texts."""

    def count(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            words = [followed(t.as_py()) for t in batch.column(0)]
            every, at = np.unique(np.concatenate([np.zeros(0, np.int64), *words]), return_inverse=True)
            marks = np.repeat(toxic, [len(w) for w in words])
            counts = [np.bincount(at, side, len(every)).astype(np.int64) for side in (marks, 1 - marks)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (every, *counts)], ["word", "toxic", "ordinary"])

    return (rows.select("text", "toxic").mapInArrow(count, "word bigint, toxic bigint, ordinary bigint")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _document_counts(docs: DataFrame, keys: np.ndarray) -> np.ndarray:
    """In how many documents of the corpus each of the model's words occurs, over all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches):
        known = shared.value
        counts = np.zeros(len(known), np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts[np.unique(places(known, word_keys(text.as_py())))] += 1
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["place", "n"])

    found = docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(keys), np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return counts


def _apply(docs: DataFrame, model: ToxicityModel, others: tuple[str, ...] = ()) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        own = shared.value
        for batch in batches:
            ratios = pa.array([own.ratio(t.as_py()) for t in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], ratios], ["doc_id", *others, "ratio"])

    ddl = ", ".join([*(f"{c} {docs.schema[c].dataType.simpleString()}" for c in others), "ratio double"])
    return docs.select("doc_id", "text", *others).mapInArrow(score, with_columns(docs, "doc_id", ddl))


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a weak pull towards 0 so that clean splits settle.

    The outermost hundredths of ``x`` are drawn in first, or one wrongly labelled text far out would flatten the curve.
    """
    if len(x):
        x = np.clip(x, *np.quantile(x, [0.01, 0.99]))
    a = np.column_stack([x, np.ones(len(x))])
    scale = np.array([max(x.std(), 1e-9), 1.0]) if len(x) else np.ones(2)
    a, b = a / [scale[0], 1.0] if len(x) else a, np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), a.T @ (y - p) - 1e-2 * b)
        b = b + step
        if np.abs(step).max() < 1e-9:
            break
    return float(b[0] / scale[0]), float(b[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: int | None = 2, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Score every text from 0 to 1; returns doc_id and score.

    The models learn from labelled documents (``labels.toxic`` 1 or 0) of all
    folds but ``held_out`` and the one after it; the latter calibrates the
    scores, on texts the models have not seen, to the share of toxic ones.
    Only the text decides a score.

    A null or wordless text, and one of unknown words only, get the score of a
    text that says nothing either way.  Without labels every score is 0.5.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    calibration = ((held_out if held_out is not None else 0) + 1) % 4
    usable = labels.where(fold() != (held_out if held_out is not None else -1))
    words = _continuation_counts(_rows_to_fit(docs, usable.where(fold() != calibration), fit_rows)).toArrow().sort_by("word")
    keys, *follows = (c.to_numpy() for c in words.columns)
    model = ToxicityModel(keys, np.column_stack(follows), _document_counts(docs, keys))

    # All labelled rows up to the bound, in their own proportion, so that a score is a probability.
    some = usable.where(fold() == calibration).orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * fit_rows)
    seen = _apply(docs.select("doc_id", "text").join(F.broadcast(some), "doc_id"), model, ("toxic",)).collect()
    slope, intercept = fit_logistic(np.array([r.ratio for r in seen], float), np.array([r.toxic for r in seen], float))
    z = F.col("ratio") * slope + intercept
    return _apply(docs, model).select("doc_id", (1 / (1 + F.exp(-z))).alias("score"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, with the held-out ones marked for evaluation."""
    scores = toxicity_scores(spark.read.parquet(f"{source_dir}/documents.parquet"),
                             spark.read.parquet(f"{source_dir}/labels.parquet"))
    return scores.select("doc_id", (fold() == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = TOXIC_FROM) -> DataFrame:
    """Leave out documents that count as toxic; all labels may be learned from."""
    toxic = toxicity_scores(docs, labels, held_out=None).where(F.col("score") >= least).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti")
