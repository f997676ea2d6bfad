"""Score texts for toxicity with a linear classifier over character n-grams.

Each n-gram counts once a text and is scaled by its naive Bayes log-count
ratio before a logistic regression weighs it (Wang and Manning, 2012).
Counting runs on the executors; the driver only sees counts of hashed n-grams
and which of the chosen ones each sampled text holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import add_columns, pieces
from matchbook.llm.folds import is_held_out, sample_to_learn
from matchbook.llm.words import mix
from matchbook.shipping import ship_package
from matchbook.sources.tables import ensure_checkpoint_dir

SIZES = (4, 5)
BUCKET_BITS = 20
#: Labelled texts to learn from at most, and n-grams that the classifier weighs.
SAMPLE = 12_000
FEATURES = 512
#: Standard errors by which an n-gram's rates in toxic and other texts must differ; among a million, chance reaches 5.
CHANCE = 5.5


def _grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: the bucket of every n-gram of the lower-case texts, and its row."""
    texts = [(t or "").lower() for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.uint64)
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
    for size in SIZES:
        n = len(codes) - size + 1
        if n <= 0:
            continue
        total = np.full(n, size, np.uint64)
        for k in range(size):
            total = total * np.uint64(0x100000001B3) + codes[k:k + n]
        same = rows[:n] == rows[size - 1:]
        yield (mix(total) >> np.uint64(64 - BUCKET_BITS))[same].astype(np.int32), rows[:n][same]


@dataclass
class ToxicityModel:
    """``slot`` numbers the chosen n-gram buckets from 0 (others -1); ``weights`` has one weight for each."""

    slot: np.ndarray
    weights: np.ndarray
    bias: float

    def held(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a chosen n-gram that it holds, each once."""
        found = [np.zeros(0, np.int64)]
        for buckets, rows in _grams(texts):
            slots = self.slot[buckets]
            at = np.flatnonzero(slots >= 0)
            found.append(rows[at].astype(np.int64) * len(self.weights) + slots[at])
        keys = np.unique(np.concatenate(found))
        return keys // max(1, len(self.weights)), keys % max(1, len(self.weights))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        rows, slots = self.held(texts)
        total = self.bias + np.bincount(rows, self.weights[slots], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each label, the texts of a partition that hold each bucket."""
    counts, texts = np.zeros((2, 1 << BUCKET_BITS), np.uint32), np.zeros(2, np.int64)
    for batch in batches:
        for piece in pieces(batch, "text"):
            toxic = np.asarray(piece.column("label").to_pylist()) > 0
            texts += np.bincount(toxic, minlength=2)
            for buckets, rows in _grams(piece.column("text").to_pylist()):
                keys = np.unique((rows.astype(np.int64) << BUCKET_BITS) + buckets)
                bucket = keys & ((1 << BUCKET_BITS) - 1)
                for label in (0, 1):
                    counts[label] += np.bincount(
                        bucket[toxic[keys >> BUCKET_BITS] == label], minlength=1 << BUCKET_BITS).astype(np.uint32)
    for label in (0, 1):
        at = np.flatnonzero(counts[label])
        yield pa.RecordBatch.from_arrays(
            [pa.array([label]), pa.array([texts[label]]), pa.array([at.astype("<u4").tobytes()]),
             pa.array([counts[label][at].astype("<u4").tobytes()])], names=["label", "texts", "buckets", "counts"])


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression with an L2 penalty by Newton's method; the last column of ``x`` is the bias."""
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = np.maximum(p * (1 - p), 1e-6)
        step = np.linalg.solve((x * curve[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE, features: int = FEATURES) -> ToxicityModel:
    """Learn from at most ``limit`` labelled documents (``labels``: doc_id, toxic 0/1) that are not held out.

    Texts of any length count whole, and each n-gram once a text.  Without
    labels of both kinds every text scores the share of toxic labels,
    or 0 without any label.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    sample = sample_to_learn(docs, labels, "toxic", limit).repartition(8).checkpoint()
    counts, texts = np.zeros((2, 1 << BUCKET_BITS)), np.zeros(2)
    for row in sample.mapInArrow(_count, "label long, texts long, buckets binary, counts binary").collect():
        texts[row.label] += row.texts
        counts[row.label][np.frombuffer(row.buckets, "<u4")] += np.frombuffer(row.counts, "<u4")
    slot = np.full(1 << BUCKET_BITS, -1, np.int32)
    if texts.min() == 0:
        share = float(np.clip(texts[1] / max(1, texts.sum()), 1e-6, 1 - 1e-6))
        return ToxicityModel(slot, np.zeros(0), float(np.log(share / (1 - share))))
    rate = counts / texts[:, None]
    spread = np.sqrt((counts.sum(0) + 1) / texts.sum() * (1 / texts).sum())
    apart = np.abs(rate[1] - rate[0]) / spread
    chosen = np.argsort(-apart, kind="stable")[:min(features, int((apart > CHANCE).sum()))]
    slot[chosen] = np.arange(len(chosen))
    smooth = (counts[:, chosen] + 1) / (texts[:, None] + 2)
    ratio = np.log(smooth[1] / smooth[0])
    model = ToxicityModel(slot, np.zeros(len(chosen)), 0.0)
    shared = spark.sparkContext.broadcast(model)

    def held(column: pa.Array) -> list[pa.Array]:
        rows, slots = shared.value.held(column.to_pylist())
        cuts = np.searchsorted(rows, np.arange(1, len(column)))
        return [pa.array([s.astype("<u2").tobytes() for s in np.split(slots, cuts)], pa.binary())]

    rows = add_columns(sample, "text", "held binary", held, keep=False).collect()
    x = np.zeros((len(rows), len(chosen) + 1))
    x[:, -1] = 1
    for k, row in enumerate(rows):
        at = np.frombuffer(row.held, "<u2")
        x[k, at] = ratio[at]
    w = _fit(x, np.array([float(row.label > 0) for row in rows]))
    return ToxicityModel(slot, w[:-1] * ratio, float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, of each whole text; null counts as empty.

    Equal texts get equal scores.  An existing column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text_col, "score double", lambda texts: [pa.array(
        shared.value.score(texts.to_pylist()), pa.float64())], keep_text)


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with their own columns."""
    names = {c: f"own_{k}" for k, c in enumerate(docs.columns)}
    scored = score_toxicity(docs.withColumnsRenamed(names), model, names[text_col])
    return scored.filter(F.col("score") < threshold).select(*[F.col(own).alias(c) for c, own in names.items()])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, and whether it was held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs.select("doc_id", "text"), model, keep_text=False).select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
