"""Identify the language of texts with a bidirectional gated recurrent network over bytes.

The network reads segments of a text in both directions, gives every byte
position a probability for each language, and a document gets the mean over
all of its positions.  It is small enough to be trained in numpy on the
driver, from a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import add_columns, text_buffers
from matchbook.llm.folds import is_held_out, sample_to_learn

#: Labelled documents to learn from at most, and the segments drawn from all over each and their characters.
SAMPLE, DRAWN, DRAWN_LENGTH = 3000, 8, 50
UNITS, SEGMENT = 10, 96
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def cut_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of bytes cut into segments: bytes and mask as (position, segment), and each segment's row."""
    sizes = np.diff(offsets)
    counts = -(-sizes // length)
    rows = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[rows] + nth * length
    at = start + np.arange(length)[:, None]
    mask = at < offsets[rows + 1]
    return data[np.minimum(at, max(0, len(data) - 1))], mask, rows


class ByteNetwork:
    """Weights of the network; index 0 of each reads forwards, index 1 backwards.

    A unit has three gates: update, reset and candidate.
    """

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = 7):
        rng = np.random.default_rng(seed)

        def draw(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.languages, self.units = languages, units
        self.weights = {
            "byte": draw(2, 256, 3 * units, scale=0.3),
            "state": draw(2, units, 3 * units, scale=units ** -0.5),
            "out": draw(2 * units, len(languages), scale=0.3),
            "bias": np.zeros(len(languages), np.float32),
        }

    def read(self, codes: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte, as (position, segment, 2 * units); ``trace`` gets what learning needs."""
        n, u, w = len(codes), self.units, self.weights
        state = np.zeros((2, codes.shape[1], u), np.float32)
        states = np.empty((n, codes.shape[1], 2 * u), np.float32)
        for k in range(n):
            back = n - 1 - k
            from_byte = np.stack([w["byte"][0].take(codes[k], 0), w["byte"][1].take(codes[back], 0)])
            from_state = state @ w["state"]
            gates = _sigmoid(from_byte[..., :2 * u] + from_state[..., :2 * u])
            update, reset = gates[..., :u], gates[..., u:]
            new = np.tanh(from_byte[..., 2 * u:] + reset * from_state[..., 2 * u:])
            live = np.stack([mask[k], mask[back]])[..., None]
            if trace is not None:
                trace.append((state, update, reset, new, from_state[..., 2 * u:], live))
            state = (new + update * (state - new)) * live
            states[k, :, :u], states[back, :, u:] = state[0], state[1]
        return states

    def label(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities at each position."""
        scores = states @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(scores - scores.max(-1, keepdims=True))
        return odds / odds.sum(-1, keepdims=True)

    def gradients(self, codes: np.ndarray, mask: np.ndarray, language: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over positions, by backpropagation through time."""
        n, u, w, trace = len(codes), self.units, self.weights, []
        states = self.read(codes, mask, trace)
        error = self.label(states)
        error[:, np.arange(len(language)), language] -= 1
        error *= (mask / max(1, mask.sum()))[..., None]
        grads = {"byte": np.zeros_like(w["byte"]), "state": np.zeros_like(w["state"]),
                 "out": np.einsum("tbi,tbc->ic", states, error, optimize=True), "bias": error.sum((0, 1))}
        to_state = error @ w["out"].T
        later = np.zeros((2, codes.shape[1], u), np.float32)
        for k in reversed(range(n)):
            back = n - 1 - k
            before, update, reset, new, recalled, live = trace[k]
            later = (later + np.stack([to_state[k, :, :u], to_state[back, :, u:]])) * live
            to_new = later * (1 - update) * (1 - new * new)
            to_gates = np.concatenate([later * (before - new) * update * (1 - update),
                                       to_new * recalled * reset * (1 - reset), to_new], -1)
            from_state = np.concatenate([to_gates[..., :2 * u], to_new * reset], -1)
            grads["state"] += before.transpose(0, 2, 1) @ from_state
            np.add.at(grads["byte"][0], codes[k], to_gates[0])
            np.add.at(grads["byte"][1], codes[back], to_gates[1])
            later = later * update + from_state @ w["state"].transpose(0, 2, 1)
        return grads

    def train(self, column: pa.Array, language: np.ndarray, steps: int = 250, batch: int = 256, rate: float = 0.02,
              seed: int = 11) -> None:
        """Fit the weights to texts and the index of each one's language, with Adam."""
        codes, mask, rows = cut_segments(*text_buffers(column), 48)
        if not len(rows):
            return
        rng = np.random.default_rng(seed)
        shares = 1 / np.bincount(language[rows], minlength=len(self.languages)).clip(1)[language[rows]]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        spread = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = rng.choice(len(rows), batch, p=shares / shares.sum())
            for k, g in self.gradients(codes[:, pick], mask[:, pick], language[rows[pick]]).items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                pace = rate * min(1, 2 * (1 - step / (steps + 1)))
                self.weights[k] -= pace * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-7)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each whole text, the index of its language and the mean probability over its positions."""
        data, offsets = text_buffers(column)
        codes, mask, rows = cut_segments(data, offsets, SEGMENT)
        total = np.zeros((len(column), len(self.languages)))
        for a in range(0, len(rows), 4096):
            part = slice(a, a + 4096)
            chance = self.label(self.read(codes[:, part], mask[:, part])) * mask[:, part, None]
            np.add.at(total, rows[part], chance.sum(0))
        mean = total / np.diff(offsets).clip(1)[:, None]
        return mean.argmax(1), np.clip(mean.max(1), 0, 1)


def train_language(docs: DataFrame, limit: int = SAMPLE) -> ByteNetwork | None:
    """Learn the values of ``lang`` from at most ``limit`` documents that are not held out.

    Each gives segments from random places of its whole text.
    None when no document may be learned from.
    """
    sample = sample_to_learn(docs, docs.select("doc_id", "lang"), "lang", limit)
    places = F.greatest(F.length("text") - DRAWN_LENGTH + 1, F.lit(1))
    segments = F.transform(F.sequence(F.lit(1), F.lit(DRAWN)), lambda k: F.substr(
        F.col("text"), (F.pmod(F.xxhash64("text", k), places) + 1).cast("int"), F.lit(DRAWN_LENGTH)))
    rows = sample.select(F.explode(segments).alias("text"), "label").collect()
    rows.sort(key=lambda r: (r.label, r.text))
    languages = sorted({r.label for r in rows})
    if not languages:
        return None
    network = ByteNetwork(languages)
    network.train(pa.array([r.text for r in rows], pa.string()), np.array([languages.index(r.label) for r in rows]))
    return network


def identify_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text",
                      keep_text: bool = True) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` (0 to 1) for each whole text.

    Null and texts without a letter get ``und`` with score 0, as does every
    text without a trained network.  Columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(column: pa.Array) -> list[pa.Array]:
        net = shared.value
        if net is None:
            return [pa.array([UNKNOWN] * len(column), pa.string()), pa.array(np.zeros(len(column)))]
        known = np.array([t is not None and any(map(str.isalpha, t)) for t in column.to_pylist()], bool)
        best, score = net.predict(column)
        return [pa.array([net.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)], pa.string()),
                pa.array(np.where(known, score, 0.0))]

    return add_columns(docs, text_col, "lang_pred string, score double", predict, keep_text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it was held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify_language(docs.select("doc_id", "text"), train_language(docs), keep_text=False)
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
