"""Find and remove benchmark passages in training documents.

The normalised word windows of the benchmark items form a hash set that every
task gets; documents are scanned once, each hit is confirmed word by word, and
nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import add_columns
from matchbook.llm.words import fits, gram_hashes, scan_words
from matchbook.sources.tables import ensure_checkpoint_dir

#: Benchmark text that is broadcast at once.  A larger benchmark is scanned for in several blocks.
BLOCK_BYTES = 16 << 20
_FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>"


class WindowSet:
    """Word windows of benchmark items, looked up by hash and confirmed by their words.

    The items' words are kept once; a window is a place among them.
    """

    def __init__(self, rows: list[tuple[str | None, str | None]], window: int):
        self.ids = [item for item, _ in rows]
        self.words = scan_words(pa.array([text for _, text in rows], pa.string()))
        sizes = np.minimum(np.diff(self.words.first), window)
        of_word = np.repeat(sizes, np.diff(self.words.first))
        self.windows, self.maybe = {}, {}
        for n in np.unique(sizes[sizes > 0]).tolist():
            at = np.flatnonzero((of_word == n) & fits(self.words, n))
            hashes = gram_hashes(self.words, n)[at]
            order = np.argsort(hashes, kind="stable")
            self.windows[n] = hashes[order], at[order].astype(np.int32)
            self.maybe[n] = np.zeros(1 << 20, bool)
            self.maybe[n][hashes >> np.uint64(44)] = True

    def items_with(self, places: np.ndarray, n: int, text: bytes) -> set[str] | None:
        """The items that hold a window at one of the places; None if it is spelled differently at all of them."""
        equal = [k for k in places.tolist() if self.words.text(k, n) == text]
        items = {self.ids[row] for row in np.searchsorted(self.words.first, equal, "right") - 1}
        return items - {None} if equal else None

    def scan(self, column: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
        """For each row: its word count, merged spans of hit words, and the items found."""
        words = scan_words(column)
        hits = np.zeros(len(words.hash) + 1, np.int64)
        found: list[set[str]] = [set() for _ in range(len(column))]
        for n, (known, places) in self.windows.items():
            hashes = gram_hashes(words, n)
            at = np.flatnonzero(self.maybe[n][hashes >> np.uint64(44)] & fits(words, n))
            first, last = (np.searchsorted(known, hashes[at], side) for side in ("left", "right"))
            at, first, last = (x[last > first] for x in (at, first, last))
            rows = np.searchsorted(words.first, at, "right") - 1
            for i, row, a, b in zip(at.tolist(), rows.tolist(), first.tolist(), last.tolist()):
                items = self.items_with(places[a:b], n, words.text(i, n))
                if items is not None:
                    hits[i] += 1
                    hits[i + n] -= 1
                    found[row] |= items
        inside = np.cumsum(hits[:-1]) > 0
        spans: list[list[tuple[int, int]]] = [[] for _ in range(len(column))]
        for row in np.flatnonzero(np.add.reduceat(np.r_[inside, False], words.first[:-1]) * (np.diff(words.first) > 0)):
            a, b = words.first[row], words.first[row + 1]
            change = np.flatnonzero(np.diff(np.r_[False, inside[a:b], False].astype(np.int8)))
            spans[row] = list(zip(change[::2].tolist(), change[1::2].tolist()))
        return np.diff(words.first), spans, found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, block_bytes: int) -> list[DataFrame]:
    """The benchmark in parts of about ``block_bytes``, so that no broadcast outgrows its bound."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    return [items.filter(F.pmod(F.xxhash64("text"), F.lit(n)) == k) for k in range(n)] if n > 1 else [items]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text",
                       block_bytes: int = BLOCK_BYTES, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (half-open word ranges) and ``items`` of every benchmark hit.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window.  Spans are merged and sorted; items are sorted as
    strings.  Null and empty texts have no words and no hits.  An item without
    an id marks words but cannot be listed; repeated items count once.  Each
    row is judged alone, so repeated rows get equal results.  Columns of
    ``docs`` with the names of the results are replaced; ``keep_text=False``
    leaves the text out.
    """
    spark: SparkSession = docs.sparkSession
    out, parts = docs, _blocks(benchmark, item_col, item_text_col, block_bytes)
    for k, part in enumerate(parts):
        windows = spark.sparkContext.broadcast(WindowSet([tuple(r) for r in part.toLocalIterator()], window))

        def scan(column: pa.Array, windows=windows) -> list[pa.Array]:
            n_words, spans, found = windows.value.scan(column)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            return [pa.array(n_words, pa.int64()),
                    pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], kind),
                    pa.array([sorted(x) for x in found], pa.list_(pa.string()))]

        if not k:
            out = add_columns(out, text_col, _FOUND, scan, keep_text or len(parts) > 1)
            continue
        ensure_checkpoint_dir(spark)
        before = out.withColumnsRenamed({"spans": "spans_before", "items": "items_before"}).checkpoint()
        both = add_columns(before, text_col, _FOUND, scan, keep_text or k < len(parts) - 1)
        out = both.withColumn("items", F.array_sort(F.array_union("items", "items_before"))).withColumn(
            "spans", merge_spans(F.concat("spans", "spans_before"))).drop("spans_before", "items_before")
    return out


def merge_spans(spans: F.Column) -> F.Column:
    """Sort half-open ranges and join those that touch or overlap."""
    none = F.slice(spans, 1, 0)
    return F.aggregate(F.array_sort(spans), none, lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, F.lit(-1))["end"] >= x["start"]),
        F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            F.element_at(done, F.lit(-1))["start"].alias("start"),
            F.greatest(F.element_at(done, F.lit(-1))["end"], x["end"]).alias("end"))))
    ).otherwise(F.concat(done, F.array(x))))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                        least_words: int = 5) -> DataFrame:
    """The documents without any window of a benchmark item, with their own columns.

    Items of fewer than ``least_words`` words are ignored here: a few common
    words are no evidence of a leak.
    """
    names = docs.columns
    own = {c: f"own_{k}" for k, c in enumerate(names)}
    long_items = benchmark.filter(F.size(F.regexp_extract_all(
        "text", F.lit(r"([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)"), 1)) >= least_words)
    found = find_contamination(docs.withColumnsRenamed(own), long_items, window, own[text_col])
    return found.filter(F.size("spans") == 0).select(*[F.col(own[c]).alias(c) for c in names])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words occur in benchmark windows and which items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), keep_text=False)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
