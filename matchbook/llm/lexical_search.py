"""Find the documents that match queries best by their words, with whole-number BM25 scores.

Documents are scanned once for the words of all queries.  Then each task ranks
its own documents in blocks: a query's short posting lists are summed first,
and the sums take part as one more list when the long ones are passed document
by document.  Every list has a highest score, so lists and documents that
cannot reach the best ones any more are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchbook.llm.batches import add_columns, stored
from matchbook.llm.words import LOWER, scan_words

#: Query text that is searched for at once; more is worked through in several passes.
BLOCK_BYTES = 4 << 20
#: Documents whose posting lists a task holds at once, those passed in one step, and the length of a short list.
DOCUMENTS, STEP, SHORT = 32_768, 4096, 1024
#: Stands for a null document id, which ranks last.
NO_ID = (1 << 63) - 1


class Queries:
    """A block of queries and their words, which are looked up by hash and confirmed byte by byte."""

    def __init__(self, rows: list[tuple[int | None, str | None]]):
        self.ids = [item for item, _ in rows]
        words = scan_words(pa.array([text for _, text in rows], pa.string()))
        spelled = [words.text(i, 1) for i in range(len(words.hash))]
        hash_of = dict(zip(spelled, words.hash.tolist()))
        terms = sorted(hash_of, key=lambda t: (hash_of[t], t))
        number = {t: k for k, t in enumerate(terms)}
        self.hash = np.array([hash_of[t] for t in terms], np.uint64)
        self.size = np.array([len(t) for t in terms], np.int64)
        self.data = np.frombuffer(b"".join(terms), np.uint8)
        self.ties = max(Counter(hash_of.values()).values(), default=0)
        self.terms = [Counter(number[t] for t in spelled[a:b]) for a, b in zip(words.first, words.first[1:])]

    def count(self, column: pa.Array) -> list[pa.Array]:
        """For each text its number of words, the query words it holds, and how often it holds each."""
        words, n = scan_words(column), len(self.hash)
        found = [np.zeros((2, 0), np.int64)]
        for tie in range(self.ties):
            term = np.searchsorted(self.hash, words.hash) + tie
            at = np.flatnonzero(self.hash[np.minimum(term, n - 1)] == words.hash)
            at = at[term[at] < n]
            found.append(self._confirm(words, at, term[at]))
        at, term = np.concatenate(found, 1)
        row = np.searchsorted(words.first, at, "right") - 1
        keys, times = np.unique(row * max(1, n) + term, return_counts=True)
        row, term = np.divmod(keys, max(1, n))
        first = pa.array(np.searchsorted(row, np.arange(len(column) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(first, pa.array(x.astype(np.int32))) for x in (term, times)]
        return [pa.array(np.diff(words.first), pa.int64()), *lists]

    def _confirm(self, words, at: np.ndarray, term: np.ndarray) -> np.ndarray:
        """The pairs (word, term) that are spelled alike."""
        size = words.end[at] - words.start[at]
        at, term, size = (x[size == self.size[term]] for x in (at, term, size))
        if not len(at):
            return np.zeros((2, 0), np.int64)
        begin = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(begin, size)
        own = np.repeat((np.cumsum(self.size) - self.size)[term], size)
        equal = LOWER[words.data[place + np.repeat(words.start[at], size)]] == self.data[place + own]
        return np.stack([at, term])[:, np.logical_and.reduceat(equal, begin)]


class Ranking:
    """The best documents seen so far for one query."""

    def __init__(self, k: int):
        self.k, self.score, self.id, self.least = k, np.zeros(0, np.int64), np.zeros(0, np.int64), 1

    def add(self, score: np.ndarray, ids: np.ndarray) -> None:
        """Take in documents; ``least`` becomes the score that others must reach."""
        good = score >= self.least
        if good.any():
            score, ids = np.r_[self.score, score[good]], np.r_[self.id, ids[good]]
            order = np.lexsort((ids, -score))[:self.k]
            self.score, self.id = score[order], ids[order]
            if len(order) == self.k:
                self.least = int(self.score[-1])


def rank_block(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Ranking) -> None:
    """Add the documents of a block to ``best``.

    ``lists`` has the documents of each query word, in order, and what the
    word adds to their scores; ``ids`` names the documents.
    """
    short = [x for x in lists if len(x[0]) <= SHORT]
    lists = [x for x in lists if len(x[0]) > SHORT]
    if short:
        docs, place = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        total = np.zeros(len(docs), np.int64)
        np.add.at(total, place, np.concatenate([s for _, s in short]))
        lists.append((docs, total))
        if len(docs) >= best.k:
            best.least = max(best.least, int(np.partition(total, -best.k)[-best.k]))
    lists = sorted(((int(s.max()), d, s) for d, s in lists if len(d)), key=lambda x: x[0])
    reach = np.cumsum([most for most, _, _ in lists])
    for begin in range(0, len(ids), STEP):
        # Documents that only the lists before this one hold stay below the least score.
        needed = int(np.searchsorted(reach, best.least))
        if needed == len(lists):
            return
        total = np.zeros(min(STEP, len(ids) - begin), np.int64)
        for _, docs, score in lists[needed:]:
            i, j = np.searchsorted(docs, (begin, begin + STEP))
            total[docs[i:j] - begin] += score[i:j]
        docs = np.flatnonzero(total)
        for k in range(needed - 1, -1, -1):
            docs = docs[total[docs] + reach[k] >= best.least]
            if not len(docs):
                break
            _, held, score = lists[k]
            at = np.minimum(np.searchsorted(held, docs + begin), len(held) - 1)
            total[docs] += np.where(held[at] == docs + begin, score[at], 0)
        best.add(total[docs], ids[docs + begin])


def _rank(batches: Iterator[pa.RecordBatch], queries: Queries, weight: np.ndarray, documents: int, words: int,
          k: int) -> Iterator[pa.RecordBatch]:
    """The best ``k`` of a task's documents for each query."""
    best = [Ranking(k) for _ in queries.terms]
    for batch in batches:
        for block in (batch.slice(a, DOCUMENTS) for a in range(0, batch.num_rows, DOCUMENTS)):
            term, times = (block.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
            doc = np.repeat(np.arange(block.num_rows), block.column("terms").value_lengths().to_numpy())
            order = np.argsort(term, kind="stable")
            term, times, doc = term[order], times[order], doc[order]
            m = 25 + 75 * block.column("n_words").to_numpy() * documents // max(1, words)
            score = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * m[doc]))
            first = np.searchsorted(term, np.arange(len(weight) + 1))
            ids = block.column("doc").to_numpy()
            for held, ranking in zip(queries.terms, best):
                lists = [(doc[first[t]:first[t + 1]], n * score[first[t]:first[t + 1]]) for t, n in held.items()
                         if first[t] < first[t + 1]]
                if lists:
                    rank_block(lists, ids, ranking)
    sizes = [len(r.id) for r in best]
    yield pa.RecordBatch.from_arrays([
        pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array([i for i, n in zip(queries.ids, sizes) for _ in range(n)], pa.int64()),
        pa.array(np.concatenate([r.id for r in best] or [np.zeros(0, np.int64)])),
        pa.array(np.concatenate([r.score for r in best] or [np.zeros(0, np.int64)]))], names=["query", "item", "doc", "score"])


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                     item_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    with A-Z lower-cased.  A document's score adds up, over the item's words
    with repeats, the word's weight times its damped count in the document.
    Only scores above 0 are ranked; of equal scores the lower id comes first.
    Null texts have no words.  Repeated documents are ranked each for itself,
    and null ids last.  Equal items count once; items of one id with different
    texts are ranked apart.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).filter(
        "text is not null").distinct()
    parts = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.col(text_col).alias("text"))
    found = []
    for part in range(parts):
        block = asked.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        queries = Queries([tuple(r) for r in block.toLocalIterator()])
        shared = spark.sparkContext.broadcast(queries)
        counted = stored(add_columns(texts, "text", "n_words long, terms array<int>, times array<int>",
                                     lambda column, shared=shared: shared.value.count(column), keep=False))
        total = counted.agg(F.count_if(F.col("n_words") > 0), F.sum("n_words")).first()
        documents, words = total[0], total[1] or 0
        holders = np.zeros(len(queries.hash), np.int64)
        # One row for each word of the block's queries.
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = n
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

        def rank(batches, shared=shared, weight=weight, documents=documents, words=words):
            return _rank(batches, shared.value, weight, documents, words, k)

        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        ranked = counted.mapInArrow(rank, "query long, item long, doc long, score long")
        found.append(ranked.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))
    return reduce(DataFrame.unionAll, found).select(
        F.col("item").alias(item_col), "rank", F.when(F.col("doc") < NO_ID, F.col("doc")).alias(id_col), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest in words to every benchmark item."""
    return search_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
