"""Pack groups of documents into shards by best fit, largest groups first.

Groups of one size are interchangeable, so only the number of groups of each
size reaches the driver, which decides how many of them go to which shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.numbering import number_within
from matchbook.sources.tables import ensure_checkpoint_dir

SHARDS = 8


class BinTree:
    """Bins ordered by their remaining capacity, in a tree balanced by random priorities.

    A node is (key, priority, smaller nodes, larger nodes); a key is
    (remaining capacity, bin).
    """

    def __init__(self) -> None:
        self.root: tuple | None = None

    def _split(self, node: tuple | None, key: tuple[int, int]) -> tuple[tuple | None, tuple | None]:
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return (node[0], node[1], node[2], low), high
        low, high = self._split(node[2], key)
        return low, (node[0], node[1], high, node[3])

    def _join(self, a: tuple | None, b: tuple | None) -> tuple | None:
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            return a[0], a[1], a[2], self._join(a[3], b)
        return b[0], b[1], self._join(a, b[2]), b[3]

    def add(self, remaining: int, number: int) -> None:
        priority = hashlib.blake2b(repr((remaining, number)).encode(), digest_size=8).digest()
        low, high = self._split(self.root, (remaining, number))
        self.root = self._join(self._join(low, ((remaining, number), priority, None, None)), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity that ``size`` fits."""
        low, high = self._split(self.root, (size, -1))
        if high is None:
            return None
        best = high
        while best[2] is not None:
            best = best[2]
        self.root = self._join(low, self._split(high, (best[0][0], best[0][1] + 1))[1])
        return best[0]


def pack(sizes: Iterable[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int]]:
    """Best-fit-decreasing packing of ``(size, groups of that size)`` into bins of ``capacity``.

    Returns ``(size, first, last, bin)``: groups ``first`` to ``last - 1`` of a
    size go to the bin.  Bins open as needed.  The bin that one group fits
    tightest is also the tightest for the next of its size, so it takes as
    many as fit at once.
    """
    tree, bins, runs = BinTree(), 0, []
    for size, groups in sorted(sizes, reverse=True):
        done = 0
        while done < groups:
            remaining, number = tree.take_tightest(size) or (capacity, bins)
            bins = max(bins, number + 1)
            fit = min(groups - done, max(1, remaining // size))
            runs.append((size, done, done + fit, number))
            tree.add(max(0, remaining - fit * size), number)
            done += fit
    return runs


def pack_evenly(sizes: Iterable[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """As ``pack``, with the least capacity found for which ``shards`` bins suffice.

    A group larger than an even share gets a shard of its own first.
    """
    left, runs, used = dict(sizes), [], 0
    total = sum(size * n for size, n in left.items())
    alone: dict[int, int] = {}
    while left and used < shards - 1 and max(left) * (shards - used) > total:
        size = max(left)
        runs.append((size, alone.get(size, 0), alone.get(size, 0) + 1, used))
        alone[size], used, total = alone.get(size, 0) + 1, used + 1, total - size
        left[size] -= 1
        left = {s: n for s, n in left.items() if n}
    if not left:
        return runs
    low = max(max(left), -(-total // (shards - used)))
    high = low + max(left)
    best = pack(left.items(), high)
    while low < high:
        middle = (low + high) // 2
        tried = pack(left.items(), middle)
        if max(r[3] for r in tried) < shards - used:
            best, high = tried, middle
        else:
            low = middle + 1
    return runs + [(s, a + alone.get(s, 0), b + alone.get(s, 0), n + used) for s, a, b, n in best]


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and gapless ``slot`` in the shard.

    The size is the text's UTF-8 length plus 1.  Documents with equal texts
    form a group that stays in one shard; null counts as an empty text.  Slots
    follow the ids, null first; repeated ids get different slots.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.md5(text).alias("copies")).checkpoint()
    groups = rows.groupBy("copies").agg(F.sum("size").alias("weight"))
    sizes = groups.groupBy("weight").agg(F.count("*")).collect()
    runs = spark.createDataFrame(pack_evenly([tuple(r) for r in sizes], shards) or [(0, 0, 0, 0)],
                                 "weight long, first long, last long, shard int")
    ranked = number_within(groups, "weight", ["copies"], "nth")
    placed = ranked.join(runs, "weight").filter("nth >= first and nth < last").select("copies", "shard").checkpoint()
    return number_within(rows.join(placed, "copies"), "shard", [id_col, "copies"], "slot").drop("copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                                      F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
