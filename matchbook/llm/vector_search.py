"""Find the vectors with the largest inner products to given ones, approximately.

Vectors of similar length are dealt out to shards.  Each shard gets a directed
proximity graph, every query walks the graph of every shard, and what the walks
find is ranked by exact inner products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchbook.llm.batches import stored
from matchbook.llm.neighbour_graph import build, medoid, walk
from matchbook.shipping import ship_package

#: Vectors in a shard, queries that search it in one task, and vectors that a search keeps in view.
SHARD, BLOCK, BEAM = 16_000, 20_000, 160
_LISTS = pa.list_(pa.int32())


def is_usable(vector: Column) -> Column:
    """True for a vector without null or non-finite components that is not zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _space(vector: Column) -> Column:
    """Vectors of one space have equal dimensions, and lengths within a factor of two."""
    most = F.array_max(F.transform(vector, F.abs))
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / most) * (x / most))
    return F.struct(F.size(vector).alias("size"), F.round(F.log2(most) + F.log2(squares) / 2).cast("int").alias("length"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _points(vectors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points whose distances order the vectors by their inner product with a query.

    All vectors are lifted to one length by a further coordinate, which is zero for queries.
    """
    unit = np.abs(vectors).max(initial=1e-300)
    scaled = vectors / unit
    squares = (scaled ** 2).sum(1)
    lift = np.sqrt(squares.max(initial=0) - squares)
    own = np.abs(queries).max(1, keepdims=True, initial=1e-300)
    asked = queries / own
    asked /= np.linalg.norm(asked, axis=1, keepdims=True)
    return np.c_[scaled, lift].astype(np.float32), np.c_[asked, np.zeros(len(asked))].astype(np.float32)


def _build_shard(shard: pa.Table) -> pa.Table:
    """The shard with each vector's place and its neighbours' places."""
    vectors = _matrix(shard["vector"])
    near = build(_points(vectors, vectors[:0])[0])
    ends = pa.array(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32))
    lists = pa.ListArray.from_arrays(ends, pa.array(near.reshape(-1).astype(np.int32)))
    return shard.append_column("place", pa.array(np.arange(len(near)), pa.int32())).append_column("near", lists)


def _search_shard(shard: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The best ``k`` ids of a shard for each query."""
    found = {"query": np.zeros(0, np.int64), "id": np.zeros(0, np.int64), "score": np.zeros(0)}
    if len(shard) and len(asked):
        shard = shard.sort_by("place")
        vectors, queries = _matrix(shard["vector"]), _matrix(asked["vector"])
        points, targets = _points(vectors, queries)
        nodes, _ = walk(points, _matrix(shard["near"]), medoid(points), targets, BEAM)
        query, column = np.nonzero(nodes >= 0)
        node = nodes[query, column]
        score = np.concatenate([np.einsum("nd,nd->n", queries[query[a:a + 65536]], vectors[node[a:a + 65536]])
                                for a in range(0, len(query), 65536)])
        ids = shard["ids"].combine_chunks()
        first, ids = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
        query, node, score = _first_of_each(query, (ids[first[node]], -score), k, node, score)
        copies = np.diff(first)[node]
        at = np.repeat(first[node] - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
        query, score, ids = np.repeat(query, copies), np.repeat(score, copies), ids[at]
        query, ids, score = _first_of_each(query, (ids, -score), k, ids, score)
        found = {"query": asked["query"].to_numpy()[query], "id": ids, "score": score}
    return pa.table(found)


def _first_of_each(query: np.ndarray, order: tuple[np.ndarray, ...], k: int, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first ``k`` entries of each query, in an order given as for ``np.lexsort``."""
    sort = np.lexsort((*order, query))
    query = query[sort]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[first], *[v[sort][first] for v in values]


def search_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                   shard: int = SHARD, block: int = BLOCK) -> DataFrame:
    """The ``k`` vectors with the largest inner products to each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` selects the rows that are searched for, among all other rows.
    Of equal scores the smaller id comes first.  Vectors that are null, zero,
    or hold null or non-finite components take no part, nor do rows without
    an id; vectors of different lengths are not compared.  Of rows with equal
    ids the one with the lowest vector counts.  Equal vectors are indexed and
    searched for once, so any number of copies is as good as one.

    The work is that of every query in every shard, so for very large tables
    ``shard`` should be as large as a task's memory allows.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = stored(rows.filter(F.col("id").isNotNull() & is_usable(F.col("vector"))).groupBy("id").agg(
        F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    # A query needs at most k copies of a vector besides itself.
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).filter(F.col("copy") <= k + 1)
    nodes = stored(copies.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn(
        "space", _space(F.col("vector"))))
    spaces = stored(nodes.groupBy("space").agg(F.ceil(F.count("*") / shard).cast("int").alias("shards")))
    placed = nodes.join(spaces, "space").select(
        F.concat_ws(":", "space.size", "space.length", F.pmod(F.xxhash64(F.col("ids")[0]), "shards")).alias("shard"), "vector", "ids")
    graph = stored(placed.groupBy("shard").applyInArrow(
        _build_shard, "shard string, vector array<double>, ids array<long>, place int, near array<int>"))

    asking = rows.filter("asks")
    asked = stored(asking.groupBy("vector").agg(F.min("id").alias("query")))
    blocks = 1 + asked.count() // block
    part = F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")
    every = spaces.select("space.size", F.explode(F.transform(F.sequence(F.lit(0), F.col("shards") - 1), lambda i: F.concat_ws(
        ":", "space.size", "space.length", i))).alias("to"))
    sent = asked.withColumn("size", F.size("vector")).join(every, "size").select("to", part.alias("part"), "query", "vector")
    held = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = held.groupBy("shard", "block").cogroup(sent.groupBy("to", "part")).applyInArrow(
        lambda left, right: _search_shard(left, right, k + 1), "query long, id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    best = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
    best = stored(best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("best")))

    # Each query's own row leaves the list of its vector.
    queries = asking.join(asked, "vector").select("query", F.col("id").alias("query_id")).join(best, "query")
    others = F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, k)
    return queries.select("query_id", F.posexplode(others).alias("rank", "found")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("found.id").alias(id_col), "found.score")


def measure_recall(vectors: DataFrame, found: DataFrame, k: int = 20, queries: int = 200, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> float:
    """The share of true neighbours in ``found``, for up to ``queries`` of its queries compared with all vectors."""
    drawn = found.select("query_id").distinct().orderBy(F.xxhash64("query_id")).limit(queries)
    usable = vectors.filter(is_usable(F.col(vector_col).cast("array<double>")) & F.col(id_col).isNotNull())
    asked = usable.join(F.broadcast(drawn), F.col(id_col) == F.col("query_id"), "left_semi").toPandas()
    if asked.empty:
        return 1.0
    shared = vectors.sparkSession.sparkContext.broadcast(
        (asked[id_col].to_numpy(), np.stack(asked[vector_col]).astype(float)))

    def compare(batches):
        ids, points = shared.value
        for batch in batches:
            batch = batch[batch[vector_col].map(len) == points.shape[1]]
            score = points @ np.stack(batch[vector_col]).astype(float).T if len(batch) else np.zeros((len(ids), 0))
            score[ids[:, None] == batch[id_col].to_numpy()] = -np.inf
            top = np.argsort(-score, 1, kind="stable")[:, :k]
            yield pd.DataFrame({"query_id": np.repeat(ids, top.shape[1]), "score": np.take_along_axis(score, top, 1).reshape(-1)})

    true = usable.select(id_col, vector_col).mapInPandas(compare, "query_id long, score double").filter(F.col("score") > float("-inf"))
    nearest = true.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))).filter(
        F.col("rank") <= k).groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    both = nearest.join(found, "query_id", "left").groupBy("query_id", "n").agg(
        F.count_if(F.col("score") >= F.col("least") - 1e-9 * F.abs("least")).alias("hits"))
    total = both.agg(F.sum("n").alias("n"), F.sum(F.least("n", "hits")).alias("hits")).first()
    return total["hits"] / total["n"] if total["n"] else 1.0


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth embedding."""
    return search_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
