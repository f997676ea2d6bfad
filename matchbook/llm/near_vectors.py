"""Link embeddings that point in nearly the same direction, within equal labels.

Each label's vectors are dealt out to overlapping clusters, level by level.  Every cluster
builds a proximity graph; a vector's neighbours from all of its clusters are
united, and range searches in the graph find the links, which are confirmed in
double precision.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.components import connect
from matchbook.llm.vector_graph import build_graph, lowest_linked, search_range
from matchbook.shipping import ship_package
from matchbook.sources.tables import ensure_checkpoint_dir

LEAST = 0.98
#: Vectors that a cluster may have, clusters that a vector joins at most when one is split, and vectors that centres are fitted on.
CLUSTER, OVERLAP, SAMPLE = 800, 4, 4096
#: New clusters that one is split into at most, how often, and vectors that one task deals out.
BRANCHES, LEVELS, PART = 64, 10, 8192


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision, for finite components of any size."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, count: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Centres of ``count`` clusters of unit vectors, by spherical k-means."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), count, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, vectors)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, total / np.maximum(length, 1e-9), centres)
    return centres


def close_centres(vectors: np.ndarray, centres: np.ndarray, margin: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (vector, centre): each vector's nearest centre, and up to ``OVERLAP`` - 1 more that are at most ``margin`` radians farther."""
    angle = np.arccos(np.clip(vectors @ centres.T, -1, 1))
    rank = angle.argsort(1, kind="stable").argsort(1)
    return np.nonzero((rank < OVERLAP) & (angle <= angle.min(1, keepdims=True) + margin))


def _fit(drawn: pd.DataFrame, cluster: int, margin: float) -> pd.DataFrame:
    """Centres that split a cluster, or no row where its vectors lie too close together for that."""
    vectors, size = _unit(np.stack(drawn["vector"])), int(drawn["size"].iloc[0])
    centres = fit_centres(vectors, max(1, min(BRANCHES, -(-2 * size // cluster), len(vectors) // 8)))
    share = np.bincount(close_centres(vectors, centres, margin)[1]) / len(vectors)
    row = pd.DataFrame({"space": drawn["space"].iloc[:1], "cluster": drawn["cluster"].iloc[:1],
                        "centres": [centres.ravel()], "parts": [-(-size // PART)]})
    return row if (share ** 2).sum() <= 0.7 else row.iloc[:0]


def _split(members: pa.Table, fitted: pa.Table, margin: float) -> pa.Table:
    """The members once for each new cluster that they belong to."""
    vectors = _unit(members["vector"].combine_chunks().flatten().to_numpy().reshape(len(members), -1))
    centres = fitted["centres"].combine_chunks().flatten().to_numpy().reshape(-1, vectors.shape[1])
    row, centre = close_centres(vectors, centres, margin)
    dealt = members.select(["space", "cluster", "node", "copies", "vector"]).take(pa.array(row))
    numbers = dealt["cluster"].to_numpy() * (BRANCHES + 1) + centre + 1
    return dealt.set_column(1, "cluster", pa.array(numbers, pa.int64()))


def deal_out(nodes: DataFrame, cluster: int, sample: int, margin: float) -> DataFrame:
    """``nodes`` with the ``cluster`` of their space that they belong to, one row for each.

    Clusters of more than ``cluster`` vectors are split again and again, each
    by centres fitted on about ``sample`` of its own vectors, so the cost of a
    vector grows with the number of levels only.  A cluster stays whole where
    splitting it would mostly repeat its members.
    """
    columns = ["space", "cluster", "node", "copies", "vector"]
    waiting, settled = nodes.withColumn("cluster", F.lit(0).cast("long")).select(columns), []
    for _ in range(LEVELS):
        sizes = waiting.groupBy("space", "cluster").agg(F.count("*").alias("size")).filter(F.col("size") > cluster).checkpoint()
        drawn = waiting.join(sizes, ["space", "cluster"]).filter(F.pmod(F.xxhash64("node"), "size") < sample)
        centres = drawn.select("space", "cluster", "size", "vector").groupBy("space", "cluster").applyInPandas(
            lambda group: _fit(group, cluster, margin), "space string, cluster long, centres array<double>, parts int").checkpoint()
        if centres.isEmpty():
            break
        placed = waiting.join(centres.select("space", "cluster", "parts"), ["space", "cluster"], "left")
        settled.append(placed.filter("parts is null").select(columns))
        large = placed.filter("parts is not null").withColumn("part", F.pmod(F.hash("node"), "parts"))
        keys = ["space", "cluster", "part"]
        every = centres.selectExpr("space as space", "cluster as cluster", "centres as centres", "explode(sequence(0, parts - 1)) as part")
        waiting = large.groupBy(keys).cogroup(every.groupBy(keys)).applyInArrow(
            lambda members, fitted: _split(members, fitted, margin),
            "space string, cluster long, node long, copies long, vector array<double>").checkpoint()
    return reduce(DataFrame.unionByName, settled, waiting)


def _build(members: pd.DataFrame) -> pd.DataFrame:
    ids = members["node"].to_numpy()
    begin, end = build_graph(_unit(np.stack(members["vector"])).astype(np.float32))
    return pd.DataFrame({"node": ids, "cluster": members["cluster"], "near": np.split(ids[end], np.searchsorted(begin, np.arange(1, len(ids))))})


def _padded(lists: pd.Series, filler: int) -> np.ndarray:
    """Lists of numbers as rows of one array, short ones filled up."""
    table = np.full((len(lists), max(map(len, lists))), filler, np.int64)
    for row, numbers in zip(table, lists):
        row[:len(numbers)] = numbers
    return table


def _search(members: pd.DataFrame, least: float) -> pd.DataFrame:
    """For each query its number of links that count here, and a link to the lowest node of its group here."""
    stored, asked = members[members["stored"]], members[~members["stored"]]
    if stored.empty or asked.empty:
        return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
    ids, order = np.unique(stored["node"].to_numpy(), return_index=True)
    stored = stored.iloc[order]
    vectors, queries = _unit(np.stack(stored["vector"])), _unit(np.stack(asked["vector"]))
    begin = np.repeat(np.arange(len(ids)), stored["near"].map(len))
    near = np.concatenate([*stored["near"], np.zeros(0, np.int64)]).astype(np.int64)
    end = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
    links = np.stack([begin, end])[:, ids[end] == near]
    names = asked["node"].to_numpy()
    near = np.concatenate([names, *asked["near"]]).astype(np.int64)
    query = np.r_[np.arange(len(names)), np.repeat(np.arange(len(names)), asked["near"].map(len))]
    place = np.minimum(np.searchsorted(ids, near), len(ids) - 1)
    known = np.stack([query, place])[:, ids[place] == near]
    q, v = search_range(vectors.astype(np.float32), links, queries.astype(np.float32), least, known)
    keep = names[q] != ids[v]
    q, v = q[keep], v[keep]
    sure = np.concatenate([np.einsum("nd,nd->n", queries[q[a:a + 65536]], vectors[v[a:a + 65536]]) >= least
                           for a in range(0, len(q), 65536)] or [np.zeros(0, bool)])
    q, v = q[sure], v[sure]
    here = members["cluster"].iloc[0]
    x, y = _padded(asked["clusters"], -1)[q], _padded(stored["clusters"], -2)[v]
    none = np.iinfo(np.int64).max
    first = np.where((x[:, :, None] == y[:, None, :]).any(2), x, none).min(1, initial=none)
    n = np.bincount(q, stored["copies"].to_numpy()[v] * (first == here), len(names)).astype(np.int64)
    every, place = np.unique(np.r_[names, ids], return_inverse=True)
    root = lowest_linked(place[q], place[len(names) + v], len(every))
    moved = np.flatnonzero(root != np.arange(len(every)))
    return pd.DataFrame({"a": np.r_[names, every[moved]], "b": np.r_[names, every[root[moved]]],
                         "n": np.r_[n, np.zeros(len(moved), np.int64)]})


def link_vectors(vectors: DataFrame, least: float = LEAST, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", cluster: int = CLUSTER, sample: int = SAMPLE) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label whose cosine is ``least`` or more are linked.
    ``component_id`` is the smallest id that links lead to, the vector's own
    included; ``kept`` is true where both are equal.  Null labels, null or
    zero vectors, vectors with null or non-finite components, and vectors of
    different lengths link with nothing.  Repeated rows are linked with each
    other.  Equal vectors are searched for once.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0) & F.col(label_col).isNotNull())
    space = F.concat_ws(":", F.size(vector), F.col(label_col).cast("string"))
    rows = vectors.select(F.col(id_col).alias("id"), F.when(sound, space).alias("space"), F.when(sound, vector).alias("vector"),
                          F.monotonically_increasing_id().alias("row")).checkpoint()
    nodes = rows.filter("space is not null").groupBy("space", "vector").agg(
        F.min("row").alias("node"), F.count("*").alias("copies")).checkpoint()
    members = deal_out(nodes, cluster, sample, float(np.arccos(least)) / 2).checkpoint()
    slices = members.groupBy("space", "cluster").agg(F.ceil(F.count("*") / (3 * cluster)).cast("int").alias("slices"))
    members = members.join(slices, ["space", "cluster"]).withColumn("slice", F.pmod(F.hash("node"), "slices")).checkpoint()

    near = members.select("space", "cluster", "slice", "node", "vector").groupBy("space", "cluster", "slice").applyInPandas(
        _build, "node long, cluster long, near array<long>")
    graph = near.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"),
                                     F.collect_set("cluster").alias("clusters")).checkpoint()
    ready = members.join(graph, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    columns = ["space", "cluster", "node", "vector", "clusters", "copies", "near"]
    stored = ready.select(*columns, F.lit(True).alias("stored"), F.col("slice").alias("in"), F.col("other").alias("from"))
    asked = ready.select(*columns, F.lit(False).alias("stored"),
                         F.col("other").alias("in"), F.col("slice").alias("from"))
    found = stored.unionByName(asked).groupBy("space", "cluster", "in", "from").applyInPandas(
        lambda group: _search(group, least), "a long, b long, n long").checkpoint()

    roots = connect(found.select("a", "b").filter("a != b").distinct())
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    linked = nodes.join(counts, "node").join(roots, "node", "left").select(
        "space", "vector", (F.col("n") + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")).checkpoint()
    known = rows.join(linked, ["space", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "row").alias("root")).checkpoint()
    lowest = known.groupBy("root").agg(F.min("id").alias("component_id")).checkpoint()
    return known.join(lowest, "root").select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def measure_recall(vectors: DataFrame, linked: DataFrame, queries: int = 200, least: float = LEAST) -> float:
    """The share of true links that ``linked`` counts, for up to ``queries`` vectors compared with all others."""
    asked = vectors.orderBy(F.xxhash64("vec_id")).limit(queries).toPandas()
    asked = asked[asked["label"].notna()]
    shared = vectors.sparkSession.sparkContext.broadcast(
        {label: (g["vec_id"].to_numpy(), _unit(np.stack(g["embedding"]).astype(float))) for label, g in asked.groupby("label")})

    def compare(batches):
        for batch in batches:
            for label, group in batch.groupby("label"):
                if label in shared.value:
                    ids, points = shared.value[label]
                    near = points @ _unit(np.stack(group["embedding"]).astype(float)).T >= least
                    near &= ids[:, None] != group["vec_id"].to_numpy()
                    yield pd.DataFrame({"vec_id": ids, "n": near.sum(1)})

    true = vectors.mapInPandas(compare, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    both = true.join(linked, "vec_id").agg(F.sum("n").alias("n"), F.sum(F.least("n", "n_links")).alias("found")).first()
    return both["found"] / both["n"] if both["n"] else 1.0


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the component of every embedding."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
