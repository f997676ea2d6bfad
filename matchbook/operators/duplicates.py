"""Duplicate detection without comparing all pairs.

Sorted neighbourhood: inside each phonetic block, rows are sorted by standard
name (binary order, ties by id) and each row is paired with the next one.  A
block of n rows gives n - 1 candidates.  Candidates whose standard names
have trigram similarity strictly above 0.7 form the duplicate report.

A single block can hold a large share of all rows (one chain with thousands
of branches under one name), and a window partitioned by block would put it
in one task.  Instead the rows are range-partitioned on (block, name, id),
so a hot block is spread over many partitions; each task pairs neighbours
inside its partition and reports its first and last row, and the pairs that
cross a partition boundary are formed from those boundary rows, one or two
per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from matchbook.operators.layout import compute_once, score_sets
from matchbook.shipping import ship_package
from matchbook.sources.tables import ensure_checkpoint_dir
from matchbook.functions import similarity as S

_NEIGHBOR_SCHEMA = StructType(
    [
        StructField("kind", StringType()),
        StructField("part", IntegerType()),
        StructField("id_a", LongType()),
        StructField("empresa_a", StringType()),
        StructField("id_b", LongType()),
        StructField("empresa_b", StringType()),
        StructField("block", StringType()),
    ]
)


def _pairs_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pair consecutive rows of one sorted partition; report its first and last row."""
    part = TaskContext.get().partitionId()
    first = None
    last = None
    for pdf in batches:
        if pdf.empty:
            continue
        if last is not None:
            pdf = pd.concat([last, pdf], ignore_index=True)
        elif first is None:
            first = pdf.iloc[:1]
        blocks = pdf["block"].to_numpy()
        ids = pdf["id"].to_numpy()
        names = pdf["name"].to_numpy()
        same = blocks[1:] == blocks[:-1]
        if same.any():
            yield pd.DataFrame(
                {
                    "kind": "pair",
                    "part": part,
                    "id_a": ids[:-1][same],
                    "empresa_a": names[:-1][same],
                    "id_b": ids[1:][same],
                    "empresa_b": names[1:][same],
                    "block": blocks[:-1][same],
                }
            )
        last = pdf.iloc[-1:].reset_index(drop=True)
    if first is not None:
        edge = pd.concat([first, last], ignore_index=True)
        yield pd.DataFrame(
            {
                "kind": ["first", "last"],
                "part": part,
                "id_a": edge["id"].to_numpy(),
                "empresa_a": edge["name"].to_numpy(),
                "id_b": pd.array([None, None], dtype="Int64"),
                "empresa_b": [None, None],
                "block": edge["block"].to_numpy(),
            }
        )


def ranged_rows(golden: DataFrame, block_col: str = "fonetica_primaria", name_col: str = "nome_padronizado",
                id_col: str = "id_golden", partitions: int | None = None, collation: str | None = None) -> DataFrame:
    """``(block, name, id)`` range-partitioned and sorted on all three.

    With a ``collation`` names are sorted by it first, then by code points.

    Without a fixed count, adaptive execution may merge adjacent ranges,
    which keeps each task's rows contiguous in the sort order.
    """
    rows = golden.filter(F.col(block_col).isNotNull()).select(
        F.col(block_col).alias("block"), F.col(name_col).alias("name"), F.col(id_col).cast("long").alias("id")
    )
    keys = ["block", *([F.collate("name", collation)] if collation else []), "name", "id"]
    ranged = rows.repartitionByRange(partitions, *keys) if partitions else rows.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


#: Rows whose pairs one task makes and scores: far fewer than their bytes suggest, as scoring is slow.
ROWS_PER_TASK = 50_000


def neighbor_pairs(golden: DataFrame, block_col: str = "fonetica_primaria",
                   name_col: str = "nome_padronizado", id_col: str = "id_golden",
                   partitions: int | None = None, collation: str | None = None) -> DataFrame:
    """Sorted-neighbourhood candidates ``(id_a, empresa_a, id_b, empresa_b, block)``.

    Rows with a NULL block are left out; '' is a block.  The per-partition
    pass is checkpointed so that the pairs and the boundary rows come from
    the same run (the session needs a checkpoint directory).  Without a fixed
    count, the number of ``partitions`` follows from the number of rows.
    """
    spark = golden.sparkSession
    if partitions is None:
        partitions = max(spark.sparkContext.defaultParallelism, math.ceil(golden.count() / ROWS_PER_TASK))
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    ranged = ranged_rows(golden, block_col, name_col, id_col, partitions, collation)
    done = ranged.mapInPandas(_pairs_in_partition, _NEIGHBOR_SCHEMA).checkpoint(eager=True)
    inner = done.filter(F.col("kind") == "pair")
    edges = done.filter(F.col("kind") != "pair")
    # Boundary rows, at most two per partition, in partition order: each
    # partition's last row meets the next non-empty partition's first row.
    order = Window.orderBy("part", F.when(F.col("kind") == "first", 0).otherwise(1))
    crossing = (
        edges.select(
            "kind", "block",
            F.col("id_a").alias("id_a"), F.col("empresa_a").alias("empresa_a"),
            F.lead("kind").over(order).alias("_next_kind"),
            F.lead("id_a").over(order).alias("id_b"),
            F.lead("empresa_a").over(order).alias("empresa_b"),
            F.lead("block").over(order).alias("_next_block"),
        )
        .filter(
            (F.col("kind") == "last")
            & (F.col("_next_kind") == "first")
            & (F.col("block") == F.col("_next_block"))
        )
        .select("id_a", "empresa_a", "id_b", "empresa_b", "block")
    )
    return inner.select("id_a", "empresa_a", "id_b", "empresa_b", "block").unionByName(crossing)


def score_pairs(pairs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Keep candidates whose standard names score strictly above ``threshold``.

    Trigram sets are made for different names only.  A name scores 1 with
    itself, or 0 if it has no trigrams.
    """
    a, b = F.col("empresa_a"), F.col("empresa_b")
    sets = compute_once(pairs, _a=F.when(a != b, S.trigrams(a)), _b=F.when(a != b, S.trigrams(b)))
    score = F.when(a == b, S.has_trigrams(a).cast("float")).otherwise(F.col("score"))
    return (
        score_sets(sets, "_a", "_b")
        .select("id_a", "empresa_a", "id_b", "empresa_b", score.alias("score"))
        .filter(S.passes(F.col("score"), threshold, strict=True))
    )


def duplicate_report(golden: DataFrame, threshold: float = 0.7, **kwargs) -> DataFrame:
    """Neighbour pairs within primary-key blocks with similarity above ``threshold``."""
    return score_pairs(neighbor_pairs(golden, **kwargs), threshold)


def duplicate_report_both_keys(golden: DataFrame, threshold: float = 0.7, **kwargs) -> DataFrame:
    """The report with candidates from primary-key and alternate-key blocks.

    Each pair appears once, with ``found_by`` = 'primary', 'alternate' or
    'both', so the pairs that primary blocking alone misses can be counted.
    """
    prim = duplicate_report(golden, threshold, **kwargs).withColumn("_p", F.lit(True))
    alt_pairs = neighbor_pairs(golden, block_col="fonetica_secundaria", **kwargs)
    alt = score_pairs(alt_pairs, threshold).withColumn(
        "_a", F.lit(True)
    )
    keys = ["id_a", "empresa_a", "id_b", "empresa_b", "score"]
    both = prim.join(alt, keys, "full_outer")
    found = (
        F.when(F.col("_p") & F.col("_a"), F.lit("both"))
        .when(F.col("_p"), F.lit("primary"))
        .otherwise(F.lit("alternate"))
    )
    return both.select(*keys, found.alias("found_by"))


def duplicate_report_collated(golden: DataFrame, threshold: float = 0.7, collation: str = "en_USA", **kwargs) -> DataFrame:
    """The reports of code-point and of dictionary order in one, with ``found_by`` 'both', 'code_point' or 'collated'.

    Either order puts other names side by side, so the pairs found by one
    alone show how much the report depends on it.  Each pair begins with the
    row that is first by code points.
    """
    plain = duplicate_report(golden, threshold, **kwargs).withColumn("_plain", F.lit(True))
    sorted_pairs = duplicate_report(golden, threshold, collation=collation, **kwargs)
    a, b = (F.struct(F.col(f"empresa_{x}").alias("name"), F.col(f"id_{x}").alias("id")) for x in "ab")
    low, high = F.least(a, b), F.greatest(a, b)
    turned = sorted_pairs.select(low["id"].alias("id_a"), low["name"].alias("empresa_a"), high["id"].alias("id_b"),
                                 high["name"].alias("empresa_b"), "score", F.lit(True).alias("_sorted"))
    keys = ["id_a", "empresa_a", "id_b", "empresa_b", "score"]
    found = F.when(F.col("_plain") & F.col("_sorted"), "both").when(F.col("_plain"), "code_point").otherwise("collated")
    return plain.join(turned, keys, "full_outer").select(*keys, found.alias("found_by"))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store a snapshot at ``path``, replacing the previous one, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_duplicates(golden: DataFrame, path: str, threshold: float = 0.7) -> DataFrame:
    """Rebuild the stored duplicate report of ``golden`` at ``path`` for later queries."""
    return materialize(duplicate_report(golden, threshold), path)


def top_duplicates(pairs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring pairs, ties by ``id_a``."""
    return pairs.orderBy(F.desc("score"), "id_a").limit(k).select(
        "id_a", "empresa_a", "id_b", "empresa_b", "score"
    )


def near_identical(pairs: DataFrame, min_score: float = 0.99) -> DataFrame:
    """The pairs with at least ``min_score``, as ``(id_a, id_b, score)``."""
    return pairs.filter(S.passes(F.col("score"), min_score, strict=False)).select("id_a", "id_b", "score")


def audit_duplicate_pairs(pairs: DataFrame, golden: DataFrame, min_score: float = 0.99, few: bool = False) -> DataFrame:
    """Near-identical pairs beside both original and both standard names.

    The pairs are filtered before the two inner equi-joins to golden.  A
    ``few`` pairs are broadcast, so that golden is not shuffled for them.
    """
    g = golden.select("id_golden", "nome_original", "nome_padronizado")
    a = g.select(F.col("id_golden").alias("id_a"), F.col("nome_original").alias("original_a"),
                 F.col("nome_padronizado").alias("limpo_a"))
    b = g.select(F.col("id_golden").alias("id_b"), F.col("nome_original").alias("original_b"),
                 F.col("nome_padronizado").alias("limpo_b"))
    strong = near_identical(pairs, min_score)
    named = F.broadcast(F.broadcast(strong).join(a, "id_a")) if few else strong.join(a, "id_a")
    return named.join(b, "id_b").select(
        "id_a", "original_a", "limpo_a", "id_b", "original_b", "limpo_b", "score"
    )


def pairs_by_root(pairs: DataFrame, golden: DataFrame, root_col: str = "cnpj_basico",
                  order_col: str = "cnpj_ordem") -> DataFrame:
    """Label report pairs whose two rows share a company root."""
    g = golden.select("id_golden", root_col, order_col)
    a = g.select(F.col("id_golden").alias("id_a"), F.col(root_col).alias("root_a"), F.col(order_col).alias("ordem_a"))
    b = g.select(F.col("id_golden").alias("id_b"), F.col(root_col).alias("root_b"), F.col(order_col).alias("ordem_b"))
    return (
        pairs.select("id_a", "id_b", "score")
        .join(a, "id_a")
        .join(b, "id_b")
        .select("id_a", "id_b", "score", "root_a", "ordem_a", "root_b", "ordem_b",
                (F.col("root_a") == F.col("root_b")).alias("same_root"))
    )


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each edge, as ``(u, v)``."""
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    d = _undirected(edges)
    low = d.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    # Duplicates are removed by the small-star step that always follows.
    return d.filter(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    d = _undirected(edges).filter(F.col("v") < F.col("u"))
    low = d.groupBy("u").agg(F.min("v").alias("m"))
    to_low = d.join(low, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_link = low.select("u", F.col("m").alias("v"))
    return to_low.unionByName(self_link).distinct()


def _stars_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one partition's edges; emit each node's link to its local minimum.

    Memory is bounded by the partition; every edge's two ends end up under
    the same local minimum, so connectivity is unchanged.
    """
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for pdf in batches:
        for a, b in zip(pdf["u"].tolist(), pdf["v"].tolist()):
            parent.setdefault(a, a)
            parent.setdefault(b, b)
            ra, rb = find(a), find(b)
            if ra != rb:
                if ra < rb:
                    parent[rb] = ra
                else:
                    parent[ra] = rb
    nodes = [n for n in parent if find(n) != n]
    if nodes:
        yield pd.DataFrame({"u": nodes, "v": [find(n) for n in nodes]})


_EDGE_SCHEMA = StructType([StructField("u", LongType()), StructField("v", LongType())])


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every child ``u`` has one parent ``v`` and no parent is a child.

    Then each component is a star around its smallest node, the fixed point
    of the rounds below.
    """
    two_parents = edges.groupBy("u").count().filter(F.col("count") > 1).select(F.lit(1).alias("x"))
    parent_is_child = edges.select("v").join(edges.select(F.col("u").alias("v")), "v", "left_semi")
    violations = two_parents.unionByName(parent_is_child.select(F.lit(1).alias("x")))
    return violations.limit(1).count() == 0


def connected_components(edges: DataFrame, src: str = "id_a", dst: str = "id_b",
                         max_rounds: int = 200) -> DataFrame:
    """``(node, component)``: each node of the edge list with the smallest id it is linked to.

    First each partition's edges are contracted with a local union-find into
    stars around their local minimum (exact for any edge order; fast when
    linked pairs sit together, as in a report stored in sort order).  Then
    the alternating algorithm of Kiveris et al. (2014): large-star and
    small-star steps rewire the edges until every component is a star around
    its smallest node, within O(log^2 n) rounds.  Each step is a grouped
    minimum and a join; no node's neighbourhood is collected, so a hub with
    millions of links costs no more than its partial aggregates.  Every round
    is checkpointed: a round reads the previous edges twice, so without a cut
    the plan would double each round.  Only the loop runs on the driver.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    ship_package(edges.sparkSession)
    e = (
        edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
        .filter(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .mapInPandas(_stars_in_partition, _EDGE_SCHEMA)
        .distinct()
        .checkpoint(eager=True)
    )
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    else:
        raise RuntimeError("connected components did not settle")
    roots = e.select(F.col("v").alias("node")).distinct().join(e.select(F.col("u").alias("node")), "node", "left_anti")
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def duplicate_clusters(pairs: DataFrame) -> DataFrame:
    """``(id_golden, cluster_id, cluster_size)`` for every id in some pair."""
    comp = connected_components(pairs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("id_golden"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def phonetic_block_sizes(golden: DataFrame, block_col: str = "fonetica_primaria",
                         name_col: str = "nome_padronizado") -> DataFrame:
    """Rows, distinct standard names and candidate pairs per primary block."""
    return (
        golden.filter(F.col(block_col).isNotNull())
        .groupBy(F.col(block_col).alias("block"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(name_col).alias("distinct_names"))
        .withColumn("candidate_pairs", F.col("rows") - 1)
    )


def block_heavy_hitters(golden: DataFrame, k: int = 20, block_col: str = "fonetica_primaria") -> DataFrame:
    """The ``k`` largest primary blocks with their sizes.

    A map-side-combined count per block is as fast as a sketch here (one
    pass, output one row per block), and its sizes are exact, so the allowed
    estimation error is never used.
    """
    return (
        golden.filter(F.col(block_col).isNotNull())
        .groupBy(F.col(block_col).alias("block"))
        .agg(F.count(F.lit(1)).alias("est_rows"))
        .orderBy(F.desc("est_rows"), "block")
        .limit(k)
    )
