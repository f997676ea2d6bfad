"""Group near-duplicate documents by the weighted similarity of their word sequences.

Documents with equal multisets of five-word sequences become one node first,
however many there are.  Nodes that agree in a band of their signatures are
candidates; their similarity is then counted exactly, and the links that hold
form the groups.

In a crowd of near copies most texts are close to the one that they derive
from, so the members of a band are first compared with one leader.  What that
leaves apart is compared by rare sequences: two texts can only be similar
enough if they share one of their rarest, so no crowd is compared with itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import add_columns, free_name, stored
from matchbook.llm.components import connect
from matchbook.llm.signatures import PLACES, bag_similarity, describe, list_elements

THRESHOLD = 0.8
#: Stands for a null id, which ranks last.
NO_ID = (1 << 63) - 1
#: How far below the threshold a signature's estimate may be (over six standard errors) before the exact count.
MARGIN = 0.17
#: Bands in which leaders are looked for; of two texts that are nine tenths alike, 98 % share one of them.
LEADING = 6


def _document(id_col: str, text_col: str) -> Column:
    """Tells documents apart: the id (null ranks last) and a hash of the text."""
    return F.struct(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                    F.xxhash64(text_col).alias("text"))


def _likely(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose signatures do not rule out the threshold."""
    sketch = nodes.select("node", "sketch")
    both = pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")

    def agree(a: pa.Array, b: pa.Array) -> list[pa.Array]:
        x, y = (np.frombuffer(b"".join(c.to_pylist()), np.uint8).reshape(-1, PLACES) for c in (a, b))
        return [pa.array((x == y).mean(1))]

    return add_columns(both, "sketch_a", "agree double", agree, keep=False, also=("sketch_b",)).filter(
        F.col("agree") >= threshold - MARGIN).select("a", "b")


def _confirm(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose exact similarity reaches the threshold."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    held = stored(bags.join(wanted, "node"))
    both = pairs.join(held.toDF("a", "bag_a"), "a").join(held.toDF("b", "bag_b"), "b")
    return add_columns(both, "bag_a", "similarity double", lambda a, b: [pa.array(
        list(map(bag_similarity, a.to_pylist(), b.to_pylist())), pa.float64())], keep=False, also=("bag_b",)).filter(
        F.col("similarity") >= threshold).select("a", "b")


def _follow_leaders(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of every member of a leading band with the band's most popular one.

    A node is the more popular the more members its bands have; in a crowd of
    near copies that is the text which most others derive from.
    """
    members = nodes.select("node", F.explode(F.slice("bands", 1, LEADING)).alias("band"))
    sizes = stored(members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"))
    crowded = stored(members.join(sizes, "band"))
    popular = stored(crowded.groupBy("node").agg(F.sum("n").alias("popularity")))
    leaders = stored(crowded.join(popular, "node").groupBy("band").agg(
        F.max(F.struct("popularity", "node"))["node"].alias("leader")))
    return crowded.join(leaders, "band").filter("node != leader").select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()


def _still_open(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """The nodes whose groups share a band with another group."""
    placed = stored(nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"), "bands"))
    held = placed.select("root", F.explode("bands").alias("band"))
    mixed = stored(held.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high"))
    groups = held.distinct().join(mixed.select("band"), "band").select("root").distinct()
    return placed.select("node", "root").join(groups, "root").select("node")


def _rare_places(members: DataFrame, threshold: float) -> DataFrame:
    """``(node, size, place, element)``: the rarest elements of each multiset, enough to meet every similar one.

    ``members`` has ``node`` and ``elements``.  All multisets are sorted
    alike, rare elements first; similar ones then share an element among the
    first few.  Sequences that no other member has are never exchanged.
    """
    each = members.select("node", F.size("elements").alias("size"), F.explode("elements").alias("element"))
    counts = stored(each.groupBy("element").agg(F.count("*").alias("n")).filter("n > 1"))
    common = each.join(counts, "element").groupBy("node", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "element"))).alias("common"))
    size, own = F.col("size"), F.col("size") - F.size("common")
    first = F.greatest(F.lit(0), size - F.ceil(size * threshold) + 1 - own).cast("int")
    return common.select("node", "size", own.alias("own"), F.posexplode(F.slice("common", F.lit(1), first))).select(
        "node", "size", (F.col("own") + F.col("pos")).alias("place"), F.col("col.element").alias("element"))


def _with_roots(places: DataFrame, roots: DataFrame) -> DataFrame:
    return places.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _first_partners(places: DataFrame) -> DataFrame:
    """Pairs (a, b) of each holder of an element with the one that has the fewest rarer ones, if they are not connected."""
    first = stored(places.groupBy("element").agg(F.min(F.struct("place", "node", "root")).alias("first")))
    return places.join(first, "element").filter("root != first.root").select(
        F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct()


def _other_partners(places: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) that are not connected and share a rare element early enough to be similar.

    The smaller multiset must have it even earlier than the larger one, and
    enough elements must be able to follow it in both.
    """
    # One side of such a pair lies outside the group that most holders of the element belong to.
    groups = places.groupBy("element", "root").agg(F.count("*").alias("n")).groupBy("element").agg(
        F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("groups")).filter("groups > 1")
    marked = stored(places.join(stored(groups), "element").select(*places.columns, (F.col("root") != F.col("main")).alias("outside")))
    size, both = F.col("size"), threshold / (1 + threshold)
    small, large = marked, marked.withColumnsRenamed({c: f"{c}_b" for c in marked.columns if c != "element"})
    small = small.filter(F.col("place") <= size - F.ceil(size * 2 * both))
    rest = F.least(size - F.col("place"), F.col("size_b") - F.col("place_b"))
    fits = ((F.struct("size", "node") < F.struct(F.col("size_b").alias("size"), F.col("node_b").alias("node")))
            & (F.col("root") != F.col("root_b")) & (size >= F.col("size_b") * threshold)
            & (rest >= (size + F.col("size_b")) * both))
    met = small.filter("outside").join(large, "element").filter(fits).unionByName(
        small.filter("not outside").join(large.filter("outside_b"), "element").filter(fits))
    return met.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).distinct()


def _link(nodes: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """``(node, root)`` of all nodes that links connect."""
    links = stored(_confirm(_likely(stored(_follow_leaders(nodes)), nodes, threshold), bags, threshold))
    roots, least = connect(links), threshold * (1 - 1e-9)
    members = add_columns(_still_open(nodes, roots).join(bags, "node"), "bag", "elements array<long>", list_elements, keep=False)
    places = stored(_rare_places(stored(members), least))
    for partners in (_first_partners, lambda known: _other_partners(known, least)):
        found = stored(_confirm(stored(partners(_with_roots(places, roots))), bags, threshold))
        if not found.isEmpty():
            links = links.unionByName(found)
            roots = connect(links)
    return roots


def _classify(docs: DataFrame, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """For each row its document key, the id of its class, and whether it stays."""
    texts = docs.select(_document(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))
    rows = stored(add_columns(texts, "text", "bag_a long, bag_b long, bands array<long>, sketch binary, bag binary",
                              describe, keep=False).withColumn("row", F.monotonically_increasing_id()))
    bags = stored(rows.filter("bag_a is not null").groupBy("bag_a", "bag_b").agg(F.min("row").alias("node")))
    nodes = stored(rows.withColumnRenamed("row", "node").join(bags.select("node"), "node").select("node", "bands", "sketch"))

    roots = _link(nodes, rows.select(F.col("row").alias("node"), "bag"), threshold)
    placed = stored(rows.select("row", "doc", "bag_a", "bag_b").join(bags, ["bag_a", "bag_b"], "left").join(
        roots, "node", "left").select("row", "doc", F.coalesce("root", "node", "row").alias("root")))
    firsts = stored(placed.groupBy("root").agg(F.min(F.struct("doc.id", "row")).alias("first")))
    return placed.join(firsts, "root").select(
        "doc", F.col("first.id").alias("class_id"), (F.col("row") == F.col("first.row")).alias("kept"))


def group_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id``, and ``kept``, true for one document of each class.

    Two documents are linked when the multisets of their five-word sequences
    overlap by ``threshold`` or more; a class holds all documents that links
    connect, and has the smallest id among them.  A text of one to four words
    is a single sequence.  Null texts and texts without words link with
    nothing and stay.  Of repeated rows one stays.  Null ids rank last; a class
    of such rows alone has a null ``class_id``.
    """
    found = _classify(docs, threshold, id_col, text_col)
    doc_id, class_id = (F.when(c < NO_ID, c) for c in (F.col("doc.id"), F.col("class_id")))
    return found.select(doc_id.alias(id_col), class_id.alias("class_id"), "kept")


def remove_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One document of each class of ``group_near_duplicates``, with its own columns."""
    key = free_name(docs, "document_key")
    stays = stored(_classify(docs, threshold, id_col, text_col).groupBy("doc").agg(
        F.count_if("kept").alias("kept"), F.count("*").alias("n")).filter("kept > 0").select(
        F.col("doc").alias(key), (F.col("kept") < F.col("n")).alias("repeated")))
    keyed = docs.withColumn(key, _document(id_col, text_col))
    whole = keyed.join(stays.filter("not repeated"), key, "left_semi").drop(key)
    repeated = stays.filter("repeated")
    if repeated.isEmpty():
        return whole
    return whole.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates([key]).drop(key))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, and which document of each class stays."""
    return group_near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
