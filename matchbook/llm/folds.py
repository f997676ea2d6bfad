"""Which documents a classifier may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(doc_id: str | Column) -> Column:
    """True for documents kept for measuring accuracy: a fifth, by the CRC-32 of the id's text.

    A null id is not held out; such documents are never learned from either.
    """
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def sample_to_learn(docs: DataFrame, labels: DataFrame, label: str, limit: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled documents that are not held out.

    Ids are drawn from ``labels`` in the order of their hash, without reading
    a text; the greatest label of a repeated id counts.  Only the drawn ids,
    whose number is bounded, are broadcast to the scan of the texts.
    """
    drawn = (
        labels.filter(F.col(id_col).isNotNull() & F.col(label).isNotNull() & ~is_held_out(id_col))
        .groupBy(F.col(id_col).alias("drawn_id")).agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("drawn_id"), "drawn_id").limit(limit)
    )
    texts = docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("drawn_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(drawn), "drawn_id").select("text", "label").limit(limit)
