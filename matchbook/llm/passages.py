"""Remove lines and passages that repeat across documents, by hashing units of text.

Whole lines are units, so a line that an earlier place holds goes, however
short.  Passages may begin and end anywhere, so sentences are units too, and
long ones are cut further at places that their own words decide: a passage
holds the same units wherever it begins.  The digests of all units are grouped
over the whole corpus.  Of equal units the first one stays, in the order of
document ids and positions; of later sentences those go that form a run of
enough words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import add_columns, free_name, stored, text_buffers
from matchbook.llm.words import mix, scan_words, span_hashes

#: Words that a run of repeated sentences must have to be removed where it is not a whole line.
MIN_WORDS = 15
#: Words that a digest covers at least, unless the text ends.
UNIT_WORDS = 8
_BREAKS = np.isin(np.arange(256), [10, 33, 46, 63])


def cut_places(hashes: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Words at which long sentences are cut: the one with the lowest hash of any ``UNIT_WORDS`` in a row.

    ``new`` (words + 1) marks where sentences begin.  The last ``UNIT_WORDS``
    words of a sentence stay together, so its last unit can be told by itself.
    """
    n = len(hashes) - UNIT_WORDS + 1
    if n < 1:
        return np.zeros(0, np.int64)
    edges = np.r_[np.flatnonzero(new[:-1]), len(hashes)]
    left = np.repeat(edges[1:], np.diff(edges)) - np.arange(len(hashes))
    lowest, at = hashes[:n].copy(), np.arange(n)
    for k in range(1, UNIT_WORDS):
        lower = hashes[k:n + k] <= lowest
        at[lower] = np.flatnonzero(lower) + k
        lowest = np.minimum(lowest, hashes[k:n + k])
    at = at[left[:n] >= UNIT_WORDS]
    return at[left[at] >= UNIT_WORDS]


def find_units(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Units of each text, which end at line breaks, at full stops, question and exclamation marks, and at cuts.

    A unit of fewer than ``UNIT_WORDS`` words says little by itself, so it is
    hashed together with the units that follow, up to that many words.
    Returns the hash of each unit, how many units it covers, its word count,
    its byte offset in the row, and where each row's units begin (rows + 1).
    """
    words = scan_words(column, ideographs=True)
    _, offsets = text_buffers(column)
    breaks = np.r_[0, np.cumsum(_BREAKS[words.data])]
    new = np.zeros(len(words.hash) + 1, bool)
    new[words.first] = True
    new[1:-1] |= breaks[words.start[1:]] > breaks[words.end[:-1]]
    new[cut_places(words.hash, new)] = True
    first = np.flatnonzero(new[:-1])
    ends = np.r_[first[1:], len(words.hash)][:len(first)]
    begin = np.searchsorted(first, words.first)
    row_end = np.repeat(begin[1:], np.diff(begin))
    last = np.minimum(np.searchsorted(ends, first + UNIT_WORDS), row_end - 1)
    row_start = np.repeat(offsets[:-1], np.diff(begin))
    hashes = span_hashes(words.hash, first, ends[last]).view(np.int64)
    return hashes, last + 1 - np.arange(len(first)), ends - first, words.start[first] - row_start, begin


def find_lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each line that holds words, the byte offset in its row, and where each row's lines begin (rows + 1)."""
    words = scan_words(column, ideographs=True)
    _, offsets = text_buffers(column)
    breaks = np.r_[0, np.cumsum(words.data == 10)]
    new = np.zeros(len(words.hash) + 1, bool)
    new[words.first] = True
    new[1:-1] |= breaks[words.start[1:]] > breaks[words.end[:-1]]
    first = np.flatnonzero(new[:-1])
    begin = np.searchsorted(first, words.first)
    hashes = mix(span_hashes(words.hash, first, np.r_[first[1:], len(words.hash)][:len(first)])).view(np.int64)
    return hashes, words.start[first] - np.repeat(offsets[:-1], np.diff(begin)), begin


def _key(id_col: str, text_col: str) -> Column:
    """Tells documents apart: the id (null ranks last) and a hash of the text."""
    return F.struct(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"),
                    F.xxhash64(text_col).alias("text"))


def repeated_units(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """For each document key, the numbers of the units that another place in the corpus holds first.

    Lines are numbered down from -1, in reading order, and all other units up from 0.
    """
    keyed = docs.select(_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))

    def digests(column: pa.Array) -> list[pa.Array]:
        (hashes, _, _, _, begin), (lines, _, line_begin) = find_units(column), find_lines(column)
        return [pa.ListArray.from_arrays(pa.array(b.astype(np.int32)), pa.array(h)) for h, b in ((hashes, begin), (lines, line_begin))]

    found = add_columns(keyed, "text", "digests array<long>, lines array<long>", digests, keep=False)
    numbered = F.concat(F.transform("digests", lambda x, k: F.struct(k.alias("unit"), x.alias("digest"))),
                        F.transform("lines", lambda x, k: F.struct((-1 - k).alias("unit"), x.alias("digest"))))
    units = found.select("doc.*", F.inline(numbered))
    several = stored(units.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest"))
    shared = stored(units.join(several, "digest").select("digest", F.struct("id", "text", "unit").alias("place")))
    firsts = stored(shared.groupBy("digest").agg(F.min("place").alias("first")))
    later = shared.join(firsts, "digest").filter("place != first")
    return later.groupBy(F.struct("place.id", "place.text").alias("doc")).agg(F.collect_set("place.unit").alias("units"))


def cut_repeated(texts: pa.Array, repeated: pa.Array, min_words: int) -> tuple[list[str | None], list[list[dict]]]:
    """Texts without their runs of repeated units, and the byte ranges that went."""
    _, covers, sizes, starts, begin = find_units(texts)
    _, line_starts, line_begin = find_lines(texts)
    kept, spans = [], []
    for row, (text, units) in enumerate(zip(texts.to_pylist(), repeated.to_pylist())):
        cut: list[dict] = []
        if units:
            raw, a, b, units = text.encode(), begin[row], begin[row + 1], np.array(units)
            lines, units = -1 - units[units < 0], units[units >= 0]
            change = np.zeros(b - a + 1, np.int64)
            np.add.at(change, units, 1)
            np.add.at(change, units + covers[a:b][units], -1)
            gone = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            for i, j in zip(edges[::2], edges[1::2]):
                gone[i:j] = sizes[a + i:a + j].sum() >= min_words
            # A line begins and ends with a unit.
            line_units = np.r_[np.searchsorted(starts[a:b], line_starts[line_begin[row]:line_begin[row + 1]]), b - a]
            for i, j in zip(line_units[lines], line_units[lines + 1]):
                gone[i:j] = True
            edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
            ends = np.r_[starts[a:b], len(raw)]
            cut = [{"start": int(ends[i]), "end": int(ends[j])} for i, j in zip(edges[::2], edges[1::2])]
            at = [0, *(x for s in cut for x in (s["start"], s["end"])), len(raw)]
            text = b"".join(raw[i:j] for i, j in zip(at[::2], at[1::2])).decode()
        kept.append(text)
        spans.append(cut)
    return kept, spans


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                             text_col: str = "text", spans_col: str | None = "removed",
                             length_col: str | None = None) -> DataFrame:
    """``docs`` with later copies of repeated passages cut from ``text_col``.

    ``spans_col`` gets the half-open byte ranges that were cut, as offsets in
    the original UTF-8 text; a column ``length_col``, if ``docs`` has it, gets
    the new length in characters where text was cut.  Case, punctuation and spacing do not tell units
    apart.  A repeated line goes whatever its length; within lines, runs of
    fewer than ``min_words`` words stay.  Null and empty texts stay as they
    are, and an existing column ``spans_col`` is replaced.  Rows that repeat both id and text count as one document
    and get the same result; null ids rank last.
    """
    repeated = repeated_units(docs, id_col, text_col)
    key, units = free_name(docs, "document_key"), free_name(docs, "repeated")
    marked = docs.withColumn(key, _key(id_col, text_col)).join(
        repeated.select(F.col("doc").alias(key), F.col("units").alias(units)), key, "left").drop(key)
    spans = spans_col or free_name(docs, "cut_spans")
    new = free_name(marked, "new_text")

    def cut(texts: pa.Array, repeated: pa.Array) -> list[pa.Array]:
        kept, cuts = cut_repeated(texts, repeated, min_words)
        return [pa.array(kept, pa.string()),
                pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]

    done = add_columns(marked, text_col, f"{new} string, {spans} array<struct<start:long,end:long>>", cut,
                       keep=False, also=(units,))
    names = docs.columns + ([spans_col] if spans_col and spans_col not in docs.columns else [])
    done = done.withColumnRenamed(new, text_col)
    if length_col in docs.columns:
        done = done.withColumn(length_col, F.when(F.size(spans) > 0, F.length(text_col)).otherwise(
            F.col(length_col)).cast(docs.schema[length_col].dataType))
    return done.select(*names)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, with the byte ranges that were cut."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "text", F.size("removed").alias("n_removed"), "removed")
