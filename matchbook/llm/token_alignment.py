"""Align the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes.  Where a token of each ends at the
same byte, the text can be cut; the tokens between two cuts form a group that
no smaller alignment can divide.  The cuts are found by halving: a shared end
near the middle splits an interval in two, and an interval without one is a
group.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchbook.llm.batches import add_columns, pieces, stored
from matchbook.llm.bpe import PATTERN

#: Tokens whose links are gathered at once, unless one text alone has more.
PIECE_TOKENS = 500_000
_ALIGNED = "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>, groups string"
_LINKS = "piece long, pair long, held long, n_links long, place array<int>, times array<long>"


def _printable_bytes() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: visible Latin-1 signs stand for themselves."""
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteLevelTokens:
    """A byte-level BPE tokenizer from the bytes of its JSON file; it encodes a space and the text."""

    def __init__(self, source: bytes):
        self.source, byte_of = source, _printable_bytes()
        model = json.loads(source)
        special = {t["id"] for t in model["added_tokens"]}
        words = {i: bytes(byte_of[c] for c in t) for t, i in model["model"]["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("tokens", pat_str=PATTERN, mergeable_ranks={t: i for i, t in words.items()},
                                          special_tokens={})
        self.spelling = [words.get(i, b"") for i in range(max(words) + 1)]

    def __reduce__(self):
        return type(self), (self.source,)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A sentencepiece tokenizer from the bytes of its model file, which adds the space by itself."""

    def __init__(self, source: bytes):
        self.source, self.model = source, sentencepiece.SentencePieceProcessor(model_proto=source)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.spelling = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode()
                         for p in names]

    def __reduce__(self):
        return type(self), (self.source,)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def read_tokenizers(folder: str | None = None) -> tuple[ByteLevelTokens, PieceTokens]:
    """``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` of a folder, by default the one TOKENIZER_DIR names."""
    found = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            found.append(f.read())
    return ByteLevelTokens(found[0]), PieceTokens(found[1])


def _shared_near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval of ``a`` the place of the shared end nearest to its middle, or -1."""
    middle, cut = (low + high) // 2, np.full(len(low), -1)
    todo, reach = np.arange(len(low)), 0
    while len(todo):
        steps = np.arange(-reach, reach + 1)
        at = middle[todo, None] + steps
        inside = (at >= low[todo, None]) & (at < high[todo, None])
        end = a[np.where(inside, at, 0)]
        shared = inside & (b[np.searchsorted(b, end)] == end)
        nearest = np.argmin(np.where(shared, np.abs(steps), reach + 1), axis=1)
        hit = shared[np.arange(len(todo)), nearest]
        cut[todo[hit]] = at[hit, nearest[hit]]
        whole = (middle[todo] - reach <= low[todo]) & (middle[todo] + reach >= high[todo] - 1)
        todo, reach = todo[~hit & ~whole], 3 * reach + 1
    return cut


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Places in ``a`` of the values that ``b`` holds too; both rise strictly and have the same last value.

    All intervals of one depth are halved together.
    """
    found, low, high = [np.zeros(0, np.int64)], np.zeros(1, np.int64), np.full(1, len(a))
    while len(low) and len(a):
        cut = _shared_near_middle(a, b, low, high)
        split = cut >= 0
        cut, low, high = cut[split], low[split], high[split]
        found.append(cut)
        low, high = np.r_[low, cut + 1], np.r_[cut, high]
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


def _flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and where each text's ids begin (texts + 1)."""
    first = np.r_[0, np.cumsum([len(x) for x in ids], dtype=np.int64)]
    return np.fromiter(chain.from_iterable(ids), np.int32, int(first[-1])), first


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int32)))


class Aligner:
    """Aligns two tokenizers' tokens for a column of texts."""

    def __init__(self, a: ByteLevelTokens | PieceTokens, b: ByteLevelTokens | PieceTokens):
        self.both = a, b
        self.spelling = [pa.array(t.spelling, pa.large_binary()) for t in self.both]
        self.size = [np.array([len(w) for w in t.spelling]) for t in self.both]
        self.numbers = max(map(len, self.size))
        self.signs = pa.array([sign + str(i) for sign in ("", ",", ";", "|") for i in range(self.numbers)], pa.large_string())

    def __reduce__(self):
        return type(self), self.both

    def _encode(self, texts: list[str | None]) -> list[list[list[int]]]:
        """Both tokenizers' ids; texts that one of them does not spell byte for byte get none."""
        known = [k for k, t in enumerate(texts) if t]
        whole = [(" " + texts[k]).encode() for k in known]
        right, made = np.ones(len(known), bool), [t.encode([texts[k] for k in known]) for t in self.both]
        for spelling, size, ids in zip(self.spelling, self.size, made):
            flat, first = _flat(ids)
            ends, data = np.r_[0, np.cumsum(size[flat])][first], spelling.take(pa.array(flat)).buffers()[2]
            data = data.to_pybytes() if data else b""
            right &= [data[i:j] == text for i, j, text in zip(ends, ends[1:], whole)]
        out: list[list[list[int]]] = [[[] for _ in texts] for _ in made]
        for side, ids in zip(out, made):
            for i in np.flatnonzero(right):
                side[known[i]] = ids[i]
        return out

    def align(self, column: pa.Array) -> list[pa.Array]:
        """The ids of both, how many of each side every group holds, and the groups as text."""
        (a, a_first), (b, b_first) = map(_flat, self._encode(column.to_pylist()))
        a_end, b_end = np.cumsum(self.size[0][a]), np.cumsum(self.size[1][b])
        cut = shared_ends(a_end, b_end)
        a_cut, b_cut = np.r_[0, cut + 1], np.r_[0, np.searchsorted(b_end, a_end[cut]) + 1]
        a_sizes, b_sizes, first = np.diff(a_cut), np.diff(b_cut), np.searchsorted(a_cut, a_first)
        return [_lists(a, a_first), _lists(b, b_first), _lists(a_sizes, first), _lists(b_sizes, first),
                self._write(a, b, a_cut, b_cut, a_first, b_first)]

    def _write(self, a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray, a_first: np.ndarray,
               b_first: np.ndarray) -> pa.Array:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        sign_a, sign_b = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        sign_a[a_cut[:-1]], sign_b[b_cut[:-1]] = 2, 3
        sign_a[a_first[:-1][np.diff(a_first) > 0]] = 0
        codes = np.zeros(len(a) + len(b), np.int64)
        codes[np.arange(len(a)) + np.repeat(b_cut[:-1], np.diff(a_cut))] = sign_a * self.numbers + a
        codes[np.arange(len(b)) + np.repeat(a_cut[1:], np.diff(b_cut))] = sign_b * self.numbers + b
        written = self.signs.take(pa.array(codes))
        _, ends, data = written.buffers()
        ends = np.frombuffer(ends, np.int64)[:len(codes) + 1] if len(codes) else np.zeros(1, np.int64)
        ends = pa.array(ends[a_first + b_first].astype(np.int32))
        return pa.StringArray.from_buffers(len(a_first) - 1, ends.buffers()[1], data if data is not None else pa.py_buffer(b""))


def align_texts(docs: DataFrame, tokenizers: tuple, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with both tokenizers' ids and the groups in which they align.

    Group ``g`` of a text holds the next ``a_sizes[g]`` of ``a_ids`` and the
    next ``b_sizes[g]`` of ``b_ids``; ``groups`` writes the same as text.
    Null and empty texts, and texts that a tokenizer does not spell byte for
    byte, have no tokens and no groups.  Repeated rows are aligned each for
    itself.  Columns with the names of the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Aligner(*tokenizers))
    return add_columns(docs, text_col, _ALIGNED, lambda texts: shared.value.align(texts), keep_text)


def _count_in_groups(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different (group, id) pairs in order of the group, and how often each occurs."""
    keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def find_links(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Links of aligned texts: row, place in ``pairs`` and times of each, then ``pairs`` and the rows that hold them.

    A pair is the first tokenizer's id, shifted by 32 bits, with the second's.
    """
    a, b, a_sizes, b_sizes = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                              for c in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    groups = batch.column("a_sizes").value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    row_of = np.repeat(np.arange(batch.num_rows), groups)
    (a_group, a, a_times), (b_group, b, b_times) = _count_in_groups(a, a_sizes), _count_in_groups(b, b_sizes)
    b_first = np.searchsorted(b_group, np.arange(len(a_sizes) + 1))
    partners = np.diff(b_first)[a_group]
    left = np.repeat(np.arange(len(a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + np.repeat(b_first[a_group], partners)
    pairs, place = np.unique(a[left] << 32 | b[right], return_inverse=True)
    keys, where = np.unique(row_of[a_group[left]] * max(1, len(pairs)) + place, return_inverse=True)
    times = np.zeros(len(keys), np.int64)
    np.add.at(times, where, a_times[left] * b_times[right])
    row, place = np.divmod(keys, max(1, len(pairs)))
    return row, place, times, pairs, np.bincount(place, minlength=len(pairs))


def count_links(aligned: DataFrame) -> DataFrame:
    """The columns of ``aligned`` beside the alignment, with ``n_links``, ``n_best`` and ``count_sum``.

    Every two tokens of one group are linked.  A pair of ids counts the rows
    that hold it linked, in the whole table.  ``n_best`` counts a row's links
    whose pair is the most frequent of its first id, ties included, and
    ``count_sum`` adds up the counts of all its links.  The table is worked
    through in pieces of bounded size, and only the different pairs of a piece
    are exchanged.  Rows without tokens have zeros.
    """
    own = [c for c in aligned.columns if c not in ("a_ids", "b_ids", "a_sizes", "b_sizes", "groups")]
    passed = {c: f"own_{k}" for k, c in enumerate(own)}
    source = aligned.select("a_ids", "b_ids", "a_sizes", "b_sizes", *[F.col(c).alias(n) for c, n in passed.items()])
    kept = [f for f in source.schema if f.name in passed.values()]
    layout = StructType(list(StructType.fromDDL(_LINKS)) + [f.__class__(f.name, f.dataType) for f in kept])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch, "a_ids", PIECE_TOKENS):
                row, place, times, pairs, held = find_links(piece)
                first, n, number = np.searchsorted(row, np.arange(piece.num_rows + 1)), piece.num_rows, number + 1
                total = np.diff(np.r_[0, np.cumsum(times)][first])
                lists = [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(x))
                         for x in (place.astype(np.int32), times)]
                none = [pa.nulls(n, pa.int64())] * 2
                texts = [pa.array(np.full(n, number)), *none, pa.array(total), *lists, *[piece.column(f.name) for f in kept]]
                yield pa.RecordBatch.from_arrays(texts, names=layout.names)
                counted = [pa.array(np.full(len(pairs), number)), pa.array(pairs), pa.array(held)]
                yield pa.RecordBatch.from_arrays(
                    counted + [pa.nulls(len(pairs), c.type) for c in texts[3:]], names=layout.names)

    links = stored(source.mapInArrow(gather, layout))
    pairs = links.filter("pair is not null").select("piece", "pair", "held")
    counts = pairs.groupBy("pair").agg(F.sum("held").alias("rows"))
    # One window holds the partners of one id, so no more rows than the second vocabulary has.
    most = F.max("rows").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = stored(counts.select("pair", "rows", (F.col("rows") == most).alias("best")))
    known = pairs.join(counts, "pair").select(F.col("piece").alias("wanted_by"), "pair", "rows", "best")
    sums = StructType(list(StructType.fromDDL("n_links long, n_best long, count_sum long")) + list(layout[6:]))

    def add_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")
        texts, out = texts.combine_chunks(), []
        place, times = (texts[c].combine_chunks().flatten().to_numpy() for c in ("place", "times"))
        first = np.r_[0, np.cumsum(texts["place"].combine_chunks().value_lengths().to_numpy())]
        for value in ("best", "rows"):
            each = counts[value].to_numpy().astype(np.int64)
            out.append(pa.array(np.diff(np.r_[0, np.cumsum(each[place] * times)][first])))
        return pa.Table.from_arrays([texts["n_links"], *out, *[texts[f.name] for f in kept]], names=sums.names)

    texts = links.filter("pair is null").drop("pair", "held")
    summed = texts.groupBy("piece").cogroup(known.groupBy("wanted_by")).applyInArrow(add_up, sums)
    return summed.select(*[F.col(n).alias(c) for c, n in passed.items()], "n_links", "n_best", "count_sum")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens align in every document, and how common the linked ids are in the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_texts(docs, read_tokenizers(), keep_text=False)
    sizes = {"n_a": "a_ids", "n_b": "b_ids", "n_groups": "a_sizes"}
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = count_links(aligned.select("*", *[F.size(c).cast("long").alias(n) for n, c in sizes.items()],
                                       digest.alias("groups_sha256")))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
