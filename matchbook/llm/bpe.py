"""Encode texts with a byte-level BPE vocabulary, and decode token ids.

A text is cut by the vocabulary's split pattern.  Within a piece, an automaton
finds every token at every position, and a search that prefers long tokens
keeps only neighbours that merging could have left side by side.  Each prefix
of a piece has exactly one such sequence, so a position that failed once is
never tried again and the work is linear in the length of the piece.
"""

from __future__ import annotations

import base64
import os
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import add_columns

#: The split pattern that belongs to the rank files, as published with them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces whose ids a task remembers; the memory is emptied when full.
REMEMBERED = 400_000
#: Above every rank.
UNMADE = 1 << 40


class BytePairVocabulary(dict):
    """Token ids of text pieces, worked out when first asked for.

    Made from the bytes of a rank file: one base64 token and its rank a line.
    """

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        super().__init__()
        self.rank_file, self.pattern = rank_file, pattern
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
        self.tokens = {r: t for t, r in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.apart: dict[tuple[int, int], bool] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.prefix: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            if len(token) == 1 or self.halves_of(rank):
                self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()

    def __reduce__(self):
        return type(self), (self.rank_file, self.pattern)

    def halves_of(self, token: int) -> tuple[int, int] | None:
        """The two ids whose merge makes this token last; none for a byte or a token that merging never makes."""
        if token not in self.halves:
            parts = [self.ranks[bytes([b])] for b in self.tokens[token]]
            while len(parts) > 2:
                joined = [self.ranks.get(self.tokens[a] + self.tokens[b], UNMADE) for a, b in zip(parts, parts[1:])]
                i = joined.index(min(joined))
                if joined[i] == UNMADE:
                    break
                parts[i:i + 2] = [joined[i]]
            self.halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[token]

    def compatible(self, left: int, right: int) -> bool:
        """True when merging leaves these two tokens side by side.

        Undoes the merges of both from the last to the first.  The tokens stay
        apart unless the parts that meet at their border at some time would
        have merged with each other before either merged away from the border.
        """
        known = self.apart.get((left, right))
        if known is None:
            a, b, a_until, b_until, known = left, right, UNMADE, UNMADE, True
            while known:
                joined = self.ranks.get(self.tokens[a] + self.tokens[b], UNMADE)
                if joined < a_until and joined <= b_until and joined < UNMADE:
                    known = False
                elif len(self.tokens[a]) > 1 and (a > b or len(self.tokens[b]) == 1):
                    a_until, a = a, self.halves_of(a)[1]
                elif len(self.tokens[b]) > 1:
                    b_until, b = b, self.halves_of(b)[0]
                else:
                    break
            self.apart[left, right] = known
        return known

    def shorter(self, token: int) -> int:
        """The longest other token that this one begins with, or -1."""
        if token not in self.prefix:
            whole = self.tokens[token]
            self.prefix[token] = next(
                (r for n in range(len(whole) - 1, 0, -1)
                 if (r := self.ranks.get(whole[:n])) is not None and (n == 1 or self.halves_of(r))), -1)
        return self.prefix[token]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [-1] * (len(piece) + 1)
        for end, (size, token) in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - size] = token
        open_at = bytearray(b"\1") * (len(piece) + 1)
        ids, at, token = [], 0, longest[0]
        while at < len(piece):
            if token < 0:
                open_at[at] = 0
                last = ids.pop()
                at -= len(self.tokens[last])
                token = self.shorter(last)
                continue
            end = at + len(self.tokens[token])
            if open_at[end] and (not ids or self.compatible(ids[-1], token)):
                ids.append(token)
                at, token = end, longest[end]
            else:
                token = self.shorter(token)
        return ids

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        if len(self.apart) >= 4 * REMEMBERED:
            self.apart.clear()
        ids = self.encode_piece(piece.encode())
        if len(piece) < 200:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        return np.fromiter(chain.from_iterable(map(self.__getitem__, self.split(text))), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def read_vocabulary(path: str | None = None, pattern: str = PATTERN) -> BytePairVocabulary:
    """The vocabulary in a rank file; by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return BytePairVocabulary(f.read(), pattern)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.r_[0, np.cumsum([len(a) for a in arrays])].astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*arrays, np.zeros(0, np.int32)]).astype(np.int32)))


def encode_texts(docs: DataFrame, vocabulary: BytePairVocabulary, text_col: str = "text",
                 keep_text: bool = True) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text.

    Null and empty texts have no ids.  No special tokens are made: their
    spelling in a text is ordinary text.  A column ``token_ids`` that exists is
    replaced; ``keep_text=False`` leaves the text out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return add_columns(docs, text_col, "token_ids array<int>", lambda texts: [_lists(
        [shared.value.encode(t or "") for t in texts.to_pylist()])], keep_text)


def decode_ids(tokens: DataFrame, vocabulary: BytePairVocabulary, ids_col: str = "token_ids") -> DataFrame:
    """``tokens`` with ``decoded``, the bytes of each row's ids; null ids decode to no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(column: pa.Array) -> list[pa.Array]:
        ids, sizes = column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        ends = np.cumsum(sizes)
        return [pa.array([shared.value.decode(ids[a:b].tolist()) for a, b in zip(ends - sizes, ends)], pa.binary())]

    return add_columns(tokens, ids_col, "decoded binary", decode)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    vocabulary = read_vocabulary()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    both = decode_ids(encode_texts(docs, vocabulary, keep_text=False), vocabulary)
    return both.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
