"""Store token ids in files from which any token can be read directly.

An id is cut into bytes.  Level 0 holds the lowest byte of every id and a bit
that tells whether more follow; level 1 holds the next byte of those ids that
have one, and so on.  A directory of running bit counts leads from a token's
place in one level to its place in the next, so no block needs decoding.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from matchbook.llm.batches import add_columns, pieces
from matchbook.shipping import ship_package
from matchbook.sources.tables import ensure_checkpoint_dir, shared_dir

#: Tokens after which a task begins a new file, and words whose ids it remembers.
FILE_TOKENS, REMEMBERED = 4_000_000, 400_000
#: Bits that one entry of the rank directory covers.
BLOCK = 512
END_ID = 2
_MAGIC = 0x31434144

#: The steps of a tokenizer that lower-cases text and cuts it into letters, single digits and signs.
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
WORD_PARTS = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
#: Words of visible ASCII but the apostrophe, and Latin-1 letters; and the parts such a tokenizer cuts them into.
PLAIN_WORD = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+").fullmatch
PLAIN_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+").findall
BYTE_LETTERS = ByteLevel(add_prefix_space=False, use_regex=False)


def pack_tokens(ids: np.ndarray, doc_ids: list[int | None], ends: np.ndarray) -> bytes:
    """The bytes of a file: ``ids`` of documents one after another, which end at ``ends``."""
    sections = [np.array([d or 0 for d in doc_ids], "<i8"), np.array([d is not None for d in doc_ids], "u1"),
                np.asarray(ends, "<i8")]
    rest = np.asarray(ids, np.uint32)
    while True:
        more = rest > 255
        bits = np.zeros(-(-len(rest) // BLOCK) * BLOCK, bool)
        bits[:len(rest)] = more
        ranks = np.r_[0, np.cumsum(bits.reshape(-1, BLOCK).sum(1))]
        sections += [rest.astype("u1"), np.packbits(bits, bitorder="little"), ranks.astype("<i8")]
        if not more.any():
            break
        rest = rest[more] >> 8
    head = np.array([_MAGIC, len(sections), *(s.nbytes for s in sections)], "<i8")
    return b"".join(x.tobytes() + bytes(-x.nbytes % 8) for x in (head, *sections))


class TokenFile:
    """Random access to a file's bytes, which may be mapped into memory."""

    def __init__(self, raw: np.ndarray):
        magic, n = raw[:16].view("<i8")
        if magic != _MAGIC:
            raise ValueError("not a token file")
        at, parts = 8 * (2 + int(n)), []
        for size in raw[16:at].view("<i8").tolist():
            parts.append(raw[at:at + size])
            at += size + -size % 8
        self.doc_ids, self.has_id, self.ends = parts[0].view("<i8"), parts[1], parts[2].view("<i8")
        self.levels = [(parts[k], parts[k + 1], parts[k + 2].view("<i8")) for k in range(3, len(parts), 3)]

    def _rank(self, level: int, at: int) -> int:
        """Continued ids before place ``at`` of a level."""
        _, bits, ranks = self.levels[level]
        block = at // BLOCK
        inside = np.unpackbits(bits[block * BLOCK // 8:-(-at // 8)], bitorder="little")[:at - block * BLOCK]
        return int(ranks[block]) + int(inside.sum())

    def tokens(self, first: int, last: int, level: int = 0) -> np.ndarray:
        """Ids ``first`` to ``last - 1``."""
        low, bits, _ = self.levels[level]
        ids = low[first:last].astype(np.uint32)
        more = np.unpackbits(bits[first // 8:-(-last // 8)], bitorder="little")[first % 8:first % 8 + last - first]
        if more.any():
            a = self._rank(level, first)
            ids[more > 0] |= self.tokens(a, a + int(more.sum()), level + 1) << 8
        return ids

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, its first token's place in the file, and its ids."""
        start = 0
        for doc, known, end in zip(self.doc_ids.tolist(), self.has_id.tolist(), self.ends.tolist()):
            yield doc if known else None, start, self.tokens(start, end)
            start = end


class WordTokenizer(dict):
    """Ids of texts by a tokenizer that drops white space, remembered for each run between blanks.

    Ids are kept as bytes, which join fast.  Where the tokenizer lower-cases
    text and cuts it into letters, digits and signs, plain words are cut here
    and only their new parts go to its merge model; all others, and words that
    hold an added token such as ``<|endoftext|>``, go through the whole
    tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.definition = definition
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        steps = json.loads(definition)
        self.cuts_words = [steps[k] for k in ("normalizer", "pre_tokenizer")] == [LOWER_CASE, WORD_PARTS]
        added = [re.escape(t["content"]) for t in steps.get("added_tokens") or []]
        self.find_added = re.compile("|".join(added) or "(?!)").search
        self.parts: dict[str, bytes] = {}

    def __reduce__(self):
        return type(self), (self.definition,)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if self.cuts_words and PLAIN_WORD(word) and not self.find_added(word):
            ids = b"".join([self.parts.get(p) or self._part(p) for p in PLAIN_PARTS(word.lower())])
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) < 200:
            self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        if len(self.parts) >= REMEMBERED:
            self.parts.clear()
        spelled = part if part.isascii() else BYTE_LETTERS.pre_tokenize_str(part)[0][0]
        ids = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        if len(part) < 200:
            self.parts[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), np.uint32)


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[5:]
    return pyarrow.fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every document's ids, each followed by ``end_id``, to files in ``folder`` in the order of document ids.

    ``folder`` is a URI or path that all machines reach.  Returns the list of
    files with ``file``, ``n_tokens`` and ``start``, the tokens in all files
    before it; only listed files count, so those that a lost or repeated task
    left behind do no harm.  Null texts count as empty, null ids come first,
    and repeated ids keep all their rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(WordTokenizer(f.read()))
    place = F.xxhash64(text_col)
    dealt = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        place.alias("place")).repartitionByRange("id", "place").sortWithinPartitions("id", "place")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open(folder)
        fs.create_dir(path)
        part, number, doc_ids, texts = TaskContext.get().partitionId(), 0, [], []

        def flush() -> pa.RecordBatch:
            name = f"{part:06d}-{number:04d}-{uuid.uuid4().hex}.tokens"
            with fs.open_output_stream(f"{path}/{name}") as out:
                out.write(pack_tokens(np.concatenate(texts), doc_ids, np.cumsum([len(t) for t in texts])))
            return pa.RecordBatch.from_pydict({"file": [name], "n_tokens": [sum(map(len, texts))]})

        for batch in batches:
            for piece in pieces(batch, "text"):
                texts += [np.r_[shared.value.encode(t), np.uint32(end_id)].astype(np.uint32)
                          for t in piece.column("text").to_pylist()]
                doc_ids += piece.column("id").to_pylist()
                if sum(map(len, texts)) >= FILE_TOKENS:
                    yield flush()
                    number, doc_ids, texts = number + 1, [], []
        if texts:
            yield flush()

    files = dealt.select("id", "text").mapInArrow(write, "file string, n_tokens long").checkpoint()
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Each document of the listed files: ``doc_id``, ``start`` (tokens before it in all files) and ``token_ids``."""
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open(folder)
        for row in chain.from_iterable(b.to_pylist() for b in batches):
            with fs.open_input_file(f"{path}/{row['file']}") as f:
                found = TokenFile(np.frombuffer(f.read(), np.uint8))
            docs = found.documents()
            while rows := [r for _, r in zip(range(256), docs)]:
                ends = np.cumsum([0, *(len(r[2]) for r in rows)]).astype(np.int32)
                ids = pa.array(np.concatenate([r[2] for r in rows]).view(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([row["start"] + r[1] for r in rows], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), ids)], names=["doc_id", "start", "token_ids"])

    return files.repartition(files.sparkSession.sparkContext.defaultParallelism * 2, "file").mapInArrow(
        read, "doc_id long, start long, token_ids array<int>")


def _checksum(ids: pa.Array) -> list[pa.Array]:
    values, ends = ids.flatten().to_numpy().astype("<u4"), np.cumsum(ids.value_lengths().to_numpy())
    return [pa.array([zlib.crc32(x.tobytes()) for x in np.split(values, ends[:-1])], pa.int64())]


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place, length and checksum."""
    folder = f"{shared_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    files = write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = read_token_files(files, folder).withColumn("n_tokens", F.size("token_ids").cast("long"))
    return add_columns(tokens, "token_ids", "ids_crc32 long", _checksum, keep=False).select(
        "doc_id", "start", "n_tokens", "ids_crc32")
