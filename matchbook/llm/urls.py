"""Allow or block URLs by rules on hosts and paths.

Rules are kept as a sorted array of 64-bit digests beside their full strings,
in one file that every task maps into memory, so a list of millions of rules
costs each machine one copy in its page cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchbook.llm.batches import add_columns, free_name
from matchbook.sources.tables import shared_dir

#: Verdict and rule: a host, then the beginning of a path.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def pack_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """The bytes of a rule file: counts, sorted digests, string ends, verdicts, strings."""
    by_rule = {rule.encode(): verdict == "allow" for verdict, rule in rules}
    order = sorted(by_rule, key=lambda r: (xxhash.xxh64_intdigest(r), r))
    lengths = sorted({len(r) - r.find(b"/") for r in order if b"/" in r})
    return b"".join(np.asarray(x, kind).tobytes() for x, kind in (
        ([len(order), len(lengths)], "<u8"), (lengths, "<u8"),
        ([xxhash.xxh64_intdigest(r) for r in order], "<u8"),
        (np.cumsum([0, *map(len, order)]), "<u8"), ([by_rule[r] for r in order], "u1"))) + b"".join(order)


class RuleFile:
    """A mapped rule file."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n, m = (int(x) for x in raw[:16].view("<u8"))
        cuts = np.cumsum([16, 8 * m, 8 * n, 8 * n + 8, n])
        self.path_lengths = raw[cuts[0]:cuts[1]].view("<u8").tolist()
        self.digests = raw[cuts[1]:cuts[2]].view("<u8")
        self.ends = raw[cuts[2]:cuts[3]].view("<u8")
        self.allow, self.strings = raw[cuts[3]:cuts[4]], raw[cuts[4]:]

    def candidates(self, host: bytes, path: bytes) -> list[bytes]:
        """Every rule that could fit: the host and its parent domains, each with path beginnings."""
        found, at = [], 0
        while host and at >= 0:
            found += [host[at:] + path[:n] for n in self.path_lengths if n <= len(path)]
            at = host.find(b".", at) + 1 or -1
        return found

    def judge(self, addresses: list[tuple[bytes, bytes]]) -> list[tuple[str, str] | None]:
        """The longest rule that fits each (host, path), with its verdict."""
        tried = [(row, rule) for row, a in enumerate(addresses) for rule in self.candidates(*a)]
        best: list[tuple[str, str] | None] = [None] * len(addresses)
        keys = np.array([xxhash.xxh64_intdigest(rule) for _, rule in tried], np.uint64)
        first, last = np.searchsorted(self.digests, keys), np.searchsorted(self.digests, keys, "right")
        for k in np.flatnonzero(last > first):
            row, rule = tried[k]
            for i in range(first[k], last[k]):
                same = self.strings[int(self.ends[i]):int(self.ends[i + 1])].tobytes() == rule
                if same and (best[row] is None or len(rule) > len(best[row][0].encode())):
                    best[row] = rule.decode(), "allow" if self.allow[i] else "block"
        return best


def _publish(spark: SparkSession, packed: bytes) -> str:
    """Give every machine a copy of a rule file; returns its name there."""
    name = f"url-rules-{hashlib.sha256(packed).hexdigest()[:16]}.bin"
    folder = shared_dir(spark).rstrip("/")
    uri = f"{folder}/{name}"
    fs, path = pyarrow.fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if "://" not in uri else uri)
    fs.create_dir(path.rsplit("/", 1)[0])
    with fs.open_output_stream(path) as out:
        out.write(packed)
    spark.sparkContext.addFile(uri)
    return name


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]] = tuple(RULES), url_col: str = "url",
                otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the longest fitting ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; the path from there to ``?``, ``#`` or the end.  Both are
    empty for null and for text without ``://``.  A rule fits its host and all
    subdomains when the path begins with the rule's; without one, ``rule`` is
    null and the verdict is ``otherwise``.  Columns with these names are
    replaced.
    """
    name = _publish(pages.sparkSession, pack_rules(rules))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url_col, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = pages.withColumns({"host": F.coalesce(host, F.lit("")),
                               "path": F.coalesce(F.regexp_extract(url_col, parts, 2), F.lit(""))})
    address = free_name(split, "address")
    files: dict[str, RuleFile] = {}

    def judge(column: pa.Array) -> list[pa.Array]:
        if name not in files:
            files[name] = RuleFile(SparkFiles.get(name))
        addresses = [tuple(a.encode().split(b"\n", 1)) for a in column.to_pylist()]
        found = files[name].judge([(a[0], a[1]) for a in addresses])
        return [pa.array([f and f[0] for f in found], pa.string()),
                pa.array([f[1] if f else otherwise for f in found], pa.string())]

    return add_columns(split.withColumn(address, F.concat_ws("\n", F.translate("host", "\n", "\r"), "path")),
                       address, "rule string, verdict string", judge, keep=False)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict")
