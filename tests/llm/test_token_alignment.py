"""Token alignment against a plain walk over both token sequences, on small made-up texts."""

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchbook.llm import token_alignment as alignment


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.read_tokenizers()


@pytest.fixture(scope="module")
def byte_level():
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    return known


def walk(text, tokenizers, byte_level):
    """Groups of both sides' ids, found by walking from one shared end to the next."""
    if not text:
        return []
    ids = byte_level.encode(" " + text, add_special_tokens=False).ids, tokenizers[1].model.encode(text)
    spelled = [[t.spelling[i] for i in x] for t, x in zip(tokenizers, ids)]
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return []
    ends = [np.cumsum([len(w) for w in s]).tolist() for s in spelled]
    groups, a, b = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        i, j = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((ids[0][a:i], ids[1][b:j]))
        a, b = i, j
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


def made_up_texts():
    draw, letters = random.Random(2), "aeinost  \n'.,1é漢🙂<>|ſ"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(400)]
    odd = [None, "", " ", "▁", "<|endoftext|> <s>", "\x00", " " * 900 + "x", "a" * 5000, "word " * 4000]
    return texts + odd + texts[:3]


def test_groups_equal_a_plain_walk(tokenizers, byte_level):
    texts = made_up_texts()
    a, b, a_sizes, b_sizes, groups = (x.to_pylist() for x in alignment.Aligner(*tokenizers).align(pa.array(texts)))
    for k, text in enumerate(texts):
        wanted = walk(text, tokenizers, byte_level)
        assert groups[k] == written(wanted), ascii(text)[:60]
        assert a[k] == [i for g, _ in wanted for i in g] and b[k] == [i for _, g in wanted for i in g]
        assert a_sizes[k] == [len(g) for g, _ in wanted] and b_sizes[k] == [len(g) for _, g in wanted]


def test_shared_ends_are_found_wherever_they_lie():
    draw = np.random.default_rng(3)
    for share in (0, 0.01, 0.5, 1):
        a = np.flatnonzero(draw.random(3000) < 0.4)
        b = np.unique(np.r_[draw.choice(a, int(share * len(a)), replace=False), np.flatnonzero(draw.random(3000) < 0.1), 3000])
        a = np.r_[a, 3000]
        assert alignment.shared_ends(a, b).tolist() == np.flatnonzero(np.isin(a, b)).tolist()


def test_link_counts_equal_brute_force(spark, tokenizers, byte_level, monkeypatch):
    texts = made_up_texts()[300:]
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "doc_id long, text string, groups string")
    groups = [walk(t, tokenizers, byte_level) for t in texts]
    links = [Counter(p for a, b in g for p in product(a, b)) for g in groups]
    count = Counter(p for held in links for p in held)
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    monkeypatch.setattr(alignment, "PIECE_TOKENS", 300)
    aligned = alignment.align_texts(docs.repartition(3), tokenizers, keep_text=False)
    got = {r.doc_id: r for r in alignment.count_links(aligned).collect()}
    assert len(got) == len(texts)
    for k, held in enumerate(links):
        assert got[k].n_links == held.total()
        assert got[k].n_best == sum(n for p, n in held.items() if count[p] == most[p[0]])
        assert got[k].count_sum == sum(n * count[p] for p, n in held.items())
    assert alignment.count_links(alignment.align_texts(docs.limit(0), tokenizers)).count() == 0
