"""Similarity joins and word corrections against brute force, on small made-up names."""

import random
from collections import Counter

import regex
import numpy as np
import pytest

from matchbook.operators import typos


def trigrams(name):
    return {p[k:k + 3] for w in regex.findall(r"[\p{L}\p{Nd}]+", name.lower()) for p in [f"  {w} "] for k in range(len(p) - 2)}


def similarity(a, b):
    x, y = trigrams(a), trigrams(b)
    return float(np.float32(len(x & y) / len(x | y))) if x and y else 0.0


def made_up_names(seed, n):
    draw = random.Random(seed)
    words = ["PADARIA", "OFICINA", "CENTRAL", "NOVA", "ÓTICA", "OTICA", "SOL", "MAR", "COMERCIO", "AUTO", "PECAS", "X"]
    return [" ".join(draw.choices(words, k=draw.randint(1, 5))) + draw.choice(["", "", "S", " LTDA", " 123"]) for _ in range(n)]


def one_edit(w, v):
    if len(w) == len(v):
        apart = [k for k in range(len(w)) if w[k] != v[k]]
        return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and w[apart[0]] == v[apart[1]] and w[apart[1]] == v[apart[0]])
    short, long = sorted((w, v), key=len)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.fixture(scope="module")
def misspelt():
    draw = random.Random(5)
    words = ["COMERCIO", "SERVICOS", "SERVIÇOS", "AABBA", "ABABA", "PADARIA", "LOJA", "SOL", "CASAS", "CASA"]
    names = []
    for _ in range(1500):
        name = draw.choices(words, range(1, 11), k=draw.randint(1, 3))
        if draw.random() < 0.15:
            k, w = draw.randrange(len(name)), None
            w, at = name[k], draw.randrange(len(name[k]))
            name[k] = draw.choice([w[:at] + w[at + 1:], w[:at] + "x" + w[at:], w[:at] + "é" + w[at + 1:], w[:at] + w[at:at + 2][::-1] + w[at + 2:]])
        names.append(draw.choice([" ", "-", "  ", "1"]).join(name))
    return names + [None, "", "***", "comercio", "straße", "Z" * 3000, "COMERCI0"]


def test_corrections_equal_brute_force(spark, misspelt):
    words = Counter(w for n in misspelt if n for w in {x.upper() for x in regex.findall(r"\p{L}+", n)})
    wanted = {}
    for w, n in words.items():
        near = [v for v, m in words.items() if min(len(w), len(v)) >= 4 and m >= 20 * n and one_edit(w, v)]
        if near:
            wanted[w] = min(near, key=lambda v: (-words[v], v.encode()))
    df = spark.createDataFrame([(n,) for n in misspelt], "nome_fantasia string").repartition(3)
    frequencies = typos.word_frequencies(df.dropna().groupBy("nome_fantasia").count().toDF("name", "rows"))
    assert {r.word: r.rows for r in frequencies.collect()} == words
    corrections = typos.find_corrections(frequencies).cache()
    found = corrections.collect()
    assert len(wanted) > 40 and {r.word: r.correction for r in found} == wanted and len(found) == len(wanted)
    assert all((r.word_rows, r.correction_rows) == (words[r.word], words[r.correction]) for r in found)
    right = Counter((n, None if n is None else regex.sub(r"\p{L}+", lambda m: wanted.get(m[0].upper(), m[0]), n)) for n in misspelt)
    assert Counter(map(tuple, typos.correct_names(df, corrections).collect())) == right
