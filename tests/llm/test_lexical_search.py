"""Word search against a brute-force ranking, on small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from matchbook.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def brute_force(docs, items, k):
    bags = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    found = {}
    for item, text in items:
        scores = []
        for doc, bag in bags:
            score = 0
            for term in TERM.findall(text.translate(LOWER)):
                if tf := bag[term]:
                    df = sum(term in b for _, b in bags)
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                    m = 100 - 75 + 75 * bag.total() * n // total
                    score += weight * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        found[item] = [(doc, -s) for s, _, _, doc in sorted(scores)[:k]]
    return found


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    words = ["the", "and", "É", "été", "中文", "x1"] + ["".join(draw.choices("abcde", k=draw.randint(1, 5))) for _ in range(300)]
    common = np.array([1 / (k + 1) for k in range(len(words))])
    made = [" ".join(draw.choices(words, common, k=draw.randint(1, 60))).title() for _ in range(900)]
    return words, made


def rank(spark, docs, items, **options):
    found = lexical_search.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string"), **options).orderBy("item_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    return got


def test_ranking_equals_brute_force(spark, texts, monkeypatch):
    words, made = texts
    # Repeated rows and ids, null ids and texts, and a very long text.
    docs = list(enumerate(made)) + [(3, made[3]), (None, made[5]), (None, None), (950, ""), (951, "***"), (952, "the " * 30_000)]
    items = [(k, " ".join(made[k * 7].split()[:20])) for k in range(30)] + [(40, "the THE été"), (41, "unheard"), (42, "中文")]
    wanted = {i: x for i, x in brute_force(docs, items, 7).items() if x}
    assert rank(spark, docs, items, k=7) == wanted
    monkeypatch.setattr(lexical_search, "SHORT", 20)
    monkeypatch.setattr(lexical_search, "STEP", 64)
    monkeypatch.setattr(lexical_search, "DOCUMENTS", 200)
    assert rank(spark, docs, items + [items[0]], k=7, block_bytes=900) == wanted


def test_lists_are_skipped_without_losing_documents():
    draw = np.random.default_rng(6)
    for _ in range(60):
        lists, total = [], np.zeros(20_000, np.int64)
        for size in (30, 700, 2000, 9000, 15_000):
            docs = np.sort(draw.choice(20_000, size, replace=False))
            score = draw.integers(1, 10_000_000 // size, size)
            total[docs] += score
            lists.append((docs, score))
        best = lexical_search.Ranking(10)
        lexical_search.rank_block(lists, np.arange(20_000), best)
        order = np.lexsort((np.arange(20_000), -total))[:10]
        assert best.id.tolist() == order.tolist() and best.score.tolist() == total[order].tolist()


def test_tables_without_rows(spark):
    assert rank(spark, [], [(1, "word")]) == {} and rank(spark, [(1, "word")], []) == {} and rank(spark, [(1, "a b")], [(1, None)]) == {}
