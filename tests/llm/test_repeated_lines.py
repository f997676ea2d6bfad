"""Repeated lines and short benchmark items, against plain Python, on small made-up texts."""

import random
import re

from matchbook.llm import decontaminate, passages

SCHEMA = "doc_id long, text string, removed string"


def test_repeated_lines_equal_brute_force(spark):
    draw = random.Random(7)
    lines = [" ".join("".join(draw.choices("abcdefg", k=5)) for _ in range(draw.randint(1, 7))) for _ in range(60)] + ["É à", "***", ""]
    texts = ["\n".join(draw.choices(lines, k=draw.randint(1, 6))) for _ in range(80)]
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    seen = set()
    for k, text in enumerate(texts):
        stays = []
        for line in text.split("\n"):
            words = tuple(re.findall(r"\w+", line.lower()))
            if words and words not in seen:
                stays.append(words)
            seen.add(words)
        left = [tuple(re.findall(r"\w+", line.lower())) for line in got[k].text.split("\n")]
        assert [w for w in left if w] == stays
        raw = text.encode()
        for span in reversed(got[k].removed):
            raw = raw[:span.start] + raw[span.end:]
        assert raw.decode() == got[k].text


def test_hits_equal_brute_force(spark):
    draw = random.Random(8)
    words = ["ab", "cd", "ef", "É", "9"]
    items = [(str(k), " ".join(draw.choices(words, k=draw.randint(0, 9)))) for k in range(60)]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 40))).title() for _ in range(80)]
    found = decontaminate.find_contamination(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id string, text string"), window=6).collect()
    for row in found:
        own, hit, held = re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id]).split(), set(), set()
        for item, text in items:
            text = text.split()
            n = min(6, len(text))
            for at in range(len(own) - n + 1 if n else 0):
                if any(own[at:at + n] == text[k:k + n] for k in range(len(text) - n + 1)):
                    hit |= set(range(at, at + n))
                    held.add(item)
        assert {k for a, b in row.spans for k in range(a, b)} == hit and row.items == sorted(held)


def test_document_with_a_short_item_goes(spark):
    docs = spark.createDataFrame([(1, "before one two three four five after"), (2, "one two three four"), (3, "nothing here")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, "One two, three four five."), (2, "here")], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.remove_contaminated(docs, items).collect()} == {2, 3}
