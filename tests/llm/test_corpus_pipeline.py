"""The whole corpus pipeline over small odd tables and over empty ones."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up words, so that no text repeats another by chance.
WORDS = ["".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyz", k=7)) for k in range(3000)]


def text(seed, count=80):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def write(spark, folder, docs, labels, items):
    for name, rows, schema in (("documents", docs, DOCS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_odd_rows_pass_through_all_stages(spark, scratch):
    leaked = text(90, 20)
    texts = {1: text(1), 2: text(1), 3: text(3) + " " + leaked + " " + text(4), 4: text(5, 20_000), 5: None, 6: "", 7: "***", 8: text(8), 9: text(9)}
    docs = [(k, t, None if k % 2 else "en", None, None if t is None else len(t)) for k, t in texts.items()]
    write(spark, scratch, docs + [docs[7]], [(8, 1, 0), (9, None, None), (None, 0, 0), (77, 0, 1)], [(1, leaked), (1, leaked), (2, None), (None, "")])
    left = corpus_pipeline.run(spark, scratch)
    rows = {r["doc_id"]: r["text"] for r in left.collect()}
    assert len({1, 2} & set(rows)) == 1 and 3 not in rows
    assert rows[4] == texts[4] and rows[8] == texts[8] and rows[9] == texts[9]
    assert set(left.columns) > {"doc_id", "text", "lang", "source", "n_chars"}


def test_empty_tables(spark, scratch):
    write(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
