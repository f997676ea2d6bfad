"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up texts."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchbook.llm import (
    bpe,
    decontaminate,
    language,
    near_duplicates,
    near_vectors,
    passages,
    sharding,
    signatures,
    token_files,
    toxicity,
    urls,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, rule string"


def prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    """Invented words in sentences."""
    rng = random.Random(seed)
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 7))) for _ in range(words)]
    return " ".join(w + "." if k % 9 == 8 else w for k, w in enumerate(made))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and wordless texts, repeated rows and ids, a very long text, and columns named like results."""
    texts = [None, "", "***", prose(1, 60), prose(1, 60), prose(2, 60), prose(3, 30_000), "Ωmega one", "x"]
    rows = [(k, t, "en", None, None, 0.5, "r") for k, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, prose(2, 60), None, "s", 1, None, None), (5, "another text", "fr", "s", 1, 0.1, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def bench(spark):
    return spark.createDataFrame([(1, prose(2, 12)), (1, prose(2, 12)), (None, prose(9, 12)), (3, None), (4, "Ωmega")],
                                 "item_id long, text string")


def test_contamination_marks_exact_windows(odd_docs, no_docs, bench):
    found = {r.text: r for r in decontaminate.find_contamination(odd_docs, bench).collect()}
    assert [tuple(s) for s in found[prose(2, 60)].spans] == [(0, 12)] and found[prose(2, 60)].items == ["1"]
    assert found["Ωmega one"].items == ["4"] and found[None].n_words == 0 and not found[prose(1, 60)].spans
    blocks = decontaminate.find_contamination(odd_docs, bench, block_bytes=40).select("text", "spans", "items").collect()
    assert all((r.spans, r.items) == (found[r.text].spans, found[r.text].items) for r in blocks)
    clean = decontaminate.remove_contaminated(odd_docs, bench)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count() - 4
    assert decontaminate.find_contamination(no_docs, bench).count() == 0


def test_longest_url_rule_wins(spark):
    wanted = {
        "http://WWW.example.com/en/1?q": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1#x": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "://\n/": ("\n", "/", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in wanted], "url string, rule string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(pages).collect()}
    assert got == wanted
    assert urls.filter_urls(pages.limit(0)).count() == 0


def test_byte_bpe_equals_reference_library():
    vocabulary = bpe.read_vocabulary()
    known = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(4)
    alphabet = "aeinost  \n'.,1é漢🙂"
    for text in ["", "a" * 5000, " " * 999 + "x", *("".join(rng.choices(alphabet, k=30)) for _ in range(3000))]:
        ids = vocabulary.encode(text).tolist()
        assert ids == known.encode_ordinary(text) and vocabulary.decode(ids) == text.encode()


def test_bpe_round_trip_of_tables(odd_docs, no_docs):
    vocabulary = bpe.read_vocabulary()
    both = bpe.decode_ids(bpe.encode_texts(odd_docs, vocabulary), vocabulary)
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in both.collect())
    assert bpe.decode_ids(bpe.encode_texts(no_docs, vocabulary), vocabulary).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    hashes = rng.integers(1, 2**62, 60).astype(np.uint64)
    for most in (2, 5, 40):
        a, b = rng.integers(0, most, (2, 60))
        rows, bags, counts = np.repeat([0, 1], 60), np.r_[hashes, hashes], np.r_[a, b]
        s = signatures.bag_signatures(rows[counts > 0], bags[counts > 0], counts[counts > 0], 2, 20_000)
        assert abs((s[0] == s[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    rng, texts = random.Random(6), []
    for group in range(12):
        base = prose(100 + group, 150).split()
        for _ in range(8):
            copy = list(base)
            for at in rng.sample(range(150), rng.randint(0, 5)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bags = [Counter(zip(*(re.findall(r"\w+", t)[k:] for k in range(5)))) for t in texts]
    lowest = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(bags):
            for j, b in enumerate(bags[:i]):
                if (a & b).total() >= 0.8 * (a | b).total():
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
    got = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert [got[i] for i in range(len(texts))] == lowest
    left = near_duplicates.remove_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert Counter(r.text for r in left.collect()) == Counter({r.text for r in odd_docs.collect()})
    assert near_duplicates.group_near_duplicates(no_docs).count() == 0


def test_close_pairs_among_many_texts_of_one_template(spark):
    # Invented forms: all share 78 % of their sequences, and the first 160 have a partner with a little more.
    template = prose(70, 440)
    texts = [f"{template} {prose(1000 + (k // 2 if k < 160 else k), 14)} {prose(5000 + k, 48)}" for k in range(800)]
    bags = [Counter(zip(*(re.findall(r"\w+", t)[k:] for k in range(5)))) for t in texts]
    alike = [(a & b).total() / (a | b).total() for a, b in zip(bags[:160:2], bags[1:160:2])]
    assert min(alike) > 0.8 > (bags[0] & bags[2]).total() / (bags[0] | bags[2]).total()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert sum(got[k] == got[k + 1] for k in range(0, 160, 2)) >= 79


def test_repeated_passage_stays_in_first_document(spark, odd_docs, no_docs):
    shared = prose(50, 60)
    texts = [f"{prose(k, 40)} {shared} {prose(k + 20, 40)}" for k in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    middle = shared[shared.index(".") + 2:]
    assert got[0].text == texts[0] and not got[0].removed
    for k in (1, 2, 3):
        assert middle[:200] not in got[k].text and prose(k, 36) in got[k].text
        raw = texts[k].encode()
        for span in reversed(got[k].removed):
            raw = raw[:span.start] + raw[span.end:]
        assert raw.decode() == got[k].text
    assert passages.remove_repeated_passages(odd_docs).count() == odd_docs.count()
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_passage_is_cut_wherever_it_begins(spark):
    def words(seed, n):
        return prose(seed, n).replace(".", "").split()

    # Invented texts without any sentence mark; the last pair is a random row of Chinese characters.
    texts, shared = [], []
    for k in range(30):
        passage = words(k, 50)
        shared.append(" ".join(passage))
        texts += [" ".join(words(100 * k + side, 30 + k) + passage + words(100 * k + side + 2, 40)) for side in (50, 51)]
    draw = random.Random(3)
    signs = ["".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(80)) for _ in range(5)]
    shared.append(signs[0])
    texts += [signs[1] + signs[0] + signs[2], signs[3] + signs[0] + signs[4]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    for k, passage in enumerate(shared):
        assert got[2 * k].text == texts[2 * k]
        raw, whole = texts[2 * k + 1].encode(), passage.encode()
        begin = raw.index(whole)
        assert all(begin <= s.start and s.end <= begin + len(whole) + 1 for s in got[2 * k + 1].removed)
        assert sum(s.end - s.start for s in got[2 * k + 1].removed) > len(whole) / 2


def test_shards_are_even_and_keep_groups_together(odd_docs, no_docs, spark):
    docs = spark.createDataFrame([(k, "x" * (k % 97)) for k in range(600)], "doc_id long, text string")
    got = sharding.assign_shards(docs, 4).toPandas()
    assert np.ptp(got.groupby("shard")["size"].sum().to_numpy()) <= 97 * 7
    assert (got.groupby("text_crc32").shard.nunique() == 1).all()
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard").slot)
    assert sharding.assign_shards(odd_docs).count() == odd_docs.count() and sharding.assign_shards(no_docs).count() == 0


def test_best_fit_takes_tightest_bin():
    assert sharding.pack([(6, 1), (5, 1), (4, 1), (3, 1)], 10) == [(6, 0, 1, 0), (5, 0, 1, 1), (4, 0, 1, 0), (3, 0, 1, 1)]


def test_remembered_words_give_the_ids_of_the_whole_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        words = token_files.WordTokenizer(f.read())
    assert words.cuts_words
    draw = random.Random(5)
    letters = "abcXYZ éÉßÿÀ×÷ñ'st.,-!?09½²ªº\u0301\n\t\x1c\x85İσΣ中ſK~`"
    for _ in range(5000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 14)))
        assert words.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)
    # Made-up texts that spell the tokenizer's added tokens.
    for text in ["<|endoftext|>", "a<|startoftext|>B <|endoftext|>.", "<|ENDOFTEXT|> <|endoftext|", "é<|endoftext|><|endoftext|>1"]:
        assert words.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_token_files_round_trip(odd_docs, no_docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    files = token_files.write_token_files(odd_docs, scratch, path)
    got = token_files.read_token_files(files, scratch).orderBy("start").collect()
    texts = Counter((r.doc_id, *known.encode(r.text or "", add_special_tokens=False).ids, 2) for r in odd_docs.collect())
    assert Counter((r.doc_id, *r.token_ids) for r in got) == texts
    assert [r.start for r in got] == np.cumsum([0, *(len(r.token_ids) for r in got)])[:-1].tolist()
    assert token_files.read_token_files(token_files.write_token_files(no_docs, scratch, path), scratch).count() == 0


def test_any_token_can_be_read():
    ids = np.random.default_rng(1).integers(0, 300_000, 5000)
    file = token_files.TokenFile(np.frombuffer(token_files.pack_tokens(ids, [None, 7], [2000, 5000]), np.uint8))
    assert all(file.tokens(k, k + 1)[0] == ids[k] for k in range(0, 5000, 13))
    assert file.tokens(700, 3100).tolist() == ids[700:3100].tolist()


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((300, 16))
    points = np.concatenate([base, base[:150] + 0.04 * rng.standard_normal((150, 16)), base[:20] * 2])
    rows = [(k, p.tolist(), k % 2) for k, p in enumerate(points)]
    bad = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, points[0].tolist(), None), (904, [None, 1.0], 0)]
    data = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")
    linked = near_vectors.link_vectors(data, cluster=60)
    got = {r.vec_id: r.n_links for r in linked.collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(points))[:, None] % 2 == np.arange(len(points)) % 2)
    true = near.sum(1) - 1
    assert all(got[k] <= true[k] for k in range(len(points))) and all(got[k] == 0 for k, *_ in bad)
    assert sum(got[k] for k in range(len(points))) >= 0.97 * true.sum()
    assert near_vectors.link_vectors(data.limit(0)).count() == 0


def test_large_groups_of_near_copies_are_linked(spark):
    rng = np.random.default_rng(9)
    points = np.repeat(rng.standard_normal((25, 32)), 60, axis=0) + 0.05 * rng.standard_normal((1500, 32))
    data = spark.createDataFrame([(k, p.tolist(), 1) for k, p in enumerate(points)],
                                 "vec_id long, embedding array<double>, label int").cache()
    linked = near_vectors.link_vectors(data).cache()
    assert linked.filter("n_links = 0").count() == 0
    recall = near_vectors.measure_recall(data, linked)
    assert recall >= 0.99, recall


def test_clusters_are_split_over_several_levels(spark):
    rng = np.random.default_rng(4)
    points = np.repeat(rng.standard_normal((2000, 24)), 2, axis=0) + 0.02 * rng.standard_normal((4000, 24))
    nodes = spark.createDataFrame([("a", p.tolist(), k, 1) for k, p in enumerate(points)],
                                  "space string, vector array<double>, node long, copies long")
    dealt = near_vectors.deal_out(nodes, cluster=12, sample=2048, margin=0.1).toPandas()
    assert set(dealt["node"]) == set(range(4000)) and not dealt.duplicated(["node", "cluster"]).any()
    assert dealt["cluster"].max() > near_vectors.BRANCHES and dealt.groupby("cluster").size().max() < 200
    homes = dealt.groupby("node")["cluster"].agg(set)
    assert np.mean([bool(homes[k] & homes[k + 1]) for k in range(0, 4000, 2)]) >= 0.99


def test_toxicity_learns_marked_words(spark, odd_docs, no_docs):
    # "grobble" and "snarfle" are invented insults.
    rows = [(k, prose(k, 40) + (" grobble snarfle" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs.drop("toxic"), docs.drop("text"))
    got = toxicity.score_toxicity(docs, model).toPandas()
    assert ((got.score >= 0.5) == (got.toxic == 1)).mean() > 0.97
    left = toxicity.remove_toxic(odd_docs, model)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count()
    untrained = toxicity.train_toxicity(no_docs, docs.drop("text").limit(0))
    assert toxicity.score_toxicity(odd_docs, untrained).filter("score < 0.5").count() == odd_docs.count()


def test_language_of_held_out_texts(spark, odd_docs, no_docs):
    letters = {"aa": "abcdefg", "bb": "defghijk", "cc": "omnpqrst"}
    rows = [(k, prose(k, 40, letters[x]), x) for k in range(300) for x in [list(letters)[k % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_language(docs)
    got = language.identify_language(docs, network).filter(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.95 and got.score.between(0, 1).all()
    odd = language.identify_language(odd_docs, network).collect()
    assert all((r.lang_pred == "und") == (r.text in (None, "", "***")) for r in odd)
    assert language.train_language(no_docs) is None
