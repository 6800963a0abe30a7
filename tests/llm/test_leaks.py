import random

from storelens.llm.leaks import benchmark_matches, without_leaks
from storelens.llm.texts import words_of

# Texts are made up for the tests.


def brute_force(documents, benchmark, window):
    out = {}
    items = [(i, words_of(t.encode())) for i, t in benchmark if i is not None and t]
    for doc, text in documents:
        words = words_of(text.encode() if text else None)
        hit, found = set(), set()
        for item, own in items:
            size = min(window, len(own))
            for k in range(len(own) - size + 1) if own else ():
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[k : k + size]:
                        hit.update(range(at, at + size))
                        found.add(item)
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def rows(spark, seed=3):
    rng = random.Random(seed)
    say = lambda n, v: " ".join(rng.choice(v) for _ in range(n))
    benchmark = [(str(k), say(rng.choice([0, 1, 2, 5, 7, 12]), "abcdef")) for k in range(12)]
    benchmark += [("x", benchmark[5][1]), ("n", None), (None, "a b"), ("punct", "... !!")]
    documents = [(k, say(rng.randrange(60), "abcdefGHIJ")) for k in range(40)] + [(90, None), (91, ""), (92, "É, ünd: A-b_c 7")]
    documents += [(93, "z " * 50 + (benchmark[0][1] or "q")), (94, documents[1][1])]
    return documents, benchmark


def test_same_as_brute_force_in_one_block_or_many(spark):
    documents, benchmark = rows(spark)
    expected = brute_force(documents, benchmark, 5)
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumn("items", docs_col())
    items = spark.createDataFrame(benchmark, "item_id string, text string")
    for block in (10_000, 15):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_matches(docs, items, window=5, block_words=block, shard_words=100).collect()}
        assert got == expected


def docs_col():
    from pyspark.sql import functions as F

    return F.lit("a column of the input that shares a name with the output")


def test_longest_match_and_its_place(spark):
    docs = spark.createDataFrame([(1, "x y one two three four five z")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "zero one two three four five six")], "item_id string, text string")
    (row,) = benchmark_matches(docs, items, window=3).collect()
    assert [tuple(m) for m in row.matches] == [(2, 5, "i", 1)]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "d")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b"), ("j", "b c")], "item_id string, text string")
    for block in (100, 2):
        assert sorted((r.doc_id or 0, r.n_hit) for r in benchmark_matches(docs, items, block_words=block).collect()) == [(0, 3), (1, 3), (1, 3), (2, 0)]
    assert [r.n_words for r in benchmark_matches(docs.where("doc_id = 2"), items.limit(0)).collect()] == [1]
    assert benchmark_matches(docs.limit(0), items).count() == 0
    assert sorted(r.doc_id or 0 for r in without_leaks(docs, items).collect()) == [0, 2]


def test_texts_that_share_an_id_keep_their_own_matches(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "x y z"), (None, "a b q"), (None, "p q r"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b"), ("j", "y z")], "item_id string, text string")
    for block in (100, 2):
        got = sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in benchmark_matches(docs, items, block_words=block).collect())
        assert got == [(0, 0, 0, []), (0, 3, 0, []), (0, 3, 2, ["i"]), (1, 3, 2, ["i"]), (1, 3, 2, ["j"])]
