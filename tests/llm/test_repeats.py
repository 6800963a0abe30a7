import random

from storelens.llm import repeats
from storelens.llm.repeats import without_repeats


def brute_force(documents, window):
    first = {}
    for doc, text in documents:
        words = (text or "").split()
        for k in range(len(words) - window + 1) if doc is not None else ():
            key = tuple(words[k : k + window])
            first[key] = min(doc, first.get(key, doc))
    out = []
    for doc, text in documents:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - window + 1) if doc is not None else ():
            if first[tuple(words[k : k + window])] < doc:
                gone.update(range(k, k + window))
        out.append((doc, text if not gone else " ".join(w for k, w in enumerate(words) if k not in gone), len(gone)))
    return out


def test_same_as_brute_force_for_small_and_hot_buckets(spark, monkeypatch):
    rng = random.Random(9)
    say = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyzé") for _ in range(n)]
    passages = [say(n) for n in (10, 14, 25, 60)]
    documents = []
    for k in range(60):
        words = say(rng.randrange(40))
        for passage in rng.sample(passages, rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        documents.append((k, rng.choice([" ", "\n", " \t "]).join(words)))
    documents += [(None, documents[3][1]), (70, None), (71, ""), (72, " ".join(["a"] * 80)), (73, " ".join(["a"] * 90)), (5, documents[7][1]), (74, documents[8][1]), (74, documents[8][1])]
    docs = spark.createDataFrame([(k, t, "x") for k, t in documents], "doc_id long, text string, start string")
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "", r[2]))
    for bucket in (2000, 3):
        monkeypatch.setattr(repeats, "BUCKET", bucket)
        got = without_repeats(docs, window=12)
        assert got.columns == ["doc_id", "text", "start", "n_removed"]
        assert order((r.doc_id, r.text, r.n_removed) for r in got.collect()) == order(brute_force(documents, 12))


def test_long_texts_and_columns_with_clashing_names(spark):
    texts = ["a " * 30_000 + "b", "c " + "a " * 30_000, "x y z"]
    docs = spark.createDataFrame([(k, t, k, "r", "c", "l") for k, t in enumerate(texts)], "doc_id long, text string, version long, runs string, cut string, `left` string")
    got = without_repeats(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [
        (0, texts[0], 0, "r", "c", "l", 0), (1, "c", 1, "r", "c", "l", 30_000), (2, "x y z", 2, "r", "c", "l", 0)]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
