"""The texts are made up for the tests; the insults stand for any marked words."""

import random

from pyspark.sql import functions as F

from storelens.llm.language import language_scorer
from storelens.llm.learning import quotas, training_texts
from storelens.llm.quality import quality_scorer
from storelens.llm.toxicity import toxicity_scorer

ODD = [(9001, None, None), (9002, "", None), (9003, "12 !?", None), (9004, "word " * 30_000, None), (None, "some text", None)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")


def scores(docs, column):
    return {r.doc_id: r.found for r in docs.select("doc_id", column.alias("found")).collect()}


def test_toxicity_learns_pairs_of_terms(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for k in range(1600):
        words = [f"w{rng.randrange(300)}" for _ in range(30)]
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        rows.append((k, " ".join(words + ["Blargh!"] * insult + ["zorgs,"] * group), None))
        labels.append((k, int(insult and group)))
    marks = spark.createDataFrame([*labels, (1, None)], "doc_id long, label int")
    docs = frame(spark, rows + ODD)
    found = scores(docs, toxicity_scorer(docs.where("doc_id < 1200"), marks.where("doc_id < 1200")))
    assert sum((found[k] >= 0.5) == bool(y) for k, y in labels[1200:]) >= 0.97 * 400
    assert len(found) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in found.values())
    assert set(scores(docs.limit(3), toxicity_scorer(docs.limit(0), marks.limit(0))).values()) == {0.0}


def test_quality_learns_from_good_and_unlabelled_texts(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for k in range(1200):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 8) for _ in range(60)]
        bad = rng.random() < 0.3
        rows.append((k, " ".join([w + "###" for w in words] if bad else words), None))
        labels.append((k, int(not bad)))
    marks = spark.createDataFrame(labels, "doc_id long, label int")
    docs = frame(spark, rows + ODD)
    found = scores(docs, quality_scorer(docs.where("doc_id < 900"), marks.where("doc_id < 900")))
    assert sum((found[k] >= 0.5) == bool(y) for k, y in labels[900:]) >= 0.97 * 300
    assert all(0 <= s <= 1 for s in found.values())

    trusted = marks.where("doc_id < 900 AND label = 1 AND doc_id % 3 = 0")
    found = scores(docs, quality_scorer(docs.where("doc_id < 900"), trusted))
    assert sum((found[k] >= 0.5) == bool(y) for k, y in labels[900:]) >= 0.97 * 300


def test_language_of_unseen_texts(spark):
    rng = random.Random(3)
    letters = {"aa": "abcdeé", "bb": "cdefgh", "cc": "жзийкл"}
    rows = []
    for k in range(450):
        lang = rng.choice(sorted(letters))
        rows.append((k, " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(20)), lang))
    docs = frame(spark, rows + ODD)
    found = scores(docs, language_scorer(docs.where("doc_id < 300")))
    assert sum(found[k].lang_pred == lang for k, _, lang in rows[300:]) >= 0.97 * 150
    assert all(found[k].lang_pred == "und" for k in (9001, 9002, 9003)) and found[9004].lang_pred in letters
    assert scores(docs.limit(1), language_scorer(docs.where(F.lit(False))))[0].lang_pred == "und"


def test_rare_language_is_learned_from_a_small_sample(spark):
    rng = random.Random(4)
    letters = {"aa": "abcdeé", "bb": "cdefgh", "cc": "жзийкл"}
    say = lambda lang: " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(20))
    langs = ["aa", "bb"] * 4000 + ["cc"] * 5
    docs = frame(spark, [(k, say(lang), lang) for k, lang in enumerate(langs)])
    unseen = frame(spark, [(k, say(lang), None) for k, lang in enumerate(sorted(letters) * 20)])
    found = scores(unseen, language_scorer(docs, sample=300))
    assert sum(found[k].lang_pred == lang for k, lang in enumerate(sorted(letters) * 20)) >= 58


def test_rare_toxic_texts_are_learned_from_a_small_sample(spark):
    rng = random.Random(5)
    say = lambda toxic: " ".join([f"w{rng.randrange(300)}" for _ in range(30)] + ["Blargh!"] * toxic)
    docs = frame(spark, [(k, say(k % 100 == 0), None) for k in range(6000)])
    marks = docs.select("doc_id", (F.col("doc_id") % 100 == 0).cast("int").alias("label"))
    unseen = frame(spark, [(k, say(k % 2), None) for k in range(100)])
    found = scores(unseen, toxicity_scorer(docs, marks, sample=300))
    assert all((found[k] >= 0.3) == k % 2 for k in range(100))


def test_training_texts_hold_every_label(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "string(id) AS text", "CASE WHEN id < 3 THEN 'rare' WHEN id < 1000 THEN 'some' ELSE 'most' END AS label")
    texts, sizes = training_texts(docs, docs.unionAll(docs.limit(10)), 203)
    taken = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    assert sizes == {"rare": 3, "some": 997, "most": 4000}
    assert taken["rare"] == 3 and sum(taken.values()) == 203 and min(taken["some"], taken["most"]) > 70
    assert quotas({"a": 1, "b": 50, "c": 900}, 61) == {"a": 1, "b": 30, "c": 30}
    assert {r.label for r in training_texts(docs, docs, 1)[0].collect()} == set(sizes)
