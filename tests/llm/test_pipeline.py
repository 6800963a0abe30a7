import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_odd_rows(spark, tmp_path):
    """All texts are made up for the test."""
    rng = random.Random(5)
    say = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    passage, question, text = say(60), say(12), say(200)
    texts = {1: text, 2: text + " more", 3: f"{say(80)} {passage}", 4: f"{passage} {say(70)}", 5: f"{say(30)} {question} {say(30)}", 6: "", 7: None, 8: say(90), 9: text}
    docs = spark.createDataFrame([(k, t, "r", k, "c") for k, t in texts.items()], "doc_id long, text string, runs string, version long, cut string")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    stages = dict(corpus_pipeline.STAGES)
    left = {}
    for name in ("near copies", "repeated passages", "benchmark leaks"):
        docs = stages[name](spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "runs", "version", "cut"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert left["near copies"] == {k: t for k, t in texts.items() if k not in (2, 9)}
    assert left["repeated passages"] == left["near copies"] | {4: texts[4].removeprefix(passage + " ")}
    assert left["benchmark leaks"] == {k: t for k, t in left["repeated passages"].items() if k != 5}
    pieces = stages["packing"](spark, docs, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {1, 3, 4, 6, 7, 8}
