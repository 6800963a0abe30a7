import random

from storelens.llm.periods import periodic_runs, texts_runs


def brute_force(words, shortest):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for k in range(len(words) - period + 1):
            if k == len(words) - period or words[k] != words[k + period]:
                if k - start >= 2 * period and k - start + period >= shortest:
                    found.setdefault((start, k - start + period), period)
                start = k + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def text_with_repeats(rng):
    """Made-up words with blocks that repeat, some of them periodic inside."""
    letters = rng.choice([1, 2, 3, 40])
    words = [b"%d" % rng.randrange(letters) for _ in range(rng.randrange(120))]
    for _ in range(rng.randrange(4)):
        block = [b"%d" % rng.randrange(letters) for _ in range(rng.randrange(1, 30))]
        if rng.random() < 0.5:
            block = block[: max(1, len(block) // 3)] * rng.randrange(1, 6) + block[len(block) // 2 :]
        at = rng.randrange(len(words) + 1)
        words[at:at] = block * rng.randrange(1, 6) + block[: rng.randrange(len(block))]
    return words


def test_runs_equal_those_of_comparing_all_distances():
    rng = random.Random(8)
    for _ in range(150):
        texts = [text_with_repeats(rng) for _ in range(rng.randrange(1, 5))]
        assert texts_runs(texts, 5) == [brute_force(words, 5) for words in texts]


def test_runs_collapse_to_their_first_period(spark):
    line = "all rights reserved by the owner of this page "
    texts = ["Start " + line * 4 + "end", "a " * 24, "a " * 23, "", None, " \n", "x\ty  z", "x " * 100_000, "a " * 24]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = [(r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in periodic_runs(docs).orderBy("doc_id").collect()]
    assert found == [
        (38, [(1, 36, 9)], "Start " + line + "end"), (24, [(0, 24, 1)], "a"), (23, [], "a " * 22 + "a"), (0, [], ""), (0, [], ""), (0, [], ""),
        (3, [], "x y z"), (100_000, [(0, 100_000, 1)], "x"), (24, [(0, 24, 1)], "a")]
    assert periodic_runs(docs.limit(0)).count() == 0
