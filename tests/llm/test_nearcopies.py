import random

from storelens.llm import nearcopies
from storelens.operators.components import connected_components
from storelens.llm.nearcopies import near_copies


def test_components_of_chains_stars_and_rings(spark):
    edges = [(k + 1, k) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    rng = random.Random(1)
    rng.shuffle(edges)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}, 200: 200, 201: 200, 202: 200}


def brute_force(documents, size, percent):
    sets = {}
    for doc, text in documents:
        words = (text or "").translate({k: k + 32 for k in range(65, 91)}).split()
        sets[doc] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} if words else set()
    top = {doc: doc for doc in sets}

    def root(x):
        while top[x] != x:
            x = top[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                top[high] = low
    return {doc: (len(s), root(doc)) for doc, s in sets.items()}


def family(rng, base, count, changes):
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(changes)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
        yield " ".join(words)


def test_same_groups_as_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(7)
    say = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [" ".join(say(rng.randrange(1, 60))) for _ in range(40)]
    for length, count, changes in ((150, 40, 9), (60, 20, 4), (8, 5, 2)):
        texts += family(rng, say(length), count, changes)
    texts += [None, None, "", "  ", "one", "ONE", "one two", "É a b c d", "é a b c d", texts[0].upper(), texts[0]]
    rng.shuffle(texts)
    documents = list(enumerate(texts))
    docs = spark.createDataFrame([(k, t, "x") for k, t in documents], "doc_id long, text string, node string")
    for block in (4096, 8):  # small blocks split the groups over several comparisons
        monkeypatch.setattr(nearcopies, "BLOCK", block)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, size=4).collect()}
        assert got == brute_force(documents, 4, 80)


def test_null_ids_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (9, "a b c d e f")], "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.component_id, r.kept) for r in near_copies(docs).collect())
    assert got == [(0, None, True), (5, 5, True), (5, 5, True), (9, 5, False)]
    assert near_copies(docs.limit(0)).count() == 0
