import random
import zlib

from storelens.llm.shards import balanced_shards, minimax_cuts


def smallest_capacity(sizes, shards):
    def needed(capacity):
        count, held = 1, 0
        for size in sizes:
            if held + size > capacity:
                count, held = count + 1, 0
            held += size
        return count

    return next(c for c in range(max(sizes), sum(sizes) + 1) if needed(c) <= shards)


def test_cuts_reach_the_smallest_possible_largest_shard(spark):
    rng = random.Random(5)
    for n, shards in ((1, 3), (7, 3), (40, 4), (40, 16)):
        sizes = [rng.randrange(1, 60) for _ in range(n)]
        cuts = minimax_cuts(spark.createDataFrame(list(enumerate(sizes)), "part int, bytes long"), shards)
        edges = [0, *cuts, 10**9]
        held = [sum(s for k, s in enumerate(sizes) if a <= k < b) for a, b in zip(edges, edges[1:])]
        assert len(held) == shards and sum(held) == sum(sizes)
        assert max(held) == smallest_capacity(sizes, shards)


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rng = random.Random(6)
    texts = ["w" * rng.randrange(200) + str(k % 900) for k in range(3000)] + [None, None, "", "é" * 500]
    docs = spark.createDataFrame([(k if k % 50 else None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, shard string")
    got = balanced_shards(docs, shards=4).collect()
    assert len(got) == len(texts)
    for shard in range(4):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(len(own)))
    total = [sum(r["size"] for r in got if r.shard == s) for s in range(4)]
    assert max(total) < 1.02 * sum(total) / 4
    by_text = {}
    for r in got:
        by_text.setdefault((r.text_crc32, r["size"]), set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())
    assert {(r.text_crc32, r["size"]) for r in got} == {(zlib.crc32((t or "").encode()), len((t or "").encode()) + 1) for t in texts}


def test_one_text_in_all_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(k, "same") for k in range(50)], "doc_id long, text string")
    got = balanced_shards(docs).collect()
    assert len({r.shard for r in got}) == 1 and sorted(r.slot for r in got) == list(range(50))
    assert balanced_shards(docs.limit(0)).count() == 0
