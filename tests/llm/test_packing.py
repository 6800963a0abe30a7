import os
import random

import numpy as np
from pyspark.sql import functions as F

from storelens.llm.packing import WordTokenizer, differencing, pack_documents, packed


def test_differencing_gives_near_equal_sums():
    rng = random.Random(1)
    sizes = [rng.randrange(1, 500) for _ in range(300)]
    parts = differencing(sizes, 20)
    assert sorted(k for p in parts for k in p) == list(range(300)) and len(parts) == 20
    sums = [sum(sizes[k] for k in p) for p in parts]
    assert max(sums) - min(sums) <= 10
    assert differencing([], 0) == [] and sorted(map(len, differencing([5], 3))) == [0, 0, 1]


def test_every_token_lies_in_one_piece_and_no_sequence_overflows():
    rng = random.Random(2)
    for lengths in ([], [1], [100] * 3, [99, 100, 101, 1, 250], [rng.randrange(1, 300) for _ in range(200)]):
        windows = packed(lengths, 100)
        held = sorted(piece for w in windows for piece in w)
        for k, n in enumerate(lengths):
            at = 0
            for _, start, length in (p for p in held if p[0] == k):
                assert start == at and length > 0
                at += length
            assert at == n
        assert all(sum(n for *_, n in w) <= 100 for w in windows)
        assert len(windows) == -(-sum(lengths) // 100)


def test_pieces_join_to_the_tokenizer_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, World! it's 2024", None, "", "  \n", "Éa é Σας ", "word " * 5000, "a\x1cb c d 'll", "same", "same"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, start int")
    pieces = pack_documents(docs, path, block=4).orderBy("doc_id", "start").collect()
    tokenizer = Tokenizer.from_file(path)
    for k, text in enumerate(texts):
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces if p.doc_id == k), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    held = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert held.get(p.sequence_id, 0) == p.offset and len(p.ids) == 4 * p.length
        held[p.sequence_id] = p.offset + p.length
    assert max(held.values()) <= 2048
    assert pack_documents(docs.limit(0), path).count() == 0


def test_direct_words_get_the_ids_of_the_whole_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words, rng = WordTokenizer(path, remember=50), random.Random(3)
    assert words.direct
    letters = "aeinrstABZéÉßœŒΣσςİıﬁ漢ǅ.,'-7½ªe\u0301\u00a0\u0345"
    texts = [" ".join("".join(rng.choice(letters) for _ in range(rng.randrange(1, 7))) for _ in range(40)) for _ in range(60)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode([t.encode() for t in texts], 1)]
    assert got == [[*words.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]


def test_short_texts_fill_their_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(0, 6000, 1, 1).selectExpr("id AS doc_id", "'the cat' AS text")
    used = [r.n for r in pack_documents(docs, path).groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()]
    assert len(used) == -(-sum(used) // 2048)
