import os

import numpy as np
import tiktoken

from storelens.llm.bytepairs import PATTERN, decode_ids, encode_texts, read_ranks

TEXTS = [
    "The quick brown fox didn't jump.", "", None, "   ", " \n\n  two  spaces \t", "ÅÄÖ 漢字かな \U0001f600\U0001f600 é", "12345 67,8", "''s ''", "word " * 30_000,
    "x" * 20_000, "same text", "same text", " line break"]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    exact = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(k, t, 7) for k, t in enumerate(TEXTS)] + [(None, "no key", 7), (0, "a key used twice", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    want = sorted((str(k), exact.encode_ordinary(t or ""), (t or "").encode()) for k, t, _ in rows)
    for block in (50, 4_000_000):
        found = decode_ids(encode_texts(docs, ranks, block=block), ranks).collect()
        assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found) == want
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_blocks_with_many_different_words(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    text = " ".join("abcdefghij"[k % 10] + str(k) + "+" for k in range(40_000))
    found = decode_ids(encode_texts(spark.createDataFrame([(1, text), (2, text[::-1])], "doc_id long, text string"), ranks), ranks)
    assert {r.doc_id: bytes(r.decoded).decode() for r in found.collect()} == {1: text, 2: text[::-1]}
