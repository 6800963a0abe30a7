import os
import random

from tokenizers import Tokenizer, models, pre_tokenizers

from storelens.llm.tokens import UnigramCounter, piece_scores, token_counts


def library(pieces):
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=True)
    return tokenizer


def test_counts_equal_the_unigram_tokenizer_on_ties_and_unknown_characters():
    rng = random.Random(4)
    for seed in range(30):
        pieces = {"".join(rng.choice("▁abc") for _ in range(rng.choice([1, 2, 2, 3]))): -float(rng.randrange(1, 5)) for _ in range(14)}
        pieces = [("<low>", -9.0), *pieces.items()]
        exact, counter = library(pieces), UnigramCounter(pieces)
        for _ in range(60):
            text = "".join(rng.choice("aabbcc xy") for _ in range(rng.randrange(14)))
            assert counter.text(text) == len(exact.encode(text).ids), (seed, text)


def test_counts_with_a_public_vocabulary(spark):
    pieces = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["The quick brown fox, jumped over 13 dogs.", "", None, " ", "  a  b\nc", "Ünïcode ▁mark 漢字 \U0001f600\U0001f600", "long " * 3000, "same", "same"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    exact = library(pieces)
    assert [r.n_tokens for r in token_counts(docs, pieces).orderBy("doc_id").collect()] == [len(exact.encode(t).ids) if t else 0 for t in texts]
    assert token_counts(docs.limit(0), pieces).count() == 0
