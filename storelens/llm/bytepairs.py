"""Byte-level BPE: texts to token ids and back.

A tokenizer first cuts a text into pre-tokens (roughly, words) and then merges
the bytes of each. The second part is the costly one, and its result depends on
the pre-token alone. So every distinct pre-token of the whole corpus is encoded
once, and the ids are joined back.

Documents travel in blocks. A block lists its distinct pre-tokens, dealt to buckets
by their hash, and keeps its texts as positions in that list. The same bucket of all
blocks meets in one task, which encodes each pre-token once, however many blocks have
it. Once the ids of a block's pre-tokens are back, its texts are put together by
position. Positions and lists travel compressed, so all of it moves less than the texts.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, groupby
from uuid import uuid4

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructField, StructType
from xxhash import xxh3_64_intdigest

from storelens.llm.texts import slices
from storelens.session import checkpoint_path

#: How the byte-level vocabularies cut a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a block is closed, and buckets that its pre-tokens are dealt to.
BLOCK, BUCKETS = 8_000_000, 1024
#: Pre-tokens that a task remembers the ids of.
REMEMBER = 2_000_000
#: Between pre-tokens; no UTF-8 text has this byte.
END = b"\xff"


def read_ranks(path: str) -> dict[bytes, int]:
    """Bytes and id of every token of a rank file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers below 2**32; first the lowest byte of all, then the next."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _closed(positions: list[np.ndarray], words: list[str]) -> dict:
    """A block's texts as places in its list of words, frequent ones first, and the words of each bucket."""
    at = np.concatenate(positions).astype(np.int64)
    order = np.argsort(-np.bincount(at, minlength=len(words)), kind="stable")
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    ordered = [words[k].encode() for k in order]
    bucket = np.fromiter((xxh3_64_intdigest(word) % BUCKETS for word in ordered), np.int64, len(ordered))
    dealt: list[list[bytes]] = [[] for _ in range(BUCKETS)]
    for k, word in zip(bucket.tolist(), ordered):
        dealt[k].append(word)
    return {
        "lengths": list(map(len, positions)), "positions": _packed(place[at]), "buckets": _packed(bucket),
        "words": [zstandard.compress(END.join(own)) if own else None for own in dealt]}


def _blocks(rows: DataFrame, pattern: str, size: int) -> DataFrame:
    """The blocks of all texts, one row each."""
    kind = to_arrow_type(rows.schema["doc_id"].dataType)
    schema = pa.schema([
        ("block", pa.int64()), ("docs", pa.list_(kind)), ("lengths", pa.list_(pa.int32())), ("positions", pa.binary()), ("buckets", pa.binary()), ("words", pa.list_(pa.binary()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, block = regex.compile(pattern).findall, TaskContext.get().partitionId() << 32
        number: defaultdict[str, int] = defaultdict(count().__next__)
        docs, positions, held = [], [], 0
        for batch in slices(batches, 200):
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs.append(doc)
                positions.append(np.fromiter(map(number.__getitem__, words_of(text or "")), np.uint32))
                held += len(text or "")
                if held >= size:
                    yield pa.RecordBatch.from_pylist([_closed(positions, list(number)) | {"block": block, "docs": docs}], schema)
                    number = defaultdict(count().__next__)
                    block, docs, positions, held = block + 1, [], [], 0
        if docs:
            yield pa.RecordBatch.from_pylist([_closed(positions, list(number)) | {"block": block, "docs": docs}], schema)

    doc = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"block long, docs array<{doc}>, lengths array<int>, positions binary, buckets binary, words array<binary>")


def _stored(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks, stored once and read for two uses; bucketed, so that what is joined to them comes to where they are."""
    spark, name = blocks.sparkSession, f"blocks_{uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks.write.option("path", checkpoint_path(spark, name)).bucketBy(parts, "block").saveAsTable(name)
    both = spark.table(name), spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the name alone; the files stay
    return both


def _encoded(words: DataFrame, ranks: dict[bytes, int], pattern: str) -> DataFrame:
    """Ids of the words that each block has in each bucket: block, bucket, sizes and ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        rows = (row for batch in slices(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        for bucket, group in groupby(rows, key=lambda row: row[1]):
            known: dict[bytes, list[int]] = {}
            out = []
            for block, _, packed in group:
                own = zstandard.decompress(packed).split(END)
                if len(known) > REMEMBER:
                    known = {}
                for word in own:
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word.decode())
                found = [known[word] for word in own]
                out.append((block, bucket, _packed(np.fromiter(map(len, found), np.int64)), _packed(np.fromiter((k for ids in found for k in ids), np.int64))))
                if len(out) == 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
                    out = []
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    names = ["block", "bucket", "sizes", "ids"]
    return words.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode, "block long, bucket long, sizes binary, ids binary")


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], *, pattern: str = PATTERN, block: int = BLOCK) -> DataFrame:
    """Token ids of every text, without special tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns doc_id and ``ids``, the ids as little-endian unsigned 32-bit integers,
    per row. NULL and empty texts have empty ``ids``. Repeated rows, and rows that
    share a doc_id or have none, each get their result.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    texts, blocks = _stored(_blocks(rows, pattern, block))
    words = blocks.select("block", F.posexplode("words").alias("bucket", "words")).where("words IS NOT NULL")
    found = _encoded(words.withColumn("bucket", F.col("bucket").cast("long")), ranks, pattern)
    kind = to_arrow_type(rows.schema["doc_id"].dataType)

    def assemble(texts: pa.Table, found: pa.Table) -> pa.Table:
        docs, out = [], []
        for text in texts.to_pylist():
            sizes, ids = (np.concatenate([np.empty(0, "<u4"), *map(_unpacked, found.sort_by("bucket").column(c).to_pylist())]).astype("<u4") for c in ("sizes", "ids"))
            ends = np.cumsum(sizes, dtype=np.int64)
            order = np.argsort(_unpacked(text["buckets"]), kind="stable")
            table: list[bytes] = [b""] * len(order)
            for place, start, end in zip(order.tolist(), (ends - sizes).tolist(), ends.tolist()):
                table[place] = ids[start:end].tobytes()
            docs += text["docs"]
            places_of_texts = np.split(_unpacked(text["positions"]), np.cumsum(text["lengths"])[:-1])
            out += [b"".join(map(table.__getitem__, places.tolist())) for places in places_of_texts]
        return pa.table([pa.array(docs, kind), pa.array(out, pa.binary())], ["doc_id", "ids"])

    doc = rows.schema["doc_id"].dataType.simpleString()
    return texts.drop("words").groupBy("block").cogroup(found.groupBy("block")).applyInArrow(assemble, f"doc_id {doc}, ids binary")


def decode_ids(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that the tokens in ``ids`` stand for.

    The table of tokens has a fixed size, so it goes to every task and is joined
    there. NULL ``ids`` give NULL; a ``decoded`` column of the input is replaced.
    An id that is no token stops the job.
    """

    rows = rows.drop("decoded")
    at = rows.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in ranks.items()}
        for batch in slices(batches, 200):
            found = [None if ids is None else b"".join(map(token.__getitem__, np.frombuffer(ids, "<u4").tolist())) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(decode, StructType([*rows.schema, StructField("decoded", BinaryType())]))
