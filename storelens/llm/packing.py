"""Packing tokenized documents into training sequences by multiway differencing."""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import slices, text_bytes

PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordTokenizer:
    """Token ids of texts for a tokenizer that never joins words across white space.

    Keeps the ids of up to ``remember`` words, since frequent words make up
    most of a corpus; others are encoded again in each batch.
    """

    def __init__(self, path: str, remember: int = 500_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        self.remember = remember
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.model = self.tokenizer.model
        self.marks = {mark: self._ids(mark) for mark in ("", ".", ",")}
        # Most words are letters and perhaps a mark. If the tokenizer lower-cases letters
        # and cuts at marks, they can skip its slow splitting into pieces.
        self.direct = all(self._letters(word) == self._ids(word) for word in ("Word", "Été,", "x."))

    def _ids(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes | None:
        """Ids of letters and at most one mark; None for any other word."""
        mark = word[-1] if word[-1] in ".," else ""
        letters = word[: len(word) - len(mark)]
        if letters.isascii():
            piece = letters.lower()
            if not piece.isalpha():
                return None
            if known := self.known.get(piece.encode()):
                return known + self.marks[mark]
        else:
            lower = "".join(map(str.lower, letters))  # a letter at a time, as the tokenizer does
            if not (letters.isalpha() and lower.isalpha() and is_normalized("NFC", letters)):
                return None
            piece = self.as_bytes(lower)[0][0]
        return array("I", [token.id for token in self.model.tokenize(piece)]).tobytes() + self.marks[mark]

    def encode(self, texts: list[bytes | None], end: int) -> list[bytes]:
        """Ids of each text followed by ``end``, as little-endian 32-bit integers."""
        words = [text.split() if text else [] for text in texts]
        new = list({w for own in words for w in own if w not in self.known})
        coded = {w: ids for w in new if (ids := self._letters(w.decode())) is not None} if self.direct else {}
        rest = [w for w in new if w not in coded]
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        coded.update((w, array("I", e.ids).tobytes()) for w, e in zip(rest, encoded, strict=True))
        if len(self.known) < self.remember:
            self.known.update(coded)
            get = self.known.__getitem__
        else:
            get = lambda w: coded.get(w) or self.known.get(w, b"")
        last = end.to_bytes(4, "little")
        return [b"".join(map(get, own)) + last for own in words]


@cache
def shared_tokenizer(path: str) -> WordTokenizer:
    """One per worker process and file, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Split items into ``windows`` parts of near equal sums; returns item numbers.

    Every item starts as a partition of its own. The two partitions with the
    largest spread are merged, the fullest parts of one with the emptiest
    parts of the other, until one is left.
    """
    heap = [(-size, k, [(size, (k,))]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, name, one), (_, _, other) = heapq.heappop(heap), heapq.heappop(heap)
        # Parts are sorted, fullest first; those that are not listed are empty.
        alone = max(0, windows - len(other))
        parts = one[:alone] + other[: max(0, windows - len(one))]
        parts += [(a + b, i + j) for (a, i), (b, j) in zip(one[alone:], reversed(other[max(0, windows - len(one)) :]))]
        parts.sort(key=lambda part: -part[0])
        if len(parts) == windows and parts[-1][0]:
            least = parts[-1][0]
            parts = [(size - least, items) for size, items in parts]
        spread = parts[0][0] - (parts[-1][0] if len(parts) == windows else 0)
        heapq.heappush(heap, (-spread, name, parts))
    found = [list(items) for _, items in heap[0][2]] if heap else []
    return found + [[] for _ in range(windows - len(found))]


def packed(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (item, start, length) that hold all items within ``capacity``.

    Items longer than a sequence first fill sequences of their own. The rest
    is spread over the fewest windows that can hold it; what a window has
    beyond its capacity is cut off and fills windows with room left. The
    number of windows rises whenever they cannot hold everything.
    """
    full = [[(k, at, capacity)] for k, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rest = [(k, n - n % capacity, n % capacity) for k, n in enumerate(lengths) if n % capacity]
    total = sum(n for *_, n in rest)
    windows = [[rest[i] for i in part] for part in differencing([n for *_, n in rest], -(-total // capacity))]
    room, cut = [], []
    for window in windows:
        over = sum(n for *_, n in window) - capacity
        while over > 0:
            item, start, n = window.pop()
            if n > over:
                window.append((item, start, n - over))
            taken = min(n, over)
            cut.append((item, start + n - taken, taken))
            over -= taken
        room.append(-over)
    for item, start, n in cut:
        while n:
            k = max(range(len(room)), key=room.__getitem__)
            if not room[k]:
                windows.append([])
                room.append(capacity)
                continue
            taken = min(n, room[k])
            windows[k].append((item, start, taken))
            room[k] -= taken
            start, n = start + taken, n - taken
    return full + [w for w in windows if w]


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    *,
    capacity: int = 2048,
    end: int = 1,
    block: int = 128,
) -> DataFrame:
    """Pack tokenized documents into sequences of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; ``tokenizer`` is the path of a
    tokenizer file that every executor can read, whose tokens never cross
    white space. A document is its token ids followed by ``end``; NULL and
    empty texts are that id alone. Neighbouring documents share sequences, in
    blocks that end once their tokens fill ``block`` sequences, so nothing is
    shuffled and memory stays bounded.

    Returns a row per piece: doc_id, start (ids of its document before it),
    length, doc_tokens, sequence_id, offset in the sequence, and ids (binary,
    little-endian 32-bit). Every id lies in exactly one piece.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared_tokenizer(tokenizer)
        sequence = TaskContext.get().partitionId() << 32
        for ids, coded in _blocks(batches, lambda texts: words.encode(texts, end), block * capacity):
            rows = []
            for window in packed([len(x) // 4 for x in coded], capacity):
                offset = 0
                for k, start, length in window:
                    rows.append((ids[k], start, length, len(coded[k]) // 4, sequence, offset, coded[k][4 * start : 4 * (start + length)]))
                    offset += length
                sequence += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [ids.type, *[pa.int64()] * 5, pa.binary()])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(pack, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {PIECE}")


def _blocks(batches: Iterable[pa.RecordBatch], encode: Callable[[list[bytes | None]], list[bytes]], tokens: int) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """Ids and encoded texts of neighbouring rows, cut after the row that brings a block to ``tokens`` tokens."""
    ids: list[pa.Array] = []
    coded: list[bytes] = []
    size = 0
    for batch in slices(batches):
        first = 0
        for k, own in enumerate(encode(text_bytes(batch.column(1))), 1):
            coded.append(own)
            size += len(own) // 4
            if size >= tokens:
                yield pa.concat_arrays([*ids, batch.column(0).slice(first, k - first)]), coded
                ids, coded, size, first = [], [], 0, k
        ids.append(batch.column(0).slice(first))
    if coded:
        yield pa.concat_arrays(ids), coded
