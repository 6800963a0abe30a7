"""Small helpers that the text operators share: words, hashes and folds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

#: Lower-cases ASCII letters and leaves every other byte alone.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: ASCII letters (in lower case), digits and all bytes of other characters make words.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def text_bytes(column: pa.Array) -> list[bytes | None]:
    """UTF-8 bytes of each text; ``bytes.split()`` then cuts at ASCII white space."""
    large = pa.types.is_large_string(column.type)
    return column.cast(pa.large_binary() if large else pa.binary()).to_pylist()


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that few rows at a time exist as Python objects."""
    for batch in batches:
        for k in range(0, batch.num_rows, rows):
            yield batch.slice(k, rows)


def words_of(text: bytes | None) -> list[bytes]:
    """Words without ASCII punctuation, ASCII letters in lower case."""
    return text.translate(_WORDS).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Bijective finaliser: close values get unrelated bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive elements."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return mixed(out)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """True for rows whose key, as text, has CRC-32 remainder ``fold``; NULL keys are in no fold."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with as many underscores as make it differ from every column of ``rows``."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bounded(keys: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Key rows marked for broadcast if there are few enough; the join shuffles otherwise."""
    return F.broadcast(keys) if keys.limit(most + 1).count() <= most else keys
