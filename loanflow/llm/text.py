"""Words and hashes of whole texts, for functions that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

# Words are runs of anything but the six ASCII white-space characters, which is
# how ``bytes.split()`` cuts UTF-8.
WORD = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 1 << 20
BATCH_ROWS = 1000


def in_small_batches(documents: DataFrame) -> DataFrame:
    """The same documents, of which Spark hands Python at most BATCH_ROWS at a time.

    Texts are much longer than the values Spark's default of 10,000 rows is made
    for. This changes the session's setting, unless it is as low already.
    """
    conf, name = documents.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, BATCH_ROWS)
    return documents


def utf8(column: pa.Array) -> list[bytes]:
    """A string column's values as UTF-8; a null counts as an empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def utf8_values(column: pd.Series) -> list[bytes]:
    """The same for a pandas column."""
    return [value.encode() if isinstance(value, str) else b"" for value in column]


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive runs of whole texts of about ``limit`` bytes, so that working memory stays bounded."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


class WordHashes(dict):
    """Remembers the 64-bit hash of each word it has met; forgets all of them when it grows too large."""

    def __init__(self, most: int = 200_000):
        self.most = most

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def starts(lengths: np.ndarray) -> np.ndarray:
    """Where each of several joined sequences begins, and at last where all end."""
    return np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values that begin at each place, for places with n values left."""
    if len(hashes) < n:
        return hashes[:0]
    count = len(hashes) - n + 1
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += hashes[k : k + count]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
