"""Helpers shared by the corpus operators."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.sources.tables import new_run_folder

#: Maps every ASCII byte that is neither a digit nor a letter to a space and
#: A-Z to a-z; bytes of other characters stay, so they count as letters.
WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text as UTF-8; none for null."""
    return utf8(text).translate(WORD_BYTES).split() if text else []


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 32-bit code per word."""
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_codes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit code per run of ``size`` words; a shorter text is one shingle."""
    codes = word_codes(words)
    if 0 < len(codes) < size:
        size = len(codes)
    n = max(0, len(codes) - size + 1) if len(codes) else 0
    out = np.zeros(n, np.uint64)
    for k in range(size if n else 0):
        out = mixed(out + codes[k : k + n] + np.uint64(0x9E3779B97F4A7C15))
    return out


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each is about ``most_bytes`` or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column)
        lengths = np.asarray(pc.fill_null(pc.binary_length(sizes), 0)).astype(np.int64)
        group = (np.cumsum(lengths) - lengths) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches, which are in order of ``task`` and ``part``, where either changes; ``part`` is 0 or 1."""
    for batch in batches:
        keys = batch.column("task").to_numpy() * 2 + batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def fold(id_column: str, folds: int) -> Column:
    """Fold of a row: crc32 of its id as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    path = f"{new_run_folder(df.sparkSession, label)}/{label}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """``rows`` marked for broadcast if they are at most ``most``; Spark shuffles both sides otherwise.

    ``rows`` should be stored and narrow, as they are counted first.
    """
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
