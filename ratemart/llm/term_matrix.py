"""The words of a corpus as a sparse matrix of documents by terms.

The matrix lies in shards of compressed sparse rows: ``starts`` tells where the entries of
each document begin, ``terms`` and ``counts`` hold one entry per different word. Each
shard first numbers its own words and deals them into buckets by their hash. All lists of
one bucket then meet in one task, which gives every word its number in the whole corpus
and sends the numbers back to the shards. So a frequent word travels once per shard, not
once per document, and a task holds the words of one bucket only.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.common import slices, stored, utf8

#: Gives further columns for some texts, by name.
Describe = Callable[[list[bytes]], dict[str, pa.Array]]

#: Text of one shard, about; a longer document is a shard of its own.
SHARD_BYTES = 8 << 20
#: Buckets of the dictionary.
BUCKETS = 1024


def encode_rows(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The different words of some texts, and their matrix as starts, columns and counts.

    Words are what ASCII white space separates, compared exactly. They come as one text per
    bucket, in which spaces separate the words; a column is the place of a word in all of
    these together.
    """
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    starts, columns, counts = [0], [], []
    for text in texts:
        found = Counter(text.split())
        columns.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
        counts.append(np.fromiter(found.values(), np.int32, len(found)))
        starts.append(starts[-1] + len(found))
    words = np.array(list(numbers), object)
    bucket = np.fromiter(map(zlib.crc32, numbers), np.uint32, len(words)) % BUCKETS
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(words), np.int32)
    place[order] = np.arange(len(words), dtype=np.int32)
    ends = np.searchsorted(bucket[order], np.arange(BUCKETS + 1))
    lists = [b" ".join(words[order[a:b]].tolist()) for a, b in zip(ends, ends[1:], strict=False)]
    return lists, np.array(starts, np.int64), place[np.concatenate(columns)], np.concatenate(counts)


def local_shards(docs: DataFrame, describe: Describe | None = None, described: str = "") -> DataFrame:
    """Shards of the matrix whose columns are places in the shard's own ``words``.

    ``rows`` lists the other columns of ``docs`` beside ``text`` in the order of the matrix,
    then what ``describe`` tells about the texts, with the types ``described``. A null text
    has no words. A shard is named by the task and the order it was made in, so the result
    must be stored before it is read twice.
    """
    carried = [f for f in docs.schema if f.name != "text"]
    names = [f.name for f in carried]
    row = ", ".join([*(f"`{f.name}`: {f.dataType.simpleString()}" for f in carried), *filter(None, [described])])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text", SHARD_BYTES)):
            texts = [utf8(t) for t in batch.column("text").to_pylist()]
            about = describe(texts) if describe else {}
            columns = [*(pa.concat_arrays([batch.column(c)]) for c in names), *about.values()]
            rows = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), pa.StructArray.from_arrays(columns, [*names, *about]))
            words, *buffers = encode_rows(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + number]), pa.array([words], pa.list_(pa.binary())), rows, *(pa.array([x.tobytes()], pa.binary()) for x in buffers)],
                ["shard", "words", "rows", "starts", "columns", "counts"],
            )

    schema = f"shard bigint, words array<binary>, rows array<struct<{row}>>, starts binary, columns binary, counts binary"
    return docs.select("text", *names).mapInArrow(encode, schema)


def dictionary_numbers(lists: DataFrame) -> DataFrame:
    """``(shard, bucket, terms)`` for the word lists ``(shard, bucket, words)``; equal words get equal numbers."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, numbers = None, {}
        for batch in batches:
            terms = []
            for bucket, words in zip(batch.column("bucket").to_pylist(), batch.column("words").to_pylist(), strict=True):
                if bucket != current:
                    current, numbers = bucket, defaultdict(count(bucket, BUCKETS).__next__)
                terms.append(np.fromiter(map(numbers.__getitem__, words.split()), np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("shard"), batch.column("bucket"), pa.array(terms, pa.binary())], ["shard", "bucket", "terms"])

    ordered = lists.repartition("bucket").sortWithinPartitions("bucket", "shard")
    return ordered.mapInArrow(number, "shard bigint, bucket int, terms binary")


def term_matrix(docs: DataFrame, describe: Describe | None = None, described: str = "") -> DataFrame:
    """The matrix ``(shard, rows, starts, terms, counts)`` of the column ``text`` of ``docs``.

    ``starts``, ``terms`` and ``counts`` are little-endian buffers of 64, 64 and 32 bits.
    ``rows`` holds the other columns and what ``describe`` adds, see ``local_shards``.
    """
    shards = stored(local_shards(docs, describe, described), "shards")
    lists = shards.select("shard", F.posexplode("words").alias("bucket", "words")).where(F.length("words") > 0)
    numbers = dictionary_numbers(lists).groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("bucket", "terms"))).alias("named"))
    named = shards.drop("words").join(numbers.select("shard", F.col("named.terms").alias("named")), "shard", "left")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                terms = np.frombuffer(b"".join(one.column("named")[0].as_py() or []), np.int64)
                terms = terms[np.frombuffer(one.column("columns")[0].as_py(), np.int32)]
                columns = [one.column("shard"), one.column("rows"), one.column("starts"), pa.array([terms.tobytes()], pa.binary()), one.column("counts")]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "rows", "starts", "terms", "counts"])

    rows = shards.schema["rows"].dataType.simpleString()
    return named.mapInArrow(rename, f"shard bigint, rows {rows}, starts binary, terms binary, counts binary")


def row_totals(matrix: DataFrame) -> DataFrame:
    """``(row, n_words, n_distinct)`` of every document: the sum and the number of its entries."""
    row = matrix.schema["rows"].dataType.elementType.simpleString()

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                starts, counts = (np.frombuffer(batch.column(c)[i].as_py(), t) for c, t in (("starts", np.int64), ("counts", np.int32)))
                before = np.append(0, np.cumsum(counts, dtype=np.int64))
                columns = [batch.column("rows").slice(i, 1).flatten(), pa.array(np.diff(before[starts])), pa.array(np.diff(starts))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "n_distinct"])

    return matrix.select("rows", "starts", "counts").mapInArrow(totals, f"row {row}, n_words bigint, n_distinct bigint")
