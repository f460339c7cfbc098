"""Removing passages that an earlier document already holds, byte by byte.

A full suffix array would move every text fifty times over. Here suffixes are
compared only where texts can match: in every window of ``width`` bytes, the run of
24 bytes with the smallest hash is its anchor, so equal windows have equal anchors.
Neighbouring windows with one anchor form a stretch. Stretches that occur whole in an
earlier document need no further look. Of the others, those that share an anchor
meet in one task, which sorts their suffixes; equal neighbours are matches. A stretch
travels once, and its suffixes, many times as long together, are cut where they are sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.common import mixed, slices, stored, utf8
from ratemart.llm.decontamination import merged

#: Bytes of an anchor, a multiple of 8. Longer ones are shared by chance less often, shorter ones are fewer.
ANCHOR = 24
#: Size of the filter of shared anchors. A fuller filter lets more stretches through and changes no result.
FILTER_BITS = 26
#: Stretches whose suffixes one task sorts, on average.
TASK_STRETCHES = 100_000


def stretches(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor code of each stretch of a text."""
    windows = len(data) - width + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    eight = np.ndarray(len(data), "<u8", padded.tobytes(), strides=(1,))
    runs = len(data) - ANCHOR + 1
    code = mixed(sum(eight[k : k + runs] * np.uint64(0x9E3779B97F4A7C15 + 2 * k) for k in range(0, ANCHOR, 8)))
    least = (code & ~np.uint64(0xFFFFFFFF)) | np.arange(len(code), dtype=np.uint64)
    reach, need = 1, width - ANCHOR + 1
    while reach < need:
        step = min(reach, need - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.append(0, np.flatnonzero(np.diff(anchor)) + 1)
    return first, np.diff(np.append(first, windows)), code[anchor[first]]


def repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """``(row_key, first, n)``: runs of windows that also start in a document with a smaller id."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                codes = np.unique(stretches(np.frombuffer(utf8(text), np.uint8), width)[2])
                if len(codes):
                    yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(np.full(len(codes), doc_id))], ["anchor", "doc_id"])

    shared = docs.mapInArrow(anchors, "anchor bigint, doc_id bigint").groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    place = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    bits = shared.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(anchor, 38) & 63 as int))")).alias("bits"))
    words = np.zeros(1 << FILTER_BITS - 6, np.int64)
    for r in bits.toLocalIterator():
        words[r["word"]] = r["bits"]
    known = docs.sparkSession.sparkContext.broadcast(words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = known.value.view(np.uint64)
        for part in slices(batches, "text"):
            rows = []
            for doc_id, key, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "row_key", "text")), strict=True):
                raw = utf8(text)
                first, n, code = stretches(np.frombuffer(raw, np.uint8), width)
                at = code >> np.uint64(64 - FILTER_BITS)
                for i in np.flatnonzero(words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).tolist():
                    a, m = int(first[i]), int(n[i])
                    whole = int.from_bytes(hashlib.blake2b(raw[a : a + m + width - 1], digest_size=8).digest(), "little", signed=True)
                    rows.append((doc_id, key, a, m, int(code[i].view(np.int64)), whole))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "row_key", "first", "n", "anchor", "stretch"])

    parts = stored(docs.mapInArrow(cut, "doc_id bigint, row_key bigint, first bigint, n bigint, anchor bigint, stretch bigint"), "stretches")
    distinct = parts.groupBy("anchor", "stretch").agg(F.min(F.struct("doc_id", "row_key", "first", "n")).alias("own"))
    distinct = stored(distinct, "distinct_stretches")
    # Only anchors with several different stretches can hold matches that are shorter than a stretch.
    several = distinct.groupBy("anchor").agg(F.count("*").alias("k")).where("k > 1").select("anchor")
    wanted = distinct.join(several, "anchor").select("anchor", "stretch", "own.*")
    wanted = stored(wanted.groupBy("row_key").agg(F.collect_list(F.struct("anchor", "stretch", "first", "n")).alias("wanted")), "wanted")
    tasks = (wanted.agg(F.sum(F.size("wanted"))).first()[0] or 0) // TASK_STRETCHES + 1

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for doc_id, text, own in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "wanted")), strict=True):
                raw = utf8(text)
                rows += [(w["anchor"], w["stretch"], doc_id, raw[w["first"] : w["first"] + w["n"] + width - 1]) for w in own]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)], ["anchor", "stretch", "doc_id", "passage"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "passage", 1 << 20):
            rows = [
                (passage[k : k + width], doc_id, stretch, k)
                for stretch, doc_id, passage in zip(*(part.column(c).to_pylist() for c in ("stretch", "doc_id", "passage")), strict=True)
                for k in range(len(passage) - width + 1)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.binary()] + [pa.int64()] * 3, strict=True)], ["suffix", "doc_id", "stretch", "k"])

    def equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, least = None, 0  # in order of suffix and id, so the first of equal suffixes has the smallest id
        for batch in batches:
            hits = []
            for suffix, doc_id in zip(batch.column("suffix").to_pylist(), batch.column("doc_id").to_pylist(), strict=True):
                if suffix != last:
                    last, least = suffix, doc_id
                hits.append(doc_id > least)
            yield batch.select(["stretch", "k"]).filter(pa.array(hits, pa.bool_()))

    # Equal suffixes have equal anchors, so they are in the same task.
    found = docs.join(wanted, "row_key").select("doc_id", "text", "wanted").mapInArrow(passages, "anchor bigint, stretch bigint, doc_id bigint, passage binary")
    found = found.repartition(tasks, "anchor").mapInArrow(suffixes, "suffix binary, doc_id bigint, stretch bigint, k bigint")
    found = found.sortWithinPartitions("suffix", "doc_id").mapInArrow(equal, "stretch bigint, k bigint")
    inner = found.groupBy("stretch").agg(F.collect_list("k").alias("inner"))
    known = distinct.select("stretch", F.col("own.doc_id").alias("earliest")).join(inner, "stretch", "left")
    # A later copy of a stretch goes whole; in the earliest one, only the windows found above do.
    runs = F.when(F.col("doc_id") > F.col("earliest"), F.array(F.struct("first", "n"))).otherwise(
        F.transform("inner", lambda k: F.struct((F.col("first") + k).alias("first"), F.lit(1).cast("bigint").alias("n")))
    )
    return parts.select("stretch", "doc_id", "row_key", "first", "n").join(known, "stretch").select("row_key", F.inline(runs))


def cut_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """What is left of each text once every byte of a repeated passage is gone.

    A byte goes if a string of ``width`` bytes that covers it also starts in a document
    with a smaller id. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``kept_sha256`` and ``spans``. Null texts are empty, a null id counts as
    smaller than all others, and rows with equal ids never shorten each other.
    """
    least = -(1 << 63)
    own = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(least)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    own = own.withColumn("row_key", F.xxhash64("doc_id", "text"))
    spans = repeated_windows(own, width).groupBy("row_key").agg(F.collect_list(F.struct("first", (F.col("first") + F.col("n") + width - 1).alias("end"))).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, cuts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                raw, left, at = utf8(text), hashlib.sha256(), 0
                cuts = merged([(c["first"], c["end"]) for c in cuts or []])
                for first, end in cuts:
                    left.update(raw[at:first])
                    at = end
                left.update(raw[at:])
                rows.append((None if doc_id == least else doc_id, len(raw), sum(b - a for a, b in cuts), len(cuts), left.hexdigest(), [{"first": a, "end": b} for a, b in cuts]))
            columns = zip(*rows, strict=True) if rows else ()
            types = [pa.int64()] * 4 + [pa.string(), batch.schema.field("spans").type]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])

    return own.join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(keep, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, spans array<struct<first:bigint,end:bigint>>")
