"""Groups of nearly equal documents by ProbMinHash.

A document is its runs of five words, weighted by how often each occurs. Its
signature estimates the probability Jaccard similarity: in every run's own
Poisson process, points arrive at a rate equal to its weight and fall on random
registers, each of which keeps the run that came first; once all registers hold
earlier points, later ones are not generated. Documents that share a band of
registers are candidates, and their exact similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.llm.common import mixed, runs, shingle_codes, slices, small_side, stored, words_of
from ratemart.llm.linking import Near, linked_groups

WORDS = 5
#: Characters of the texts that a task compares with as many others, about.
BLOCK_CHARACTERS = 1 << 20
#: 64-bit parts of a sketch that holds one bit of every register.
SKETCH = [f"sketch{k}" for k in range(4)]


def weighted_shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of five words, in order of their code, and their counts."""
    return np.unique(shingle_codes(words_of(text), WORDS), return_counts=True)


def signatures(sets: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """A row of registers per set; a set without elements leaves them all at the largest value."""
    doc = np.repeat(np.arange(len(sets)), [len(k) for k, _ in sets])
    key = np.concatenate([k for k, _ in sets]) if sets else np.zeros(0, np.uint64)
    rate = np.concatenate([w for _, w in sets]).astype(np.float64) if sets else np.zeros(0)
    table = np.full((len(sets), registers), ~np.uint64(0))
    time, state = np.zeros(len(key)), key.copy()
    while len(key):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p(-(state >> np.uint64(11)).astype(np.float64) / 2**53) / rate
        place = doc * registers + ((state & np.uint64(0x7FF)) * np.uint64(registers) >> np.uint64(11)).astype(np.int64)
        # The arrival time leads, so the smallest value is the earliest point; the run's code follows.
        point = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | key & np.uint64(0xFFFFFFFF)
        np.minimum.at(table.reshape(-1), place, point)
        # ``doc`` is in order; only sets that still have points are looked at again.
        new = np.append(True, doc[1:] != doc[:-1])
        last = (table[doc[new]].max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        live = ~(time > last[np.cumsum(new) - 1])
        doc, key, rate, time, state = doc[live], key[live], rate[live], time[live], state[live]
    return table


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted sets; the plain one if all weights are equal."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    x, y = a[1][i].astype(np.float64), b[1][j].astype(np.float64)
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    ratio = y / x
    upto = np.searchsorted(ratio, ratio, side="right")
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    sum_x, sum_y = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(y))
    return float(np.sum(1 / ((only_a + sum_x[upto]) / x + (only_b + sum_y[-1] - sum_y[upto]) / y)))


def similarities(one: tuple[np.ndarray, np.ndarray], others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """``probability_jaccard`` of a set with each of several others."""
    if any(w.max(initial=1) > 1 for _, w in [one, *others]):
        return np.array([probability_jaccard(one, other) for other in others])
    sizes = np.array([len(k) for k, _ in others])
    keys = np.concatenate([k for k, _ in others])
    found = np.append(one[0], ~np.uint64(0))[np.searchsorted(one[0], keys)] == keys
    shared = np.diff(np.append(0, np.cumsum(found))[np.append(0, np.cumsum(sizes))])
    return shared / np.maximum(sizes + len(one[0]) - shared, 1)


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose texts are at least ``similarity`` alike.

    Texts are dealt into blocks by their key, and a task compares two blocks. So a text goes
    to a task once, however many partners it has there.
    """
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS

    def block(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks))

    dealt = pairs.withColumn("task", block("a") * blocks + block("b")).withColumn("part", F.lit(1))
    needed = dealt.select("task", F.explode(F.array("a", "b")).alias("node")).distinct().join(texts.toDF("node", "text"), "node")
    rows = needed.select("task", F.col("node").alias("a"), F.lit(0).alias("part"), "text").unionByName(dealt, allowMissingColumns=True)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, sets = None, {}
        for batch in runs(batches):
            if batch.column("task")[0].as_py() != task:
                task, sets = batch.column("task")[0].as_py(), {}
            names = batch.column("a").to_pylist()
            if batch.column("part")[0].as_py() == 0:
                sets.update((n, weighted_shingles(t)) for n, t in zip(names, batch.column("text").to_pylist(), strict=True))
                continue
            partners = batch.column("b").to_pylist()
            cuts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
            alike = [similarities(sets[names[i]], [sets[p] for p in partners[i:j]]) for i, j in zip(cuts, cuts[1:], strict=False)]
            yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(alike) >= similarity))

    ordered = rows.select("task", "part", "a", "b", "text").repartition("task").sortWithinPartitions("task", "part", "a")
    return ordered.mapInArrow(verify, "a binary, b binary")


def may_be_near(similarity: float, registers: int) -> Near:
    """Tells by their sketches which pairs may be ``similarity`` alike.

    Two bits are equal if the registers are, and half of the time otherwise. A pair is put
    aside only if its bits differ in four standard deviations more than expected at that
    similarity, about one such pair in 30,000.
    """
    differ = (1 - similarity) / 2
    most = registers * differ + 4 * (registers * differ * (1 - differ)) ** 0.5

    def near(values: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
        apart = np.zeros(len(i), np.int64)
        for c in SKETCH:
            apart += np.bitwise_count((values[c][i] ^ values[c][j]).view(np.uint64))
        return apart <= most

    return near


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8, bands: int = 32, rows: int = 8) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` (MD5 of the text), ``root`` and ``class_id``.

    Documents belong together if a chain of pairs, each at least ``similarity``
    alike, links them; ``root`` is the smallest text key and ``class_id`` the smallest id among them. Equal texts
    always belong together, null and empty ones too, and only one of each enters the
    comparison. Any two texts that share a band are compared, unless links found
    before already connect them.
    A null id stays null, and so does the class of texts that only have null ids.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.unhex(F.md5("text")))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            table = signatures([weighted_shingles(t) for t in part.column("text").to_pylist()], bands * rows)
            runs = (table & np.uint64(0xFFFFFFFF)).reshape(len(table), bands, rows)
            code = np.broadcast_to(np.arange(bands, dtype=np.uint64), runs.shape[:2])
            for k in range(rows):
                code = mixed(code + runs[:, :, k] + np.uint64(0x9E3779B97F4A7C15))
            empty = table[:, 0] == ~np.uint64(0)
            keys = pa.array([[] if e else c for e, c in zip(empty, code.view(np.int64).tolist(), strict=True)], pa.list_(pa.int64()))
            sketch = np.packbits(table.astype(np.uint8) & np.uint8(1), axis=1).view(np.int64)
            columns = [part.column("doc_id"), part.column("text_key"), keys, *(pa.array(c) for c in sketch.T)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "bands", *SKETCH])

    sketches = "".join(f", {c} bigint" for c in SKETCH)
    signed = stored(docs.mapInArrow(sign, f"doc_id bigint, text_key binary, bands array<bigint>{sketches}"), "signatures")
    texts = signed.groupBy("text_key").agg(*[F.any_value(c).alias(c) for c in ("bands", *SKETCH)])

    def texts_of(met: DataFrame) -> DataFrame:
        needed = met.withColumnRenamed("node", "text_key").join(signed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")), "text_key")
        needed = small_side(stored(needed, "compared"))
        same = (F.col("d.text_key") == F.col("n.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("n.doc_id"))
        return docs.alias("d").join(needed.alias("n"), same, "left_semi").dropDuplicates(["text_key", "doc_id"]).select("text_key", "text")

    nodes = texts.select(F.col("text_key").alias("node"), F.col("bands").alias("buckets"), *SKETCH)
    groups = linked_groups(nodes, texts_of, lambda pairs, found: similar_pairs(pairs, found, similarity), may_be_near(similarity, bands * rows)).withColumnRenamed("node", "text_key")
    texts = signed.groupBy("text_key").agg(F.min("doc_id").alias("least")).join(groups, "text_key", "left").withColumn("root", F.coalesce("root", "text_key"))
    classes = texts.join(texts.groupBy("root").agg(F.min("least").alias("class_id")), "root").select("text_key", "root", "class_id")
    return signed.select("doc_id", "text_key").join(classes, "text_key").select("doc_id", "text_key", "root", "class_id")


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that repeat both id and text count as one. All columns are kept.
    """
    groups = near_duplicate_groups(docs, similarity)
    keep = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))).alias("k"))
    keep = keep.select(F.col("k.doc_id").alias("doc_id"), F.col("k.text_key").alias("text_key"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text_key"), row)
    same = (F.col("d.text_key") == F.col("k.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("k.doc_id"))
    return rows.alias("d").join(keep.alias("k"), same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")
