"""Exact search for the vectors with the greatest inner product.

The queries are dealt into blocks and the candidates into shards. A task holds one
block, with the best candidates found so far, and streams one shard past it: every tile
of scores is one matrix product, of which only scores above a query's worst kept one are
looked at again. The lists that a query gets from all shards are then merged a few at a
time, so no task holds more than a few of them.

Vectors are compared as whole numbers, ``floor(scale * x)`` for each component ``x``, so
scores are exact and the same on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemart.llm.common import runs

#: Values of the queries that one task holds, and of the candidates it streams, about.
BLOCK_VALUES, SHARD_VALUES = 1 << 24, 1 << 27
#: Tasks that the search is dealt into, at least.
LEAST_TASKS = 24
#: Lists of a query that one merge step takes together.
FAN_IN = 8
#: Queries and candidates of one matrix product.
TILE = (512, 4096)

#: Ascending order of ``(loss, vec_id)``, the negated score first, is best first.
LIST = "array<struct<loss: bigint, vec_id: bigint>>"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``(vec_id, codes)`` of all rows that have an id and a vector of finite components."""
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~unusable).select("vec_id", codes.alias("codes"))


def _code_type(largest: float) -> str:
    return next((t for t, bits in (("tinyint", 7), ("smallint", 15), ("int", 31)) if largest < 2**bits), "double")


def code_matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    """The codes of a batch, one row per vector, in the narrow type they are stored in."""
    return batch.column("codes").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)


class BestLists:
    """The ``k`` best candidates of a block of queries, over tiles in ascending order of id."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, k: int):
        self.ids, self.codes = ids, codes
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), np.int64)

    def take(self, ids: np.ndarray, codes: np.ndarray, kind: type) -> None:
        """Compare all queries with one tile of candidates."""
        for a in range(0, len(self.ids), TILE[0]):
            part = slice(a, a + TILE[0])
            scores = self.codes[part].astype(kind) @ codes.T
            self._leave_out_own_rows(self.ids[part], ids, scores)
            self._merge(part, ids, scores)

    @staticmethod
    def _leave_out_own_rows(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        place, end = np.searchsorted(ids, queries), np.searchsorted(ids, queries, "right")
        while (rows := np.flatnonzero(place < end)).size:
            scores[rows, place[rows]] = -np.inf
            place[rows] += 1

    def _merge(self, part: slice, ids: np.ndarray, scores: np.ndarray) -> None:
        best, found = self.scores[part], self.found[part]
        k, width = best.shape[1], scores.shape[1]
        hit = scores > best[:, -1:]
        still_open = np.flatnonzero(np.isneginf(best[:, -1]))
        if len(still_open) and width > k:
            # Nothing below the tile's own k-th best score can stay.
            worst = np.partition(scores[still_open], width - k, axis=1)[:, width - k]
            hit[still_open] &= scores[still_open] >= worst[:, None]
        row, column = np.nonzero(hit)
        touched = np.unique(row)
        # Earlier ids stand first and the sort is stable, so ties go to the smaller id.
        rows = np.concatenate([np.repeat(touched, k), row])
        values = np.concatenate([best[touched].ravel(), scores[row, column]])
        names = np.concatenate([found[touched].ravel(), ids[column]])
        order = np.lexsort((-values, rows))
        rows, values, names = rows[order], values[order], names[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        keep = rank < k
        best[rows[keep], rank[keep]] = values[keep]
        found[rows[keep], rank[keep]] = names[keep]

    def batches(self, shard: int) -> Iterator[pa.RecordBatch]:
        """The list of every query, with the number of the shard it is from."""
        for a in range(0, len(self.ids), 1 << 14):
            scores, found = self.scores[a : a + (1 << 14)], self.found[a : a + (1 << 14)]
            real = ~np.isneginf(scores)
            ends = np.cumsum(real.sum(axis=1))
            limit = np.nextafter(2.0**63, 0)
            losses = np.clip(-scores[real], -limit, limit).astype(np.int64)
            pairs = pa.StructArray.from_arrays([pa.array(losses), pa.array(found[real])], ["loss", "vec_id"])
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pairs)
            shards = pa.array(np.full(len(scores), shard, np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(self.ids[a : a + (1 << 14)]), shards, lists], ["query_id", "shard", "best"])


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, scale: int = 64, block_values: int = BLOCK_VALUES) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other rows of every query, best first.

    ``rows`` has ``vec_id`` and ``embedding``; ``is_query`` tells by ``vec_id`` which rows
    are queries. Ties go to the smaller ``vec_id``. Rows without an id or a vector, or with a
    missing or non-finite component, take no part. A shorter vector counts as if zeros
    followed. Rows that share an id are never found for each other; as a query only the
    smallest vector of an id counts, as candidates all do. Scores are exact below 2**53,
    beyond that rounded to double precision.
    """
    vectors = whole_vectors(rows, scale)
    size = vectors.agg(F.count("*"), F.count_if(is_query), F.max(F.size("codes")), F.max(F.array_max(F.transform("codes", F.abs)))).first()
    n_queries, width, largest = size[1], size[2] or 0, size[3] or 0.0
    blocks = max(1, math.ceil(n_queries * max(width, k) / block_values))
    least = max(LEAST_TASKS, 2 * rows.sparkSession.sparkContext.defaultParallelism)
    shards = max(math.ceil(least / blocks), math.ceil(size[0] * width / SHARD_VALUES))
    tasks = blocks * shards
    kind = np.float32 if largest**2 * width < 2**24 else np.float64

    padded = F.concat("codes", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("codes")))
    codes = F.when(F.size("codes") < width, padded).otherwise(F.col("codes")).cast(f"array<{_code_type(largest)}>").alias("codes")
    queries = vectors.where(is_query).groupBy("vec_id").agg(F.min("codes").alias("codes"))
    block, shard = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards))
    # A task is numbered block * shards + shard: queries go to all shards of their block, candidates to all blocks.
    held = queries.select(F.explode(F.sequence(block * shards, block * shards + shards - 1)).alias("task"), F.lit(0).alias("part"), "vec_id", codes)
    passing = vectors.select(F.explode(F.sequence(shard, F.lit(tasks - 1), F.lit(shards))).alias("task"), F.lit(1).alias("part"), "vec_id", codes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, block_rows, lists = None, [], None
        for rows_now in runs(batches):
            number = rows_now.column("task")[0].as_py()
            if number != task:
                if lists:
                    yield from lists.batches(task % shards)
                task, block_rows, lists = number, [], None
            ids = rows_now.column("vec_id").to_numpy()
            if rows_now.column("part")[0].as_py() == 0:
                block_rows.append((ids, code_matrix(rows_now, width)))
                continue
            if block_rows:
                lists = BestLists(*map(np.concatenate, zip(*block_rows, strict=True)), k)
                block_rows = []
            for a in range(0, len(ids) if lists else 0, TILE[1]):
                lists.take(ids[a : a + TILE[1]], code_matrix(rows_now.slice(a, TILE[1]), width).astype(kind), kind)
        if lists:
            yield from lists.batches(task % shards)

    dealt = held.unionByName(passing).repartition(tasks, "task").sortWithinPartitions("task", "part", "vec_id")
    lists = dealt.mapInArrow(search, f"query_id bigint, shard int, best {LIST}")
    best = merged_lists(lists, shards, k).select("query_id", F.posexplode("best").alias("place", "b"))
    return best.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.loss")).alias("score"))


def merged_lists(lists: DataFrame, shards: int, k: int) -> DataFrame:
    """The best ``k`` of all lists of each query, merging ``FAN_IN`` neighbouring shards a step."""
    while shards > 1:
        shards = math.ceil(shards / FAN_IN)
        best = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).cast("int").alias("shard")).agg(best.alias("best"))
    return lists
