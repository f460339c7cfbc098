"""Groups of similar texts, from buckets in which similar ones meet.

Only links whose texts were compared join two groups, and a pair is left out only if
such links already connect it. Each pass compares a few partners of every text that
are still in other groups, so a large group of copies never gives all its pairs;
passes go on, with more partners each, until no pair is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.common import stored
from ratemart.llm.components import connected_groups

#: How many times more partners each pass takes.
GROWTH = 8

Near = Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray]


def bucket_pairs(bucket: np.ndarray, root: np.ndarray, most: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, bool]:
    """Pairs of places in equal buckets with different roots, and whether some may be missing.

    ``bucket`` is in order. A pair is missing only if its first place has ``most`` later
    partners and its second one ``most`` earlier ones, so every place that has a partner
    is in a pair. Where a bucket has a largest group, pairs are only looked for on behalf of
    the others: every pair has one of them. ``near(i, j)`` tells which pairs count at all.
    """
    size = len(bucket)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if size else np.zeros(0, np.int64)
    number = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, size)))
    end = np.append(starts[1:], size)[number]
    later, earlier = np.zeros(size, np.int64), np.zeros(size, np.int64)
    places = np.arange(size)
    settled = in_largest_group(number, root)
    later[settled] = earlier[settled] = most
    several = np.minimum.reduceat(root, starts) != np.maximum.reduceat(root, starts) if size else np.zeros(0, bool)
    at, step, out = places[several[number]], 0, [np.zeros((2, 0), np.int64)]
    while True:
        step += 1
        at = at[at + step < end[at]]
        if step & (step - 1) == 0 and len(at):
            # Past the last place that still takes earlier partners, only open ones go on.
            last = np.maximum.reduceat(np.where(earlier < most, places, -1), starts)[number[at]]
            at = at[(later[at] < most) | (last >= at + step)]
        if not len(at):
            break
        i = at[((later[at] < most) | (earlier[at + step] < most)) & (root[at] != root[at + step])]
        if near and len(i):
            i = i[near(i, i + step)]
        later[i] += 1
        earlier[i + step] += 1
        out.append(np.stack([i, i + step]))
    first, second = np.concatenate(out, axis=1)
    full = (later >= most) & ~settled, (earlier >= most) & ~settled
    more = (full[0] | full[1]).any() if settled.any() else full[0].any() and full[1].any()
    return first, second, bool(more)


def in_largest_group(bucket: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Marks the places whose root is the most frequent one of their bucket, if it is there more than once."""
    out = np.zeros(len(root), bool)
    if len(root):
        order = np.lexsort((root, bucket))
        new = np.append(True, (np.diff(bucket[order]) != 0) | (np.diff(root[order]) != 0))
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(root)))
        by_bucket = np.lexsort((counts, bucket[order[starts]]))
        last = np.append(np.diff(bucket[order[starts]][by_bucket]) != 0, True)
        largest = np.zeros(len(starts), bool)
        largest[by_bucket[last]] = True
        out[order] = np.repeat(largest & (counts > 1), counts)
    return out


def candidate_pairs(nodes: DataFrame, most: int, near: Near | None) -> DataFrame:
    """Distinct pairs ``(a, b)`` of ``nodes``; a pair of nulls if some may be missing."""
    columns = [c for c in nodes.columns if c not in ("node", "buckets")]
    kind = nodes.schema["node"].dataType.simpleString()

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in (*batches, None):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                rest = pa.concat_tables([rest, table]) if rest else table
            if not rest:
                continue
            bucket = rest.column("bucket").to_numpy()
            # The last bucket may go on in the next batch.
            whole = len(bucket) if batch is None else int(np.searchsorted(bucket, bucket[-1]))
            part, rest = rest.slice(0, whole), rest.slice(whole)
            values = {c: part.column(c).to_numpy() for c in {*columns, "root"}}
            first, second, more = bucket_pairs(bucket[:whole], values["root"], most, near and (lambda i, j, v=values: near(v, i, j)))
            ids = part.column("node").combine_chunks()
            for k in range(0, len(first), 1 << 16):
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(x[k : k + (1 << 16)])) for x in (first, second)], ["a", "b"])
            if more:
                yield pa.RecordBatch.from_arrays([pa.nulls(1, ids.type)] * 2, ["a", "b"])

    rows = nodes.select(F.explode("buckets").alias("bucket"), "node", *columns)
    dealt = rows.repartition("bucket").sortWithinPartitions("bucket", "node")
    # At first every node is a group of its own, which need not be sent along.
    dealt = dealt if "root" in columns else dealt.withColumn("root", F.xxhash64("node"))
    pairs = dealt.mapInArrow(pair, f"a {kind}, b {kind}")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` with their texts ``x`` and ``y``."""
    return pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b").select("a", "b", "x", "y")


def linked_groups(nodes: DataFrame, texts_of: Callable[[DataFrame], DataFrame], alike: Callable[[DataFrame, DataFrame], DataFrame], near: Near | None = None) -> DataFrame:
    """``(node, root)`` for every node that a chain of similar texts links to another.

    ``nodes`` has ``node``, an array ``buckets`` and what ``near`` reads. ``texts_of``
    gives ``(node, text)`` for a table of nodes, and ``alike`` keeps the links among pairs
    ``(a, b)``, given with such a table: those whose texts are similar.
    """
    rows, most = nodes, 1
    texts = tested = links = None
    while True:
        found = stored(candidate_pairs(rows, most, near), "candidates")
        more = bool(found.where("a is null").head(1))
        pairs = found.where("a is not null")
        if texts is None:
            met = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "met")
            texts = stored(texts_of(met), "texts")
            nodes = stored(nodes.join(met, "node", "left_semi"), "nodes") if more else nodes
        else:
            pairs = stored(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        new = stored(alike(pairs.select("a", "b"), texts), "links")
        if links is None or new.head(1):
            links = links.unionByName(new) if links else new
            groups = stored(connected_groups(links), "groups")
        if not more:
            return groups
        tested = tested.unionByName(pairs) if tested else pairs
        most *= GROWTH
        rows = nodes.join(groups, "node", "left").withColumn("root", F.xxhash64(F.coalesce("root", "node")))
