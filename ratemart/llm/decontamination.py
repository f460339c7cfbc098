"""Finding and cutting benchmark passages in training documents.

The words of a document shard are coded over the benchmark's vocabulary and
indexed; every benchmark window is then searched in the index at once. A word
outside the vocabulary ends a passage, and passages shorter than the shortest
window cannot hold one, so only the rest enters the index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratemart.llm.common import slices, stored, words_of
from ratemart.llm.fm_index import FmIndex

FOUND_SCHEMA = "n_words bigint, hits array<struct<first:bigint,end:bigint>>, items array<string>"
#: Words of a text with their places; the same words as ``words_of`` gives.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@dataclass
class Phrases:
    """All distinct windows of a set of benchmark items, coded over their vocabulary."""

    width: int
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    windows: dict[tuple[int, ...], set[str]] = field(default_factory=dict)

    def add(self, item: str, text: str | None) -> None:
        codes = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
        for k in range(max(1, len(codes) - self.width + 1) if codes else 0):
            self.windows.setdefault(tuple(codes[k : k + self.width]), set()).add(item)

    def matrix(self) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(w) for w in self.windows], np.int64)
        out = np.zeros((len(lengths), self.width), np.int64)
        for i, w in enumerate(self.windows):
            out[i, : len(w)] = w
        return out, lengths


def search_shard(coded: list[np.ndarray], phrases: Phrases, matrix: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and window of every occurrence in the coded documents."""
    text = np.concatenate([x for c in coded for x in (c, [0])]).astype(np.int64)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], text != 0, [0]])))
    first, end = edges[::2], edges[1::2]
    long = end - first >= lengths.min()
    first, end = first[long], end[long]
    if not len(first):
        return (np.zeros(0, np.int64),) * 3
    sizes = end - first + 1  # the separator behind each passage comes along
    starts = np.cumsum(sizes) - sizes
    source = np.arange(sizes.sum()) + np.repeat(first - starts, sizes)
    index = FmIndex(text[source], len(phrases.vocabulary) + 1)
    window, at = index.locate(*index.search(matrix, lengths))
    place = source[at]
    bounds = np.cumsum([0] + [len(c) + 1 for c in coded])
    doc = np.searchsorted(bounds, place, side="right") - 1
    return doc, place - bounds[doc], window


def find_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, shard_words: int = 1_000_000, block_bytes: int = 16 << 20) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``items`` to every document.

    ``hits`` are the merged runs of words, as first and end number, that lie in an
    occurrence of ``width`` consecutive words of a benchmark text, or of all its
    words if it has fewer. ``items`` are the ids, as text, of the items that occur.
    A null or empty text has no words, on either side; an empty benchmark finds
    nothing. Columns of ``docs`` under the three names are replaced.

    The benchmark reaches the tasks in blocks of about ``block_bytes`` of text; with
    more than one block, the documents are stored between the passes.
    """
    docs = docs.drop("n_words", "hits", "items")
    found = docs.withColumns({"n_words": F.lit(None).cast("bigint"), "hits": F.lit(None).cast("array<struct<first:bigint,end:bigint>>"), "items": F.lit(None).cast("array<string>")})
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    for block in range(blocks):
        phrases = Phrases(width)
        for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toLocalIterator():
            phrases.add(r["item"], r["text"])
        found = _search(found, phrases, shard_words)
        if block + 1 < blocks:
            found = stored(found, "passages")
    return found


def _search(docs: DataFrame, phrases: Phrases, shard_words: int) -> DataFrame:
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema])
    shared = docs.sparkSession.sparkContext.broadcast((phrases, *phrases.matrix()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, matrix, lengths = shared.value
        owners = list(phrases.windows.values())
        code = phrases.vocabulary.get

        def found(parts: list[pa.RecordBatch], coded: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            doc, first, window = search_shard(coded, phrases, matrix, lengths) if len(lengths) else ((),) * 3
            of = {}
            for d, f, w in zip(*map(list, (doc, first, window)), strict=True):
                of.setdefault(int(d), []).append((int(f), int(f + lengths[w]), int(w)))
            at = 0
            for part in parts:
                hits, items = part.column("hits").to_pylist(), part.column("items").to_pylist()
                for i in range(part.num_rows):
                    new = of.get(at + i, [])
                    hits[i] = merged([(h["first"], h["end"]) for h in hits[i] or []] + [x[:2] for x in new])
                    items[i] = sorted({*(items[i] or []), *(item for w in {x[2] for x in new} for item in owners[w])})
                for name, column in (
                    ("n_words", pa.array([len(c) for c in coded[at : at + part.num_rows]], pa.int64())),
                    ("hits", pa.array([[{"first": a, "end": b} for a, b in h] for h in hits], part.schema.field("hits").type)),
                    ("items", pa.array(items, part.schema.field("items").type)),
                ):
                    part = part.set_column(part.schema.get_field_index(name), name, column)
                at += part.num_rows
                yield part

        parts, coded, words = [], [], 0
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                own = words_of(text)
                coded.append(np.fromiter((code(w, 0) for w in own), np.int32, len(own)))
                words += len(own)
            parts.append(part)
            if words >= shard_words:
                yield from found(parts, coded)
                parts, coded, words = [], [], 0
        yield from found(parts, coded) if parts else ()

    return docs.mapInArrow(search, schema)


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def leak_report(found: DataFrame) -> DataFrame:
    """One row per document of ``find_passages``, with a digest of the items found."""
    ids = F.array_join("items", ",")
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["end"] - h["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"), "hits")


def cut_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text.

    A line break takes the place of a passage. Texts without one stay as they are,
    and so does every other column.
    """
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "text")
    found = find_passages(own, benchmark, width)
    text = F.udf(_cut, "string")("text", "hits")
    return found.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def _cut(text: str | None, hits: list) -> str | None:
    if not hits:
        return text
    places = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    for h in hits:
        out.append(text[at : places[h["first"]][0]])
        at = places[h["end"] - 1][1]
    return "\n".join([*out, text[at:]])


