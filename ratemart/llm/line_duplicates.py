"""Removing lines that repeat, exactly or nearly, across a corpus.

Lines are compared by their words, lower-cased and with every digit as 0. Equal
ones are grouped first. A 256-bit SimHash stands for each different line. Lines meet
if one of its sixteen blocks is equal, which holds for nearly all similar ones; those
whose hashes are close are compared, and their edit similarity decides. Of every
connected group, only the first occurrence stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.common import WORD_BYTES, mixed, slices, small_side, stored, utf8, word_codes
from ratemart.llm.linking import Near, linked_groups, with_texts

#: ``WORD_BYTES`` with all digits alike.
LINE_BYTES = bytes(0x30 if 0x30 <= b <= 0x39 else b for b in WORD_BYTES)
#: 64-bit parts of a SimHash, each a column and cut into four blocks.
WORDS = 4
HASHES = [f"hash{k}" for k in range(WORDS)]
#: Parts that candidates are compared by, and the bits of them in which similar lines may
#: differ; those of unrelated lines differ in about 60.
COMPARED, REACH = HASHES[:2], 32
#: The bits of a byte as eight bytes.
BIT_BYTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()


def plain_lines(text: str | None) -> list[list[bytes]]:
    """The words of every line of a text, in order; none for a line without letters or digits."""
    return [x.split() for x in utf8(text).translate(LINE_KEEPING_BREAKS).split(b"\n")]


LINE_KEEPING_BREAKS = bytes(10 if b == 10 else LINE_BYTES[b] for b in range(256))


def line_key(words: list[bytes]) -> int:
    return int.from_bytes(blake2b(b" ".join(words), digest_size=8).digest(), "little", signed=True)


def line_text(words: list[bytes]) -> str:
    return b" ".join(words).decode("utf-8", "replace")


def simhashes(lines: list[list[bytes]]) -> np.ndarray:
    """A row of ``WORDS`` 64-bit parts of the SimHash for each line; no line is empty.

    Each different word has one vote, so that long lines are not alike for their frequent words.
    """
    lines = [list(set(x)) for x in lines]
    sizes = np.array([len(x) for x in lines])
    code = word_codes([w for x in lines for w in x]) + np.uint64(1)
    # Eight votes are counted at once, each in a byte of its own, so at most 255 words at a time.
    pieces = -(-sizes // 255)
    first = np.cumsum(pieces) - pieces
    starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    out = np.empty((len(lines), WORDS), np.uint64)
    for k in range(WORDS):
        votes = np.add.reduceat(BIT_BYTES[mixed(code + np.uint64(k << 32)).view(np.uint8).reshape(-1, 8)], starts, axis=0)
        votes = np.add.reduceat(votes.view(np.uint8).reshape(-1, 64), first, axis=0, dtype=np.int32)
        out[:, k] = np.packbits(2 * votes > sizes[:, None], axis=1).view(np.uint64).ravel()
    return out


def near_lines(similarity: float) -> Near:
    """Tells which pairs of lines may be similar, by their lengths and SimHashes."""

    def near(values: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
        x, y = values["length"][i], values["length"][j]
        fits = np.flatnonzero(np.minimum(x, y) >= similarity * np.maximum(x, y))
        apart = np.zeros(len(fits), np.int64)
        for c in COMPARED:
            apart += np.bitwise_count(values[c][i[fits]].view(np.uint64) ^ values[c][j[fits]].view(np.uint64))
        out = np.zeros(len(i), bool)
        out[fits] = apart <= REACH
        return out

    return near


def edit_distance(x: str, y: str) -> int:
    """Levenshtein distance, with a column of the edit matrix as the bits of two numbers (Myers, 1999)."""
    if not x:
        return len(y)
    where: dict[str, int] = {}
    for i, letter in enumerate(x):
        where[letter] = where.get(letter, 0) | 1 << i
    every, last, distance = (1 << len(x)) - 1, 1 << len(x) - 1, len(x)
    up, down = every, 0
    for letter in y:
        equal = where.get(letter, 0)
        diagonal = (((equal & up) + up) ^ up) | equal
        more, less = down | (every & ~(diagonal | up)), up & diagonal
        distance += bool(more & last) - bool(less & last)
        more, less, equal = more << 1 | 1, less << 1, equal | down
        up, down = (less | ~(equal | more)) & every, more & equal & every
    return distance


def similar_lines(x: str, y: str, similarity: float) -> bool:
    """True if few enough edits turn one line into the other."""
    allowed = int(max(len(x), len(y)) * round(1 - similarity, 9) + 1e-9)
    if abs(len(x) - len(y)) > allowed:
        return False
    a, b = x.split(" "), y.split(" ")
    # Replacing words where they stand takes at least as many edits, and is quickly counted.
    if len(a) == len(b) and sum(max(len(v), len(w)) for v, w in zip(a, b, strict=True) if v != w) <= allowed:
        return True
    same = len(commonprefix([x, y]))
    return edit_distance(x[same:], y[same:]) <= allowed


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose lines are similar."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([similar_lines(x, y, similarity) for x, y in both], pa.bool_()))

    return with_texts(pairs, texts).mapInArrow(verify, "a bigint, b bigint")


def repeated_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """``(row_key, dropped)``: numbers of the lines to drop from each document that has any."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            at, number, lines = [], [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                for k, words in enumerate(plain_lines(text)):
                    if words:
                        at.append(i)
                        number.append(k)
                        lines.append(words)
            if lines:
                keys = pa.array([line_key(x) for x in lines], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(at)), part.column("row_key").take(pa.array(at)), pa.array(number, pa.int32()), keys, pa.array([len(line_text(x)) for x in lines], pa.int32()), *[pa.array(h) for h in simhashes(lines).view(np.int64).T]], ["doc_id", "row_key", "number", "line", "length", *HASHES])

    lines = stored(docs.mapInArrow(split, "doc_id bigint, row_key bigint, number int, line bigint, length int" + "".join(f", {c} bigint" for c in HASHES)), "lines")
    place = F.struct("doc_id", "row_key", "number")
    distinct = stored(lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n"), *[F.any_value(c).alias(c) for c in ("length", *HASHES)]), "distinct_lines")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = {}
            for text, keys in zip(part.column("text").to_pylist(), part.column("wanted").to_pylist(), strict=True):
                keys = set(keys)
                for words in plain_lines(text):
                    if words and (key := line_key(words)) in keys:
                        found[key] = line_text(words)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.string())], ["line", "words"])

    def texts_of(met: DataFrame) -> DataFrame:
        wanted = met.withColumnRenamed("node", "line").join(distinct.select("line", "first.row_key"), "line")
        wanted = small_side(stored(wanted.groupBy("row_key").agg(F.collect_list("line").alias("wanted")), "wanted"))
        return docs.select("row_key", "text").join(wanted, "row_key").select("text", "wanted").mapInArrow(pick, "line bigint, words string").dropDuplicates(["line"])

    blocks = F.array(*[F.shiftrightunsigned(c, 16 * k).bitwiseAND(F.lit(0xFFFF)) + F.lit((4 * n + k) << 16) for n, c in enumerate(HASHES) for k in range(4)])
    nodes = distinct.select(F.col("line").alias("node"), blocks.alias("buckets"), "length", *COMPARED)
    groups = linked_groups(nodes, texts_of, lambda pairs, texts: similar_pairs(pairs, texts, similarity), near_lines(similarity)).withColumnRenamed("node", "line")
    repeated = distinct.join(groups, "line", "left").where("n > 1 or root is not null").select("line", "first", F.coalesce("root", "line").alias("root"))
    kept = stored(repeated.join(repeated.groupBy("root").agg(F.min("first").alias("kept")), "root").select("line", "kept"), "kept_lines")
    dropped = lines.join(kept, "line").where(~((F.col("row_key") == F.col("kept.row_key")) & (F.col("number") == F.col("kept.number"))))
    return dropped.groupBy("row_key").agg(F.collect_set("number").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; every other column stays.

    Earlier means a smaller ``doc_id`` (null first), then an earlier line. Lines
    without letters or digits always stay, and so does every document, with an empty
    text if no line is left. Rows that repeat both id and text count as one document
    and keep the same lines. A null text stays null.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), "text", row)
    dropped = repeated_lines(own.select("doc_id", "row_key", "text"), similarity)
    lines = F.split("text", "\n", -1)
    left = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("dropped", i)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left)
    joined = own.select("row_key", "text", "row").join(dropped, "row_key", "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
