"""Token ids of a corpus, stored as binary shards with compact boundaries.

Documents are range-partitioned by id, so shard numbers follow the order of ids.
Every stored row is a chunk of whole documents: their token ids one after the
other, and the Elias-Fano code of the positions where documents end. The code
takes about two bits a document more than the logarithm of the mean length, and
its select structure returns any boundary without decoding the others. Spark's
Parquet writer stores the chunks, so any shared file system will do and a task
that is run again replaces its own file only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemart.llm.common import slices

SHARD_SCHEMA = (
    "shard int, chunk int, ids_before bigint, n_docs int, n_ids bigint, id_width int, doc_ids binary, "
    "ids binary, low_width int, low binary, high binary, select_samples binary"
)


#: Bytes that may start or end white space, and bytes that never do.
SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), *range(28, 33)]] = True
SOLID = ~SPACE
SOLID[[*range(0x80, 0xC3), *range(0xE0, 0x100)]] = False
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARK = np.zeros(256, bool)
MARK[list(b".,;:!?")] = True
#: Multiplier of the rolling hash and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class TextEncoder:
    """Encodes texts piece by piece, keeping the ids of pieces seen before.

    A text is cut only where both kinds of tokenizer always end a token: before a
    space that precedes a solid character, around a line break, and between a
    letter and a mark. So the ids of a text are those of its pieces in order. Pieces
    are known by a 64-bit hash; a table of fixed size, with two places for each hash,
    holds where their ids lie. A piece that lost its place is encoded again.
    """

    def __init__(self, path: str, slot_bits: int = 22, most_ids: int = 24_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.shift = np.uint64(64 - slot_bits)
        self.slots = np.zeros(1 << slot_bits, np.uint64)
        self.first = np.zeros(1 << slot_bits, np.uint32)
        self.count = np.zeros(1 << slot_bits, np.uint32)
        self.pool, self.used, self.most_ids = np.zeros(1 << 20, np.uint32), 0, most_ids
        self.up, self.down = _powers(BASE, 1), _powers(INVERSE, 1)
        # How an English word looks to the model: lower-cased or not, the space before it kept as a sign or dropped.
        lowers = self.tokenizer.normalizer and self.tokenizer.normalizer.normalize_str("A") == "a"
        self.cased = str.lower if lowers else str
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0].removesuffix("a")

    @staticmethod
    def _cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where pieces start in the joined bytes of the texts that start at ``starts``."""
        cut = np.zeros(len(data), bool)
        solid, letter = SOLID[data], LETTER[data]
        cut[:-1] |= (data[:-1] == 32) & solid[1:]
        breaks = data == 10
        cut[1:] |= breaks[1:] & solid[:-1]
        cut[2:] |= breaks[1:-1] & letter[2:] & solid[:-2]
        word_end = letter[:-1].copy()
        word_end[1:] |= (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
        cut[1:] |= MARK[data[1:]] & word_end
        cut[starts[starts < len(data)]] = True
        return np.flatnonzero(cut)

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """First place and number of the ids of new pieces."""
        found, rest, tokenize = [], [], self.tokenizer.model.tokenize
        for i, piece in enumerate(pieces):
            word = piece.removeprefix(" ")
            if word.isascii() and word.isalpha():  # one token's worth of letters: no need to look for borders
                found.append([t.id for t in tokenize((self.space if word is not piece else "") + self.cased(word))])
            else:
                found.append(None)
                rest.append(i)
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False), strict=True):
            found[i] = e.ids
        count = np.fromiter(map(len, found), np.int64, len(found))
        total = int(count.sum())
        while self.used + total > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
        first = self.used + np.cumsum(count) - count
        self.used += total
        return first, count

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for null."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        sizes = np.asarray(pc.binary_length(texts)).astype(np.int64)
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        if not len(data):
            return [b""] * len(texts)
        starts = np.cumsum(sizes) - sizes
        begin = self._cuts(data, starts) if len(data) > 2 else np.unique(starts[starts < len(data)])
        end = np.append(begin[1:], len(data))
        if len(self.up) <= len(data):
            self.up, self.down = _powers(BASE, len(data) + 1), _powers(INVERSE, len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[: len(data)], out=sums[1:])
        key = (sums[end] - sums[begin]) * self.down[begin]
        key ^= key >> np.uint64(32)
        key *= np.uint64(BASE)

        if self.used > self.most_ids:
            self.slots[:], self.used = 0, 0
        slot = key >> self.shift
        other = np.flatnonzero(self.slots[slot] != key)
        slot[other] = key[other] * np.uint64(INVERSE) >> self.shift
        first, count = self.first[slot].astype(np.int64), self.count[slot].astype(np.int64)
        missing = np.flatnonzero(self.slots[slot] != key)
        if len(missing):
            new, at, of = np.unique(key[missing], return_index=True, return_inverse=True)
            at = missing[at]
            raw = data.tobytes()
            places = self._learn([raw[a:b].decode() for a, b in zip(begin[at].tolist(), end[at].tolist(), strict=True)])
            first[missing], count[missing] = places[0][of], places[1][of]
            # A free first place is taken before the second. Where two new pieces want one, the last gets all three fields.
            slot = np.where(self.slots[new >> self.shift] == 0, new >> self.shift, slot[at])
            self.slots[slot], self.first[slot], self.count[slot] = new, *places

        ends = np.cumsum(count)
        ids = self.pool[np.repeat(first - ends + count, count) + np.arange(ends[-1])]
        bounds = np.append(0, ends)[np.searchsorted(begin, np.append(starts, len(data)))].tolist()
        return [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process, kept from task to task."""
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return TextEncoder(path)


class EliasFano:
    """A growing sequence of integers: low bits as they are, high bits in unary."""

    SAMPLE = 64

    def __init__(self, n: int, low_width: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_width, self.low, self.high, self.samples = n, low_width, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        values = values.astype(np.uint64)
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        return cls(n, width, low.tobytes(), np.packbits(bits, bitorder="little").tobytes(), ones[:: cls.SAMPLE].astype("<u4").tobytes())

    def _low(self, i: int) -> int:
        first = i * self.low_width
        part = int.from_bytes(self.low[first // 8 : (first + self.low_width + 7) // 8], "little")
        return part >> first % 8 & (1 << self.low_width) - 1

    def select(self, i: int) -> int:
        """The i-th value, from the nearest sampled one bit onwards."""
        at = int(np.frombuffer(self.samples, "<u4")[i // self.SAMPLE])
        left, byte = i % self.SAMPLE, at // 8
        word = self.high[byte] >> at % 8 << at % 8
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        one = byte * 8 + (word & -word).bit_length() - 1
        return (one - i) << self.low_width | self._low(i)

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: self.n * self.low_width]
        weights = np.int64(1) << np.arange(self.low_width, dtype=np.int64)
        return ((ones - np.arange(self.n)) << self.low_width) + low.reshape(self.n, self.low_width).astype(np.int64) @ weights


def write_shards(docs: DataFrame, tokenizer_path: str, end_id: int, path: str, chunk_ids: int = 1 << 20) -> None:
    """Encode every document, append ``end_id``, and write the shards to ``path``.

    Documents keep the order of ``doc_id`` (null first; equal ids by text). A null
    text is empty and holds only the end id. A chunk ends after the document
    that brings it to ``chunk_ids`` ids. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_path), np.uint32(end_id).tobytes()
        wide = max(encoder.tokenizer.get_vocab_size(), end_id + 1) > 1 << 16
        shard, chunk, before = TaskContext.get().partitionId(), 0, 0
        ids, doc_ids, count = [], [], 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // 4 for x in ids])
            code = EliasFano.of(ends)
            flat = np.frombuffer(b"".join(ids), "<u4")
            known = np.array([d is not None for d in doc_ids])
            keys = np.array([d or 0 for d in doc_ids], "<i8").tobytes() + np.packbits(known).tobytes()
            values = [shard, chunk, before, len(ids), len(flat), 4 if wide else 2, keys, (flat if wide else flat.astype("<u2")).tobytes(), code.low_width, code.low, code.high, code.samples]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, SHARD_TYPES, strict=True)], SHARD_NAMES)

        for part in slices(batches, "text", 1 << 20):
            for doc_id, data in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text")), strict=True):
                ids.append(data + end)
                doc_ids.append(doc_id)
                count += len(data) // 4 + 1
                if count >= chunk_ids:
                    yield row()
                    chunk, before = chunk + 1, before + count
                    ids, doc_ids, count = [], [], 0
        if ids:
            yield row()

    text_hash = F.xxhash64("text")
    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id", text_hash)
        .sortWithinPartitions("doc_id", text_hash)
    )
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.parquet(path)


SHARD_NAMES = [x.split()[0] for x in SHARD_SCHEMA.split(", ")]
SHARD_TYPES = [{"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}[x.split()[1]] for x in SHARD_SCHEMA.split(", ")]


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, the ids before it, its number of ids and their checksum."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                n = r["n_docs"]
                ends = EliasFano(n, r["low_width"], r["low"], r["high"], r["select_samples"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(r["ids"], f"<u{r['id_width']}").astype("<u4")
                known = np.unpackbits(np.frombuffer(r["doc_ids"][8 * n :], np.uint8))[:n] == 0
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, r["shard"], np.int32)),
                        pa.array(np.frombuffer(r["doc_ids"][: 8 * n], "<i8"), mask=known),
                        pa.array(starts + r["ids_before"]),
                        pa.array(ends - starts),
                        pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)], pa.int64()),
                    ],
                    ["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    rows = shards.mapInArrow(decode, "shard int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per shard, so this window and the broadcast stay small at any size.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.groupBy("shard").agg(F.sum("n_ids").alias("n")).select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "shard").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")
