"""Stretches of a text that repeat the same words over and over.

The words of a text are numbered, and a dictionary of basic factors gives a number to
every factor of 1, 2, 4, 8, ... words that occurs more than once: a factor of twice the
length is the pair of its halves, so one sort a length is enough. The sort also brings
every occurrence of a factor next to its successor. Inside a run of period ``p`` all
factors of at least ``p`` words have their successor exactly ``p`` words further on, so
neighbouring places with an equal distance form arithmetic progressions, and each such
stretch is a run whose length follows from it. A run shows up at every longer length too;
it is taken once, at the shortest length that holds its period.

Many texts are numbered together, and a factor that occurs once is dropped at once, so
ordinary prose ends after a few sorts.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratemart.llm.common import slices, utf8

#: A run is at least this many words and this many periods long.
LEAST_WORDS, LEAST_PERIODS = 6, 4

SCHEMA = (
    "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
)


def numbered_words(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers that are equal only for equal words of one text, and where each text ends."""
    ends = np.cumsum([len(words) for words in texts])
    numbers = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
    new = count()
    for words, end in zip(texts, ends.tolist(), strict=True):
        known: dict[bytes, int] = {}
        for word in set(words):
            known[word] = next(new)
        numbers[end - len(words) : end] = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    return numbers, ends


def periodic_runs(numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All maximal runs as rows ``(start, length, period)``, by start, then period.

    ``numbers`` are the words of several texts, equal only within a text, and ``ends``
    where the texts end.
    """
    size, found, length = len(numbers), [np.zeros((0, 3), np.int64)], 1
    end_of = np.repeat(ends, np.diff(ends, prepend=0))
    names, places = numbers, np.arange(size)
    while len(places):
        order = np.argsort(names, kind="stable")
        sorted_names, sorted_places = names[order], places[order]
        same = sorted_names[1:] == sorted_names[:-1]
        first, gap = sorted_places[:-1][same], np.diff(sorted_places)[same]
        near = (gap <= length) & (gap > length // 2)
        found.append(_progressions(first[near], gap[near], length))
        # Factors that occur once cannot be part of a longer repeated one.
        again = np.append(same, False) | np.append(False, same)
        rank = np.cumsum(np.append(True, ~same))
        name_at = np.full(size, -1, np.int64)
        name_at[sorted_places[again]] = rank[again]
        places = np.flatnonzero(name_at >= 0)
        places = places[places + 2 * length <= end_of[places]]
        places = places[name_at[places + length] >= 0]
        names = name_at[places] * (size + 1) + name_at[places + length]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _progressions(places: np.ndarray, gaps: np.ndarray, length: int) -> np.ndarray:
    """Runs from places whose factor of ``length`` words occurs again ``gaps`` words further on."""
    if not len(places):
        return np.zeros((0, 3), np.int64)
    order = np.argsort(places)
    places, gaps = places[order], gaps[order]
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(gaps) != 0))
    start, last = places[np.append(0, breaks + 1)], places[np.append(breaks, len(places) - 1)]
    period = gaps[np.append(0, breaks + 1)]
    words = last - start + period + length
    long_enough = words >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    return np.stack([start, words, period], axis=1)[long_enough]


def kept_words(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not len(runs):
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()]


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document with its runs of repeated words and its text without the repeats.

    Words are what ASCII white space separates. A run is a stretch of words with a smallest
    period, at least four periods and six words long, that goes on for as long as the
    period does. ``runs`` lists all of them by start and period; ``start``, ``length``,
    ``period`` and ``exponent_milli`` (1000 times length by period) describe the one with
    the most periods, the first such run if several have, and are null if there is none.
    ``collapsed`` has each run cut to its first period, with one space between words. A
    null text counts as empty; repeated rows and null ids stay as they are.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [utf8(t).split() for t in batch.column("text").to_pylist()]
            numbers, ends = numbered_words(texts)
            runs = periodic_runs(numbers, ends)
            owner = np.searchsorted(ends, runs[:, 0], "right")
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            rows = []
            for i, words in enumerate(texts):
                own = runs[bounds[i] : bounds[i + 1]] - [int(ends[i]) - len(words), 0, 0]
                best = (None,) * 4
                if len(own):
                    start, length, period = min(own.tolist(), key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))
                    best = (start, length, period, 1000 * length // period)
                rows.append((len(own), *best, own, b" ".join(kept_words(words, own)).decode()))
            n_runs, start, length, period, exponent, all_runs, collapsed = zip(*rows, strict=True)
            flat = np.concatenate(all_runs)
            listed = pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], ["start", "length", "period"])
            offsets = pa.array(np.append(0, np.cumsum(n_runs)), pa.int32())
            longs = [pa.array(values, pa.int64()) for values in (n_runs, start, length, period, exponent)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *longs, pa.ListArray.from_arrays(offsets, listed), pa.array(collapsed, pa.string())],
                ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed"],
            )

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
