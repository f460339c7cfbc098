"""Toxicity learned from many weak voters.

Every voter is a word or the beginning of words that toxic documents hold far
more often than others. A generative model of the voters estimates, without
further labels, how accurate each is and which of them repeat each other, and
gives every sampled document a probability of being toxic. A linear classifier
learns from these probabilities and scores all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.common import fold, slices, stored, words_of
from ratemart.llm.quality import descend, lowest_hashes

HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2
#: Lengths of the word beginnings that may be voters; a whole word is one too.
STEMS = (4, 5, 6)


def terms_of(words: set[bytes]) -> set[bytes]:
    """Words, and their beginnings marked by a star."""
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in STEMS))


def mine_voters(labelled: DataFrame, most: int = 1000, support: float = 0.01, odds: float = 100.0) -> list[bytes]:
    """Terms that a share ``support`` of toxic documents holds, four at least, and ``odds`` times as often as others."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good, totals = Counter(), Counter(), [0, 0]
        for part in slices(batches, "text"):
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                (bad if toxic else good).update(terms_of(set(words_of(text))))
                totals[bool(toxic)] += 1
        terms = list(bad)  # terms of other documents only never become voters
        yield pa.RecordBatch.from_arrays([pa.array([*terms, b""], pa.binary()), pa.array([*bad.values(), totals[1]], pa.int64()), pa.array([*(0 for _ in terms), totals[0]], pa.int64())], ["term", "bad", "good"])
        yield pa.RecordBatch.from_arrays([pa.array(list(good), pa.binary()), pa.array([0] * len(good), pa.int64()), pa.array(list(good.values()), pa.int64())], ["term", "bad", "good"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "term binary, bad bigint, good bigint").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    totals = F.length("term") == 0
    rows = counts.where(totals | ((F.col("bad") >= 4) & (F.col("good") * 10 <= F.col("bad")))).orderBy(~totals, F.desc("bad"), "term").limit(most + 1)
    best = {bytes(r["term"]): (r["bad"], r["good"]) for r in rows.collect()}
    n_bad, n_good = best.pop(b"", (0, 0))
    return [t for t, (b, g) in best.items() if b >= support * n_bad and (b + 0.5) / (n_bad + 1) > odds * (g + 0.5) / (n_good + 1)]


@dataclass
class ToxicityModel:
    voters: dict[bytes, int]
    weights: np.ndarray
    bias: float

    def votes(self, text: str | None) -> list[int]:
        return [v for v in map(self.voters.get, terms_of(set(words_of(text)))) if v is not None]

    def design(self, votes: list[list[int]]) -> np.ndarray:
        """Each document's votes, whether it has any, and the logarithm of their number."""
        out = np.zeros((len(votes), len(self.voters) + 2), np.float32)
        for i, v in enumerate(votes):
            out[i, v] = 1
            out[i, -2:] = bool(v), np.log1p(len(v))
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        z = self.design([self.votes(t) for t in texts]) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def label_posteriors(votes: np.ndarray, known: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each row of 0/1 votes is toxic, by expectation maximisation from known labels.

    A voter that is silent abstains. A row without votes gets the share of toxic
    rows among such rows. Voters that agree beyond what the label explains share
    one say between them, so repeated evidence is not counted twice.
    """
    silent = ~votes.any(axis=1)
    q = np.where(known > 0, 0.95, 0.02)
    for _ in range(rounds):
        prior = np.clip(q.mean(), 1e-3, 1 - 1e-3)
        yes = (q @ votes + 0.5 * prior) / (q.sum() + 1)
        no = ((1 - q) @ votes + 0.5 * (1 - prior)) / ((1 - q).sum() + 1)
        left = (votes - np.outer(q, yes) - np.outer(1 - q, no)) / np.sqrt(yes * (1 - yes) * prior + no * (1 - no) * (1 - prior) + 1e-9)
        shared = np.abs(left.T @ left) / len(votes)
        say = 1 / np.sqrt(np.maximum(1, np.where(shared > 0.3, shared, 0).sum(axis=0)))
        z = np.log(prior / (1 - prior)) + votes @ (say * np.log(yes / no))
        new = np.where(silent, q[silent].mean() if silent.any() else 0, 1 / (1 + np.exp(-np.clip(z, -30, 30))))
        moved, q = np.abs(new - q).max(), new
        if moved < 1e-3:
            break
    return q


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> ToxicityModel:
    """Fit on up to ``most`` labelled documents outside the held-out fold.

    Labels find the voters and the share of toxic documents; the classifier itself
    learns from the label model's probabilities. Without toxic documents there are
    no voters, and every score is near 0.
    """
    known = labels.where(F.col("toxic").isNotNull() & (fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # At most ``most`` ids, so that the texts of all other documents stay where they are.
    sample = F.broadcast(lowest_hashes(known, most, 1))
    labelled = stored(docs.select("doc_id", "text").join(sample, "doc_id"), "labelled")
    voters = mine_voters(labelled)
    model = ToxicityModel({t: i for i, t in enumerate(voters)}, np.zeros(len(voters) + 2), -5.0)
    if not voters:
        return model

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array([model.votes(t) for t in part.column("text").to_pylist()], pa.list_(pa.int32())), part.column("toxic").cast(pa.int32())], ["votes", "toxic"])

    rows = labelled.select("text", "toxic").mapInArrow(vote, "votes array<int>, toxic int").collect()
    x = model.design([r["votes"] for r in rows])
    target = label_posteriors(x[:, :-2], np.array([r["toxic"] for r in rows]))

    def gradient(w: np.ndarray) -> np.ndarray:
        miss = 1 / (1 + np.exp(-np.clip(x @ w[:-1].astype(np.float32) + w[-1], -30, 30))) - target
        return np.append(miss.astype(np.float32) @ x, miss.sum()) / len(x) + 1e-5 * w

    w = descend(gradient, x.shape[1] + 1, 400, 0.05)
    model.weights, model.bias = w[:-1], float(w[-1])
    return model
