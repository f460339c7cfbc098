"""Document quality learned from trusted good documents and unlabelled text.

Only documents marked good are trusted; the rest of the corpus is unlabelled, and
holds good documents too. A linear model over binned text statistics minimises
the non-negative unbiased risk for that setting, with the share of good documents
estimated from the same two samples.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemart.llm.common import fold, slices, utf8, words_of

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
PROSE_MARKS = b".,;:'\"()-"
OTHER_MARKS = bytes(b for b in range(33, 127) if b not in UPPER + LOWER + DIGITS + PROSE_MARKS)
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 0


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text that do not depend on its language."""
    raw, words = utf8(text), words_of(text)
    n, w = max(1, len(raw)), max(1, len(words))
    tokens = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    upper, lower, digits, prose, other = (n - len(raw.translate(None, x)) - (not raw) for x in (UPPER, LOWER, DIGITS, PROSE_MARKS, OTHER_MARKS))
    distinct = len(set(words))
    return [
        np.log1p(len(raw)),
        np.log1p(len(lines)),
        sum(map(len, words)) / w,
        upper / max(1, upper + lower),
        digits / n,
        prose / n,
        other / n,
        len(words) / max(1, len(tokens)),
        distinct / w**0.8,
        distinct / w,
        sum(map(eq, words, words[1:])) / w,
        1 - len(set(lines)) / max(1, len(lines)),
        sum(x.rstrip().endswith((b".", b"!", b"?", b":", b'"')) for x in lines) / max(1, len(lines)),
        raw.count(b".") / w,
        raw.count(b",") / w,
        np.log1p(max(map(len, tokens), default=0)),
        np.log1p(len(raw) / max(1, len(lines))),
        raw.count(b"http") / w,
    ]


def statistics_of(texts: list[str | None]) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts]).reshape(len(texts), -1)


def lowest_hashes(rows: DataFrame, most: int, seed: int) -> DataFrame:
    """The rows of the ``most`` ids that hash lowest. Only hashes are sorted, never the rows."""
    key = F.xxhash64("doc_id", F.lit(seed))
    last = rows.select(key.alias("key")).distinct().orderBy("key").limit(most).agg(F.max("key")).first()[0]
    return rows.where(key <= F.lit(last)) if last is not None else rows.limit(0)


def sample_statistics(docs: DataFrame) -> np.ndarray:
    """Statistics of the given sample, as a matrix; no text reaches the driver."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(statistics_of(part.column("text").to_pylist()).tolist())], ["x"])

    return np.array([r["x"] for r in docs.select("text").mapInArrow(measure, "x array<double>").collect()])


@dataclass
class QualityModel:
    """Probability that a text is good: a weight for each bin of each statistic."""

    edges: np.ndarray  # statistics x inner bin borders
    weights: np.ndarray
    bias: float
    prior: float

    def design(self, x: np.ndarray) -> np.ndarray:
        """0/1 columns that tell which borders each statistic has passed."""
        return (x[:, :, None] > self.edges[None]).reshape(len(x), -1).astype(np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.design(statistics_of(texts)) @ self.weights + self.bias)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return (1 / (1 + np.exp(-np.clip(z, -30, 30)))).astype(np.float32)


def descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 600, rate: float = 0.03) -> np.ndarray:
    """Minimise by Adam from zero."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good rows among the unlabelled ones, from scores that tell the two samples apart.

    In any range of scores, unlabelled rows are at least as frequent as that share
    of the good ones; the range where they are rarest gives the estimate.
    """
    borders = np.quantile(good, np.linspace(0, 1, 21)[1:-1])
    ratios = [np.mean(unlabelled >= b) / np.mean(good >= b) for b in borders if np.mean(good >= b) >= 0.2]
    return float(np.clip(min(ratios, default=1.0), 0.05, 0.98))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, bins: int = 12) -> QualityModel:
    """Fit by the non-negative risk: the estimated loss on bad rows never counts below zero."""
    penalty = 2 / len(good)
    both = np.concatenate([good, unlabelled])
    edges = np.quantile(both, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    extreme = np.quantile(good, [0.001, 0.01, 0.99, 0.999], axis=0).T
    model = QualityModel(np.concatenate([edges, extreme], axis=1), np.zeros(0), 0.0, 0.0)
    p, u = (np.column_stack([model.design(x), np.ones(len(x), np.float32)]) for x in (good, unlabelled))

    def apart(w: np.ndarray) -> np.ndarray:
        w = w.astype(np.float32)
        return (sigmoid(p @ w) - 1) @ p / len(p) + sigmoid(u @ w) @ u / len(u) + penalty * w

    first = descend(apart, p.shape[1], 300)
    prior = estimate_prior(p @ first, u @ first)

    def risk(w: np.ndarray) -> np.ndarray:
        w = w.astype(np.float32)
        zp, zu = p @ w, u @ w
        bad = np.mean(np.logaddexp(0, zu)) - prior * np.mean(np.logaddexp(0, zp))
        on_good = prior * (sigmoid(zp) - 1) @ p / len(p)
        on_bad = sigmoid(zu) @ u / len(u) - prior * sigmoid(zp) @ p / len(p)
        return (on_good + on_bad if bad >= 0 else -on_bad) + penalty * w

    w = descend(risk, p.shape[1])
    return QualityModel(model.edges, w[:-1], float(w[-1]), prior)


def train_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> QualityModel:
    """Fit on up to ``most`` trusted good documents and as many unlabelled ones.

    Labels count only outside the held-out fold. Labels of bad documents are not
    used at all. Without any good document, every score is 0.5.
    """
    good = labels.where((F.col("quality") == 1) & (fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT_FOLD)).select("doc_id").distinct()
    docs = docs.select("doc_id", "text")
    trusted = sample_statistics(docs.join(lowest_hashes(good, most, 1), "doc_id", "left_semi"))
    unlabelled = sample_statistics(lowest_hashes(docs, most, 2))
    if not len(trusted) or not len(unlabelled):
        size = len(text_statistics(""))
        return QualityModel(np.zeros((size, 1)), np.zeros(size), 0.0, 0.5)
    return fit_positive_unlabelled(trusted, unlabelled)


def scored(docs: DataFrame, score: Callable[[list[str | None]], np.ndarray], folds: int, held_out: int, threshold: float = 0.3) -> DataFrame:
    """Score every whole text; a null text scores as an empty one, a null id is in the fold of the empty text."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            s = score(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(s, pa.float64())], ["doc_id", "score"])

    out = docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(rate, "doc_id bigint, score double")
    return out.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield part.filter(pa.array(model.score(part.column("text").to_pylist()) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
