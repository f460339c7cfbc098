"""What each of five text filters removes, for every order in which they can be applied.

A filter looks strong or weak depending on what ran before it. The audit decides once for
every document which filters it fails, counts documents by source and failed filters, and
derives the figures of all orders from those few counts.

| Filter | A document fails if |
|---|---|
| A | it has under 50 words |
| B | fewer than 65 % of its words are different |
| C | over 5 % of its characters are capitals A-Z |
| D | it holds one of ``#$%&*|`` |
| E | a document with a smaller id has the same text |
"""

from __future__ import annotations

import hashlib
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemart.llm.term_matrix import row_totals, term_matrix

FILTERS = "ABCDE"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 50, 65, 5
CAPITALS, MARKS = bytes(range(ord("A"), ord("Z") + 1)), b"#$%&*|"
#: Bytes that continue a character in UTF-8.
CONTINUATION = bytes(range(0x80, 0xC0))


def character_filters(text: bytes) -> str:
    """Those of the filters C and D that a text fails."""
    capitals = len(text) - len(text.translate(None, CAPITALS))
    characters = len(text.translate(None, CONTINUATION))
    shouting = 100 * capitals > MOST_CAPITALS_PERCENT * characters
    return "C" * shouting + "D" * (len(text.translate(None, MARKS)) < len(text))


def describe_texts(texts: list[bytes]) -> dict[str, pa.Array]:
    """The failed ones of C and D, and the SHA-256, of each text."""
    digests = [hashlib.sha256(t).digest() for t in texts]
    return {"failed": pa.array(map(character_filters, texts), pa.string()), "digest": pa.array(digests, pa.binary())}


def failed_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Numbers of documents ``n`` by ``part``, ``failed`` filters, and whether they are ``good`` or ``toxic``.

    Copies are counted per text before they meet, so a text that a third of all documents
    share is a few rows by then. Of each text the smallest ``doc_id`` passes filter E;
    repeated rows of that id count as later copies.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    matrix = term_matrix(rows, describe_texts, "failed: string, digest: binary")
    few_words = F.when(F.col("n_words") < LEAST_WORDS, F.lit("A")).otherwise(F.lit(""))
    monotonous = 100 * F.col("n_distinct") < LEAST_DISTINCT_PERCENT * F.col("n_words")
    totals = row_totals(matrix).select(
        "row.doc_id", "row.part", "row.digest", F.concat(few_words, F.when(monotonous, F.lit("B")).otherwise(F.lit("")), "row.failed").alias("failed")
    )
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = totals.join(judged, "doc_id", "left").select(
        "doc_id", "part", "digest", "failed", *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")]
    )
    groups = known.groupBy("digest", "part", "failed", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic"))
    passing = groups.withColumn("passing", F.when(place == 1, 1).otherwise(0))
    both = F.array(
        F.struct("failed", F.col("passing").cast("bigint").alias("n")),
        F.struct(F.concat("failed", F.lit("E")).alias("failed"), (F.col("n") - F.col("passing")).alias("n")),
    )
    return (
        passing.select("part", "good", "toxic", F.explode(both).alias("b"))
        .groupBy("part", "b.failed", "good", "toxic")
        .agg(F.sum("b.n").alias("n"))
    )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """One row per part, order of the five filters and step of that order.

    ``docs`` has ``doc_id``, ``text`` and the column ``part``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``. A null text counts as empty, a null part as ''. Per row:

    * ``kept``: documents left after this step, ``removed``: those that it removes,
    * ``redundant``: documents that fail its filter but were removed before,
    * ``unique_fails``: documents that fail no other filter,
    * ``good_lost``, ``toxic_lost``: removed documents labelled good, or toxic,
    * ``shapley``: what its filter removes in all 120 orders together.
    """
    cells = failed_filters(docs, labels, part)
    orders = F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ",")
    steps = cells.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter, before = F.expr("substr(filter_order, step, 1)"), F.expr("substr(filter_order, 1, step - 1)")
    fails = F.contains("failed", letter)
    gone = F.length(F.expr("translate(before, failed, '')")) < F.length("before")
    judged = steps.withColumn("before", before).withColumn("fails", fails).withColumn("gone", gone)

    def documents(which) -> F.Column:
        return F.sum(F.when(which, F.col("n")).otherwise(F.lit(0))).cast("bigint")

    fails, gone = F.col("fails"), F.col("gone")
    removed = fails & ~gone
    # In how many orders a document falls to this filter: each of its failed ones comes first equally often.
    share = F.col("n") * len(list(permutations(FILTERS))) / F.length("failed")
    return judged.groupBy("part", "filter_order", "step").agg(
        documents(~fails & ~gone).alias("kept"),
        documents(removed).alias("removed"),
        documents(fails & gone).alias("redundant"),
        documents(fails & (F.length("failed") == 1)).alias("unique_fails"),
        documents(removed & F.col("good")).alias("good_lost"),
        documents(removed & F.col("toxic")).alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(F.lit(0.0))).cast("bigint").alias("shapley"),
    )
