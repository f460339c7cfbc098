"""Order MinHash fingerprints: likeness by edit distance, in built-in functions only.

A text's runs of three words are hashed, each together with the number of its
occurrence in the text, and fall into bins by their hash. Each bin keeps its two
smallest, puts them back into text order and hashes the pair. Two texts agree in a bin
only if they hold the same runs, as often and in the same order, so moved and repeated
passages count as changes, which a plain MinHash would miss.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemart.llm.common import small_side, stored

BINS = 64
RUN = 3
KEPT = 2
#: Low bits that hold a place in the text; the rest of a long is hash.
PLACE_BITS = 28
PLACE = (1 << PLACE_BITS) - 1
#: The bits above this one are the number of the bin, with its sign.
BIN_SHIFT = 65 - BINS.bit_length()


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def hashed(code: Column, place: Column) -> Column:
    """A long of a hash with a place in its low bits."""
    return code.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("bigint"))


def numbered(codes: Column) -> Column:
    """Ordered ``hashed`` codes, with the number of its occurrence hashed into each repeated one, in order again."""

    def code(x: Column) -> Column:
        return F.shiftright(x, PLACE_BITS)

    def renumber(again: Column) -> Column:
        # Places where another run begins; its second occurrence is there.
        starts = F.filter(F.sequence(F.lit(0), F.size(again)), lambda i: (i < F.size(again)) & ~code(F.get(again, i)).eqNullSafe(code(F.get(again, i - 1))))

        def one(starts: Column) -> Column:
            def run(s: Column, k: Column) -> Column:
                places = F.sequence(s, F.coalesce(F.get(starts, k + 1), F.size(again)) - 1)
                return F.transform(places, lambda i: hashed(F.xxhash64(code(F.get(again, i)), i - s + 1), F.get(again, i).bitwiseAND(F.lit(PLACE))))

            return F.flatten(F.transform(starts, run))

        return let(starts, one)

    again = F.filter(codes, lambda x, i: code(x).eqNullSafe(code(F.get(codes, i - 1))))
    first = F.filter(codes, lambda x, i: ~code(x).eqNullSafe(code(F.get(codes, i - 1))))
    return let(again, lambda a: F.when(F.size(a) == 0, codes).otherwise(F.sort_array(F.concat(first, renumber(a)))))


def fingerprint(text: Column) -> Column:
    """One hash per bin as an array, null for an empty bin. A null text is empty."""

    def runs(words: Column) -> Column:
        # The place in the low bits puts occurrences of one run in order.
        return F.sort_array(F.transform(words, lambda w, i: hashed(F.xxhash64(w, *[F.get(words, i + k) for k in range(1, RUN)]), i)))

    def binned(codes: Column) -> Column:
        # They are in order, so the smallest of a bin are those without KEPT others of it before them.
        least = F.filter(codes, lambda x, i: (i < KEPT) | (F.shiftright(F.get(codes, i - KEPT), BIN_SHIFT) != F.shiftright(x, BIN_SHIFT)))

        def bins(least: Column) -> Column:
            def one(b: Column) -> Column:
                own = F.filter(least, lambda x: F.shiftright(x, BIN_SHIFT) == b)
                ordered = F.sort_array(F.transform(own, lambda x: F.struct(x.bitwiseAND(F.lit(PLACE)).alias("place"), F.shiftright(x, PLACE_BITS).alias("code"))))
                return let(ordered, lambda o: F.when(F.size(o) > 0, F.xxhash64(o["code"])))

            return F.transform(F.sequence(F.lit(-BINS // 2), F.lit(BINS // 2 - 1)), one)

        return let(least, bins)

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    return let(let(let(words, runs), numbered), binned)


def fingerprint_text(bins: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits a bin, with a dash for an empty one."""
    return F.array_join(F.transform(bins, lambda h: F.coalesce(F.lpad(F.hex(h), 16, "0"), F.lit("-"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bins among those that either fingerprint fills; 1 if neither fills any."""
    both = F.zip_with(a, b, lambda x, y: F.when(x.isNull() & y.isNull(), F.lit(None)).otherwise(x.eqNullSafe(y).cast("int")))
    return let(F.filter(both, lambda e: e.isNotNull()), lambda e: F.when(F.size(e) == 0, F.lit(1.0)).otherwise(F.aggregate(e, F.lit(0), lambda n, x: n + x) / F.size(e)))


def id_ranges(docs: DataFrame, rows: int) -> Column:
    """Number of the range of ids that a row is in, in order; a range holds about ``rows`` rows.

    A few quantiles follow the density of the ids, and equal steps lie between them. A
    null id comes before all.
    """
    count = docs.count()
    cuts = sorted({int(c) for c in docs.approxQuantile("doc_id", [i / 32 for i in range(33)], 0.005)}) or [0]
    steps = max(1, -(-count // (rows * len(cuts))))
    edges = F.array(*[F.lit(c) for c in cuts])
    place = F.greatest(F.lit(1), F.size(F.filter(edges, lambda c: c <= F.col("doc_id"))))
    low = F.get(edges, place - 1).cast("double")
    width = F.coalesce(F.get(edges, place), F.lit(cuts[-1] + 1)) - low
    step = F.greatest(F.lit(0), F.least(F.lit(steps - 1), F.floor((F.col("doc_id") - low) / width * steps)))
    return F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(place.cast("bigint") * steps + step)


def with_range_ends(docs: DataFrame, rows: int = 4000) -> DataFrame:
    """Add ``range`` and ``end`` to rows ``(doc_id, text)``, and to each range a copy of the row that follows it.

    Ranges can then be ordered each by itself. The copy has ``end`` true. After the
    last range comes the first one.
    """
    ranged = docs.withColumn("range", id_ranges(docs, rows)).withColumn("end", F.lit(False))
    order = F.struct(F.col("doc_id").isNotNull().alias("known"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    first = ranged.groupBy("range").agg(F.min(order).alias("first"))
    # One narrow row per range, however long the texts are.
    follows = F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy()))
    ends = small_side(stored(first.select("range", "first", follows.alias("before")), "ranges"))
    copies = ranged.join(ends, "range").where(order == F.col("first")).select("doc_id", "text", F.col("before").alias("range"), F.lit(True).alias("end"))
    return ranged.unionByName(copies)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, with how alike they are.

    The edit replaces the second half of a text, by code points, with as much of the
    next document's beginning. ``near_edited`` is the likeness of the two
    fingerprints, ``near_next`` that to the next document's. A null text is empty;
    other columns are ignored.
    """
    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_range_ends(own).withColumn("bins", fingerprint(F.col("text")))
    order = Window.partitionBy("range").orderBy("end", F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    near = rows.withColumn("next", F.lead(F.struct("text", "bins")).over(order)).where("not end")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring(F.col("next.text"), F.lit(1), half))
    near = near.select("doc_id", F.length("text").cast("bigint").alias("n_chars"), "bins", F.col("next.bins").alias("next_bins"), edited.alias("edited"))
    near = near.select("*", fingerprint(F.col("edited")).alias("edited_bins"))
    return near.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("bins")).alias("fingerprint"),
        fingerprint_text(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        likeness(F.col("bins"), F.col("next_bins")).alias("near_next"),
    )
