"""Landed XML snapshots: one document per fetched day and source.

A document has a root (usually ``Rates``) with a ``Date`` attribute and repeated
``Valute`` children holding ``NumCode``, ``CharCode``, ``Nominal``, ``Name`` and
``Value``. Reading is split in two:

* ``read_xml`` is the only Python step. A UDF over Arrow batches runs the
  standard library's expat-based parser over each body and returns the raw
  texts: whether the body is missing, blank or not well-formed, the ``Date``
  attribute, and the trimmed text of the first ``NumCode``, ``CharCode``,
  ``Nominal``, ``Name`` and ``Value`` child of every direct ``Valute`` child
  (``''`` when absent), with its position. Entities and CDATA are decoded here.
* ``classify`` applies every validation rule with built-in column expressions
  on the document's own row (higher-order functions over its entry array), so
  parsing never shuffles: documents are checked wherever they were read.

Rules, in order: a null or white-space body gives nothing; a body that is not
well-formed XML is rejected; a root without ``Date`` (or with ``Date=""``)
gives nothing; a ``Date`` that is not a real ``D.M.YYYY`` day rejects the
document. Entries with a blank code are skipped. Then the first kept entry
with a ``Value`` that is not a decimal number (exponent allowed, no comma) or a
``Nominal`` that is not an integer rejects the document, then a code repeated
within the document, then a value of 10^12 or more in magnitude or a nominal
outside the 32-bit range.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

ENTRY_FIELDS = ["num_code", "code", "nominal", "name", "value"]
#: Documents whose entries are held as Python objects at a time.
DOCS_AT_ONCE = 100
_TAGS = {"num_code": "NumCode", "code": "CharCode", "nominal": "Nominal", "name": "Name", "value": "Value"}

RAW_XML_TYPE = StructType(
    [
        StructField("kind", StringType()),
        StructField("date_text", StringType()),
        StructField(
            "entries",
            ArrayType(
                StructType([StructField("pos", IntegerType())] + [StructField(f, StringType()) for f in ENTRY_FIELDS])
            ),
        ),
    ]
)
#: The same type for Arrow.
ARROW_XML_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "date_text": pa.string(),
        "entries": pa.list_(pa.struct({"pos": pa.int32(), **dict.fromkeys(ENTRY_FIELDS, pa.string())})),
    }
)


def _first_text(entry: ET.Element, tag: str) -> str:
    # The text directly inside the first child of that name, all surrounding white space removed.
    return (entry.findtext(tag) or "").strip()


def _read_one(body: str | bytes | None):
    if body is None:
        return {"kind": "no_body", "date_text": None, "entries": []}
    if not body.strip():
        return {"kind": "blank", "date_text": None, "entries": []}
    try:
        root = ET.fromstring(body)
    except (ET.ParseError, LookupError, ValueError):  # also an encoding nobody knows
        return {"kind": "malformed", "date_text": None, "entries": []}
    entries = [
        {"pos": pos, **{f: _first_text(child, _TAGS[f]) for f in ENTRY_FIELDS}}
        for pos, child in enumerate((c for c in root if c.tag == "Valute"), start=1)
    ]
    return {"kind": "xml", "date_text": root.get("Date"), "entries": entries}


def _read_some(bodies: pa.Array) -> pa.Array:
    docs = [_read_one(b) for b in bodies.to_pylist()]
    return pa.array(docs, ARROW_XML_TYPE)


@arrow_udf(RAW_XML_TYPE)
def _read_xml_udf(bodies: pa.Array) -> pa.Array:
    # As Python objects, entries take many times their size; only those of a few documents exist at once.
    parts = [_read_some(bodies.slice(at, DOCS_AT_ONCE)) for at in range(0, max(len(bodies), 1), DOCS_AT_ONCE)]
    return pa.concat_arrays(parts)


# Declared nondeterministic so the optimizer never copies the call into a
# pushed-down filter: every body is parsed exactly once per plan.
_read_xml_once = _read_xml_udf.asNondeterministic()


def read_xml(body: Column | str) -> Column:
    """Raw texts of one XML snapshot body, as a struct (see ``RAW_XML_TYPE``)."""
    return _read_xml_once(F.col(body) if isinstance(body, str) else body)


DATE_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
VALUE_LIMIT = 10**12
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

REJECT_REASONS = ["malformed", "bad_date", "bad_number", "repeated_code", "out_of_range"]
EMPTY_REASONS = ["no_body", "blank", "no_date", "no_entries"]


def _annotate(kept: Column, codes: Column) -> Column:
    """Each kept entry with its upper-cased code, parsed numbers and the rules it breaks."""

    def one(e: Column, i: Column) -> Column:
        value = e["value"].try_cast("decimal(38,6)")
        nominal = e["nominal"].try_cast("bigint")
        bad = ~(e["value"].rlike(DECIMAL_PATTERN) & e["nominal"].rlike(INTEGER_PATTERN))
        repeated = F.array_position(codes, F.upper(e["code"])) < (i + 1)
        out_of_range = (
            value.isNull()
            | (F.abs(value) >= F.lit(VALUE_LIMIT))
            | nominal.isNull()
            | (nominal < F.lit(INT_MIN))
            | (nominal > F.lit(INT_MAX))
        )
        return F.struct(
            e["pos"].alias("pos"),
            e["code"].alias("code"),
            F.upper(e["code"]).alias("char_code"),
            e["num_code"].alias("num_code"),
            e["nominal"].alias("raw_nominal"),
            e["name"].alias("name"),
            e["value"].alias("raw_value"),
            bad.alias("bad"),
            repeated.alias("repeated"),
            out_of_range.alias("out_of_range"),
            value.try_cast("decimal(18,6)").alias("_value"),
            nominal.alias("_nominal"),
        )

    return F.transform(kept, one)


def classify(docs: DataFrame, body: str = "body") -> DataFrame:
    """Every document with its parse status, date, kept entries and first offending entry.

    Adds ``status`` (one of ``no_body``, ``blank``, ``malformed``, ``no_date``,
    ``bad_date``, ``bad_number``, ``repeated_code``, ``out_of_range``,
    ``no_entries``, ``loaded``), ``rate_date``, ``n_entries`` (direct ``Valute``
    children), ``kept`` (annotated entries with a non-blank code, in document
    order) and ``offender`` (the entry behind an entry-level rejection). The
    body column itself is dropped.
    """
    raw = docs.withColumn("_x", read_xml(body)).drop(body)
    date_text = F.col("_x.date_text")
    parsed_date = F.when(date_text.rlike(DATE_PATTERN), F.try_to_date(date_text, "d.M.yyyy"))
    kept = F.filter(F.col("_x.entries"), lambda e: e["code"] != F.lit(""))
    codes = F.transform(F.col("_kept_raw"), lambda e: F.upper(e["code"]))
    staged = (
        raw.withColumn("_kept_raw", kept)
        .withColumn("kept", _annotate(F.col("_kept_raw"), codes))
        .withColumn("rate_date", parsed_date)
    )

    def first(flag: str) -> Column:
        return F.get(F.filter(F.col("kept"), lambda e: e[flag]), 0)

    kind = F.col("_x.kind")
    status = (
        F.when(kind != F.lit("xml"), kind)
        .when(date_text.isNull() | (date_text == F.lit("")), F.lit("no_date"))
        .when(F.col("rate_date").isNull(), F.lit("bad_date"))
        .when(F.exists("kept", lambda e: e["bad"]), F.lit("bad_number"))
        .when(F.exists("kept", lambda e: e["repeated"]), F.lit("repeated_code"))
        .when(F.exists("kept", lambda e: e["out_of_range"]), F.lit("out_of_range"))
        .when(F.size("kept") == 0, F.lit("no_entries"))
        .otherwise(F.lit("loaded"))
    )
    offender = (
        F.when(F.col("status") == "bad_number", first("bad"))
        .when(F.col("status") == "repeated_code", first("repeated"))
        .when(F.col("status") == "out_of_range", first("out_of_range"))
    )
    out = (
        staged.withColumn("status", status)
        .withColumn("n_entries", F.size(F.col("_x.entries")).cast("bigint"))
        .withColumn("offender", offender)
        .withColumn(
            "rate_date",
            F.when(F.col("status").isin("no_body", "blank", "malformed", "no_date", "bad_date"), F.lit(None))
            .otherwise(F.col("rate_date"))
            .cast("date"),
        )
        .drop("_x", "_kept_raw")
    )
    # A filter on the result stays above this step, so the rules run once per document.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def entries(classified: DataFrame, doc_columns: list[str]) -> DataFrame:
    """One typed row per kept entry of every accepted document, with ``doc_columns`` carried along."""
    return (
        classified.where(F.col("status") == "loaded")
        .select(*doc_columns, "rate_date", F.explode("kept").alias("e"))
        .select(
            *doc_columns,
            F.col("e.pos").cast("int").alias("pos"),
            "rate_date",
            F.col("e.char_code").alias("char_code"),
            F.col("e.num_code").alias("num_code"),
            F.col("e._nominal").cast("int").alias("nominal"),
            F.col("e.name").alias("name"),
            F.col("e._value").alias("value"),
        )
    )
