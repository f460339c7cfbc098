"""A straightforward one-document-at-a-time snapshot parser.

Used only by the tests as a brute-force check of the Spark parser: it applies
the same rules with the Python standard library, one document at a time.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal

DATE_RE = re.compile(r"^(\d{1,2})\.(\d{1,2})\.(\d{4})$")
VALUE_RE = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
NOMINAL_RE = re.compile(r"^[+-]?\d+$")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _text(entry, tag):
    child = entry.find(tag)
    if child is None:
        return ""
    return (child.text or "").strip()


def parse(body):
    """Return (status, detail).

    status is one of 'no_body', 'blank', 'malformed', 'no_date', 'bad_date',
    'bad_number', 'repeated_code', 'out_of_range', 'no_entries', 'loaded'.
    For 'loaded', detail is (rate_date, entries, n_skipped) with entries as
    (pos, code, num_code, nominal, name, value). For entry-level rejections
    detail is (code, raw_value, raw_nominal).
    """
    if body is None:
        return "no_body", None
    if not body.strip():
        return "blank", None
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return "malformed", None
    date_s = root.get("Date")
    if not date_s:
        return "no_date", None
    m = DATE_RE.match(date_s)
    try:
        rate_date = dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1))) if m else None
    except ValueError:
        rate_date = None
    if rate_date is None:
        return "bad_date", None
    kept, skipped = [], 0
    for pos, entry in enumerate(root.findall("Valute"), start=1):
        code = _text(entry, "CharCode")
        if not code:
            skipped += 1
            continue
        kept.append((pos, code, _text(entry, "NumCode"), _text(entry, "Nominal"), _text(entry, "Name"), _text(entry, "Value")))
    for pos, code, num, nominal, name, value in kept:
        if not VALUE_RE.match(value) or not NOMINAL_RE.match(nominal):
            return "bad_number", (code, value, nominal)
    seen = set()
    for pos, code, num, nominal, name, value in kept:
        if code.upper() in seen:
            return "repeated_code", (code, value, nominal)
        seen.add(code.upper())
    out = []
    for pos, code, num, nominal, name, value in kept:
        v = Decimal(value).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
        n = int(nominal)
        if abs(v) >= Decimal(10) ** 12 or not (INT_MIN <= n <= INT_MAX):
            return "out_of_range", (code, value, nominal)
        out.append((pos, code.upper(), num, n, name, v))
    if not out:
        return "no_entries", None
    return "loaded", (rate_date, out, skipped)
