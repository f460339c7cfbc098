"""Fetching snapshot documents from the publishing feeds.

One fetch per source and logical date, however often the date was requested: the
feed address with ``get_xml=1`` and ``date=`` the logical date written in the source's
own date pattern. Fetches are spread over ``concurrency`` tasks, each doing its
share with a transport: a callable ``(url, timeout) -> (http_status, body,
error)`` whose body is bytes. The default transport speaks HTTP; ``FolderTransport``
serves a mirror folder of previously landed bodies, which is how recovery and tests run
without a network. Bodies stay as they came, in the encoding that their XML declares,
and are to be written to a landing table before anything parses them, so a recomputed
task never refetches a parsed document.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str, float], tuple]
#: Fetched bodies that a task holds at a time.
BODIES_AT_ONCE = 100

FETCHED_SCHEMA = (
    "request_id bigint, source_id bigint, request_date date, url string, fetched_at timestamp, "
    "http_status int, fetch_error string, body binary"
)


def http_transport(url: str, timeout: float) -> tuple:
    """GET ``url``; a transport or HTTP error is reported, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read(), None
    except urllib.error.HTTPError as e:
        return e.code, None, f"HTTP {e.code}: {e.reason}"
    except (urllib.error.URLError, TimeoutError, OSError) as e:
        return None, None, f"{type(e).__name__}: {e}"


def mirror_name(url: str) -> str:
    """File name of ``url`` in a mirror folder."""
    return hashlib.sha256(url.encode("utf-8")).hexdigest() + ".xml"


class FolderTransport:
    """Serve feed requests from a mirror folder holding one file per URL (see ``mirror_name``)."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, url: str, timeout: float) -> tuple:
        path = os.path.join(self.root, mirror_name(url))
        if not os.path.exists(path):
            return 404, None, "HTTP 404: Not Found"
        with open(path, "rb") as fh:
            return 200, fh.read(), None


def request_url(feed_url: Column, logical_date: Column, date_pattern: Column) -> Column:
    """The feed address for one logical date, the date written in the source's pattern."""
    day = F.when(date_pattern == F.lit("d.M.yyyy"), F.date_format(logical_date, "d.M.yyyy")).otherwise(
        F.date_format(logical_date, "dd.MM.yyyy")
    )
    sep = F.when(feed_url.contains("?"), F.lit("&")).otherwise(F.lit("?"))
    return F.concat(feed_url, sep, F.lit("get_xml=1&date="), day)


def fetch_snapshots(
    requests: DataFrame,
    sources: DataFrame,
    transport: Transport = http_transport,
    concurrency: int = 8,
    timeout: float = 30.0,
    retries: int = 2,
) -> DataFrame:
    """Fetch one document per source and logical date of ``requests``; returns a row for each.

    ``requests`` needs ``request_id, source_id, logical_date``; the first request of a date
    gives the row its id. ``sources`` gives ``feed_url`` and ``date_pattern``. A failed
    attempt is retried ``retries`` times; the last outcome is kept. A source without a feed
    address gets an error and no body.
    """
    feeds = sources.select("source_id", "feed_url", "date_pattern")
    dates = requests.groupBy("source_id", "logical_date").agg(F.min("request_id").alias("request_id"))
    todo = dates.join(feeds, "source_id", "left").select(
        "request_id",
        "source_id",
        F.col("logical_date").alias("request_date"),
        request_url(F.col("feed_url"), F.col("logical_date"), F.col("date_pattern")).alias("url"),
    )

    def fetch_one(row) -> tuple:
        status, body, error = None, None, "no feed address"
        if row.url is not None:
            for _ in range(retries + 1):
                status, body, error = transport(row.url, timeout)
                if error is None:
                    break
        return row.request_id, row.source_id, row.request_date, row.url, dt.datetime.now(dt.timezone.utc), status, error, body

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [f.split()[0] for f in FETCHED_SCHEMA.split(", ")]
        for pdf in batches:
            # Bodies are passed on before the next ones are fetched, so only a few are held at a time.
            for at in range(0, len(pdf), BODIES_AT_ONCE):
                yield pd.DataFrame([fetch_one(r) for r in pdf[at : at + BODIES_AT_ONCE].itertuples(index=False)], columns=columns)

    return todo.repartition(concurrency, "request_id").mapInPandas(fetch, FETCHED_SCHEMA)
