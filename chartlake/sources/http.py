"""Fetching pages: a URL table in, a page table out, one row per URL whatever happens.

The manifest is a DataFrame of URLs; ``fetch_pages`` spreads it over ``partitions`` tasks
(which bounds the number of concurrent requests) and each task calls a transport per
URL. A transport is any picklable callable ``url -> (status, body, error)``; the default
one uses the standard library with TLS verification and a timeout. A connection failure
becomes status 0 with the error text, so nothing is skipped silently; rejects are then a
filter (``status != 200 or error is not null``).

Fetching is a side effect and Spark may re-run a task, so callers land the result (write
it) before any other action reads it.
"""

from __future__ import annotations

import datetime as dt
import ssl
import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Year-list page names: a decade page for years divisible by 10, a year page otherwise.
DECADE_PAGE = "da{year}.htm"
YEAR_PAGE = "ay{year}.htm"
FIRST_YEAR, LAST_YEAR = 1950, 2023


def url_manifest(spark: SparkSession, base_url: str, first_year: int = FIRST_YEAR,
                 last_year: int = LAST_YEAR) -> DataFrame:
    """``page_ord, list_year, url``: one year-list page per year; ``page_ord`` is the year."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").alias("page_ord"))
    base = base_url.rstrip("/") + "/"
    url = F.when(F.col("page_ord") % 10 == 0, F.format_string(base + DECADE_PAGE.replace("{year}", "%d"),
                                                                 F.col("page_ord"))) \
        .otherwise(F.format_string(base + YEAR_PAGE.replace("{year}", "%d"), F.col("page_ord")))
    return years.select("page_ord", F.col("page_ord").cast("int").alias("list_year"), url.alias("url"))


@cache
def _tls() -> ssl.SSLContext:
    """The TLS settings of this process; reading the trusted certificates takes longer than many a request."""
    return ssl.create_default_context()


class HttpTransport:
    """GET over HTTP(S) with certificate verification and a timeout."""

    def __init__(self, timeout: float = 30.0, user_agent: str = "chartlake/1"):
        self.timeout = timeout
        self.user_agent = user_agent

    def __call__(self, url: str) -> tuple[int, str | None, str | None]:
        if not url.lower().startswith(("http://", "https://")):
            return 0, None, f"not an HTTP address: {url}"
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout, context=_tls()) as resp:
                body = resp.read().decode(resp.headers.get_content_charset() or "utf-8", errors="replace")
                return resp.status, body, None
        except urllib.error.HTTPError as err:
            try:
                body = err.read().decode("utf-8", errors="replace") if err.fp else None
            except Exception:
                body = None  # the status alone says what happened
            return err.code, body, None
        except Exception as err:
            return 0, None, f"{type(err).__name__}: {err}"


PAGE_DDL = ("page_id long, run_id string, url string, list_year int, status int, html string, "
            "error string, fetched_at timestamp")


def fetch_pages(manifest: DataFrame, run_id: str, transport=None, partitions: int = 8,
                id_col: str = "page_ord", per_task_concurrency: int = 4) -> DataFrame:
    """Fetch every manifest URL into ``page_id, run_id, url, list_year, status, html, error, fetched_at``.

    Requests are network-bound, so each task keeps up to ``per_task_concurrency`` of them in
    flight; at most ``partitions * per_task_concurrency`` requests run at once in the job.
    """
    transport = transport or HttpTransport()
    cols = [id_col, "url", "list_year" if "list_year" in manifest.columns else F.lit(None).cast("int").alias("list_year")]
    src = manifest.select(*cols).repartition(partitions)

    def fetch_one(url: str):
        try:
            status, body, error = transport(url)
        except Exception as err:
            status, body, error = 0, None, f"{type(err).__name__}: {err}"
        return int(status), body, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(max_workers=max(1, per_task_concurrency)) as pool:
            for batch in batches:
                recs = list(batch.itertuples(index=False))
                if not recs:
                    continue
                results = pool.map(fetch_one, [r.url for r in recs])
                rows = [(int(getattr(r, id_col)), run_id, r.url, r.list_year, status, body, error, fetched_at)
                        for r, (status, body, error, fetched_at) in zip(recs, results)]
                yield pd.DataFrame(rows, columns=["page_id", "run_id", "url", "list_year", "status", "html",
                                                  "error", "fetched_at"])

    return src.mapInPandas(run, PAGE_DDL)
