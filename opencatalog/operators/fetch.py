"""Downloading planned URLs in parallel.

Planned requests (url, target_path) are de-duplicated, spread over tasks by
a hash of the URL, and fetched inside ``mapInPandas`` with the standard
library; each URL gives one row with its content or its error.  The result
should be written once (see the fetch job) so that recomputing the lineage
never fetches a URL again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, target_path string, status int, content binary, error string, seconds double"


def _fetch_one(url: str, timeout: float) -> tuple[int | None, bytes | None, str | None]:
    try:
        req = urllib.request.Request(url, headers={"User-Agent": "opencatalog-fetch"})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return getattr(resp, "status", 200), resp.read(), None
    except urllib.error.HTTPError as e:
        return e.code, None, f"HTTP {e.code}"
    except Exception as e:  # every failure becomes a recorded error, never a failed task
        return None, None, f"{type(e).__name__}: {e}"


def _fetch_batches(timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One row at a time: a task holds no more than one download.
        for batch in batches:
            for url, target in zip(batch["url"], batch["target_path"]):
                t0 = time.perf_counter()
                status, content, error = _fetch_one(url, timeout)
                row = (url, target, status, content, error, time.perf_counter() - t0)
                yield pd.DataFrame([row], columns=["url", "target_path", "status", "content", "error", "seconds"])

    return run


def fetch_urls(plan: DataFrame, partitions: int | None = None, timeout: float = 10.0) -> DataFrame:
    """Fetch each distinct planned URL once: (url, target_path, status, content, error, seconds).

    Downloads are spread over ``partitions`` tasks, by default one per task slot.
    """
    distinct = plan.groupBy("url").agg(F.min("target_path").alias("target_path"))
    spread = distinct.repartition(partitions or plan.sparkSession.sparkContext.defaultParallelism, "url")
    return spread.mapInPandas(_fetch_batches(timeout), FETCH_SCHEMA)
