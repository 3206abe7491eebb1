"""Harvest jobs: the catalog's tables and text indexes carried from one harvest to the next."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opencatalog.operators import changes as ch
from opencatalog.operators import harvest as hv
from opencatalog.operators import history as hs
from opencatalog.operators.ranking import ranked_search
from opencatalog.operators.ranking import search_alerts as alerts
from opencatalog.plans.search import request_keys
from opencatalog.session import new_run_dir
from opencatalog.sources.state import State
from opencatalog.sources.tables import read_table, spread_rows

# 2026-07-01 UTC: the time of the earlier harvest that the report replays.
EARLIER = 1_782_864_000
# The year whose months the history of resources follows.
HISTORY_YEAR = 2026
REPORTED = ("blobs", "domains", "resources", "resource_columns", "column_postings")


def stored_catalog(spark: SparkSession, root: str, folder: str | None = None) -> State:
    """The current catalog state in ``folder``; without one, it is made from the catalog files and published there."""
    folder = folder or new_run_dir(spark, "catalog")
    state = State.current(spark, folder)
    return state if state.places else hv.harvest(hv.new_state(spark, folder), read_table(spark, root, "catalog_files"))


def _from_stored_files(spark: SparkSession, root: str, folder: str) -> State:
    """The state made from the files in ``blob_store``, published in ``folder``."""
    files = read_table(spark, root, "blob_store")
    dealt = spread_rows(files)
    # Several steps read the files: those that had to be dealt out are moved once.
    return hv.apply_blobs(hv.new_state(spark, folder), files if dealt is files else hv.kept(dealt, "stored_files")).publish()


def refreshed_catalog(spark: SparkSession, root: str, folder: str | None = None) -> State:
    """The state after a harvest of the catalog files that continues from the one in ``folder``, or from ``blob_store``."""
    folder = folder or new_run_dir(spark, "catalog")
    state = State.current(spark, folder)
    return hv.harvest(state if state.places else _from_stored_files(spark, root, folder), read_table(spark, root, "catalog_files"))


def catalog_harvest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the harvest as of ``EARLIER`` and today's, one on the tables of the other, and count what changed in each table.

    The states are published under ``out_dir`` (a fresh folder by default); a
    run with the same folder starts over from ``blob_store``, and its readers
    keep the last state until the first new one is complete.
    """
    files = read_table(spark, root, "catalog_files")
    folder = out_dir or new_run_dir(spark, "catalog")
    # Only the published state is seen by readers, so starting over takes nothing from them.
    state = _from_stored_files(spark, root, folder)
    rows = []
    for number, seen in enumerate((files.filter(F.col("mtime") < EARLIER), files), 1):
        before, state = state, hv.harvest(state, seen)
        with ThreadPoolExecutor(len(REPORTED)) as pool:
            rows += [(number, *astuple(d)) for d in pool.map(partial(hv.compare_states, before, state), REPORTED)]
    return spark.createDataFrame(rows, "harvest int, table_name string, inserted bigint, updated bigint, deleted bigint, rows bigint")


def ranked_dataset_search(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The most relevant datasets for every logged search, from the state stored in ``state_dir``.

    Without a stored state there, the catalog is harvested first.
    """
    state = stored_catalog(spark, root, state_dir)
    requests = request_keys(read_table(spark, root, "search_requests"))
    return ranked_search(requests, state.table("document_terms"), state.table("resources"))


def resource_changes(spark: SparkSession, root: str) -> DataFrame:
    """Datasets added, removed or changed since the stored files were harvested, with the fields that changed."""
    return ch.resource_changes(read_table(spark, root, "catalog_files"), spread_rows(read_table(spark, root, "blob_store")))


def harvest_completeness(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Portals of the directory whose resources are all, partly or not at all among the harvested files."""
    state = stored_catalog(spark, root, state_dir)
    return ch.harvest_completeness(read_table(spark, root, "portal_list"), state.table("envelopes"), state.table("rejects"))


def search_alerts(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """For every logged search, how many matching datasets have appeared since, and which came first."""
    state = stored_catalog(spark, root, state_dir)
    requests = request_keys(read_table(spark, root, "search_requests"))
    return alerts(requests, state.table("document_terms"), state.table("envelopes"))


def resource_history(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Every metadata version of each dataset with the months of ``HISTORY_YEAR`` in which it held.

    Month 0 is the state of ``blob_store``; the last month sees all files.  The
    history is kept in ``state_dir`` (a fresh folder by default), where a run
    goes on after the last month that was published.
    """
    folder = state_dir or new_run_dir(spark, "history")
    history = State.current(spark, folder)
    ends = [int(dt.datetime(HISTORY_YEAR, m, 1, tzinfo=dt.timezone.utc).timestamp()) for m in range(2, 13)]
    history = hs.record_history(
        history if history.places else hs.new_history(spark, folder),
        spread_rows(read_table(spark, root, "blob_store")), read_table(spark, root, "catalog_files"), [*ends, None],
    )
    return history.table("history").select(
        "resource_id", F.col("from_period").alias("from_month"), F.col("to_period").alias("to_month"), "domain", "name"
    )
