"""Stored state across runs: decisions, answers, canon and caches.

State tables are read as they are and every run publishes a new snapshot
folder; a snapshot is never written over the one being read.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclotab.operators.resolve import latest

DECISION_KINDS = ("manufacturer", "country_fix")


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet folder (failing if it exists) and return
    the table read back, which also cuts the lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parts(df: DataFrame, path: str, column: str) -> DataFrame:
    """Like :func:`write_snapshot`, with a folder for each value of ``column``:
    who reads one value opens no other's files."""
    df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert_decisions(old: DataFrame, run: DataFrame) -> DataFrame:
    """Merge this run's decisions (kind, raw, label, method) into the stored
    state: per (kind, raw) of the old decision log its latest row, replaced by
    the run's decision when the run has one. Adds ``changed``."""
    prev = latest(old.where(F.col("kind").isin(*DECISION_KINDS)), ["kind", "raw"],
                  ["decided_at", "decision_id"], ["label", "method"])
    new = run.select("kind", "raw", "label", "method").withColumn("changed", F.lit(True))
    kept = prev.join(new.select("kind", "raw"), ["kind", "raw"], "left_anti").withColumn("changed", F.lit(False))
    return kept.select("kind", "raw", "label", "method", "changed").unionByName(new)


def decision_log(state: DataFrame, canon: DataFrame) -> DataFrame:
    """The decision log that a next run starts from: the merged decisions of
    :func:`upsert_decisions`, and ``canon`` (label) as its stored canon labels."""
    labels = canon.select(F.lit("canon").alias("kind"), F.col("label").alias("raw"), "label", F.lit("stored").alias("method"))
    return state.select("kind", "raw", "label", "method").unionByName(labels).select(
        F.xxhash64("kind", "raw").alias("decision_id"), "*", F.current_timestamp().alias("decided_at"))


def with_saved(base: DataFrame, state_dir: str | None, name: str) -> DataFrame:
    """``base`` and the rows that earlier runs saved under ``state_dir``."""
    if state_dir is None:
        return base
    try:
        return base.unionByName(base.sparkSession.read.schema(base.schema).parquet(os.path.join(state_dir, name)))
    except AnalysisException:  # no run has saved any yet
        return base


def save_rows(rows: DataFrame, state_dir: str, name: str) -> None:
    """Add stored ``rows`` to what runs have saved under ``state_dir``. Readers take
    one row per key, so a run that is repeated after a failure does no harm."""
    rows.write.mode("append").parquet(os.path.join(state_dir, name))


def snapshot_path(run_dir: str, name: str) -> str:
    return os.path.join(run_dir, name)
