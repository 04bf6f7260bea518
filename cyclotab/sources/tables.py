"""Reading the registry's stored tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cyclotab.session import ship_package

TABLES = (
    "registry_raw", "list_pages", "registry_exports", "api_responses",
    "fetched_pages", "geocodes", "decisions", "resolver_answers", "blurbs",
    "density_grid", "country_aliases", "boundaries",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table. Column pruning and filters reach the Parquet scan.
    The package is shipped to the executors on first use."""
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, name))
