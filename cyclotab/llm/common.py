"""Helpers shared by the corpus operators: reading tables and cutting lineage."""

from __future__ import annotations

import ctypes
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.session import checkpoint_root, ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, read by Spark from any file system it knows."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder below the checkpoint folder that the cluster shares."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to shared storage and read back, so that later steps
    neither compute it again nor depend on the executors that made it."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The fixed quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly over the whole range (a bijection)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def give_back_memory() -> None:
    """Return freed memory to the system, where its C library can. Spark keeps a
    Python worker after its task, with all the memory that it still holds."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)
