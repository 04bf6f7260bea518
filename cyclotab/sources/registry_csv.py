"""Reading a registry exported as CSV files with Spark's CSV source.

All values stay strings (no type inference); quoted fields may hold commas,
doubled quotes and line breaks. Headers are mapped to the registry's column
names with the export alias lists, and the usual missing-value markers
become null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.sources.csv_exports import COLUMN_ALIASES, NULL_MARKERS, REGISTRY_COLUMNS


def map_headers(headers: list[str]) -> dict[int, str]:
    """Header position -> registry column, by the alias lists: a column maps
    the last header equal (trimmed, any case) to its first alias present."""
    keys = [h.strip().lstrip("﻿").strip().lower() for h in headers]
    out = {}
    for col, aliases in COLUMN_ALIASES:
        for alias in aliases:
            hits = [i for i, k in enumerate(keys) if k == alias]
            if hits:
                out[hits[-1]] = col
                break
    return out


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """The registry in CSV files under ``path`` with standard column names.

    Raises FileNotFoundError when nothing is there and ValueError, naming the
    columns found, when no header maps to the country column."""
    try:
        df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("inferSchema", False).option("encoding", "UTF-8").csv(path))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no registry CSV at {path}") from exc
    mapping = map_headers(df.columns)
    if "country" not in mapping.values():
        raise ValueError(f"registry CSV has no country column; columns: {df.columns}")
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    cols = []
    for name in REGISTRY_COLUMNS:
        pos = [i for i, c in mapping.items() if c == name]
        v = F.col(f"_c{pos[0]}") if pos else F.lit(None).cast("string")
        cols.append(F.when((v == "") | v.isin(*NULL_MARKERS), F.lit(None)).otherwise(v).alias(name))
    return positional.select(*cols)


