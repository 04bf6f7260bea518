"""Registry-wide cleaning steps: trimming, placeholder nulls and energy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclotab.functions.text import TEXT_COLUMNS, energy_number, null_if_sentinel, trim_ws
from cyclotab.session import spread


def trim_columns(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    """Trim Unicode white space at both ends of the listed columns that exist."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: trim_ws(F.col(c).cast("string")) for c in present})


def null_sentinels(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    """Null placeholder values ('', 'nan', 'none', 'unspecified', 'n/a', 'na')."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: null_if_sentinel(c) for c in present})


def with_energy(df: DataFrame, src: str = "energy_text", out: str = "energy_num") -> DataFrame:
    """Add the numeric energy; all null when the text column is absent."""
    if src in df.columns:
        return df.withColumn(out, energy_number(src))
    return df.withColumn(out, F.lit(None).cast("double"))


def prepared_registry(raw: DataFrame, energy: bool = True) -> DataFrame:
    """The registry after trimming and placeholder nulls, plus energy_num.

    Missing optional text columns are added as nulls so every later job sees
    the same schema.
    """
    df = raw
    for c in TEXT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    df = spread(df.select("row_id", *TEXT_COLUMNS))
    df = null_sentinels(df)
    return with_energy(df) if energy else df


def with_country_key(df: DataFrame) -> DataFrame:
    """Add the lower-cased country as the grouping key; drop null countries."""
    return df.where(F.col("country").isNotNull()).withColumn("country_key", F.lower("country"))
