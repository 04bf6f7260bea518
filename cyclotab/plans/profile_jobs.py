"""Jobs over the raw registry (trimmed and placeholder-nulled, no name
resolution): rankings, per-country profiles and data quality.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cyclotab.operators import cleaning, profile
from cyclotab.sources.tables import read_table


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """registry_raw after trimming and placeholder nulls, with energy_num."""
    return cleaning.prepared_registry(read_table(spark, data_dir, "registry_raw"))


def trim_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "registry_raw")
    return cleaning.trim_columns(raw).select("row_id", *cleaning.TEXT_COLUMNS)


def null_sentinels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry(spark, data_dir).select("row_id", *cleaning.TEXT_COLUMNS)


def extract_energy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry(spark, data_dir).select("row_id", "energy_text", "energy_num")


def top_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_values(registry(spark, data_dir), "country", 25)


def top_manufacturers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_values(registry(spark, data_dir), "manufacturer", 15)


def energy_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.energy_by_value(registry(spark, data_dir), "country", 25)


def country_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.country_totals(registry(spark, data_dir))


def country_breakdowns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.country_breakdowns(registry(spark, data_dir))


def manufacturer_model_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.manufacturer_model_counts(registry(spark, data_dir))


def country_energy_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.country_energy_stats(registry(spark, data_dir))


def data_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.data_quality(registry(spark, data_dir))


def top_n_per_country_job(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    reg = registry(spark, data_dir)
    return profile.top_n_per_country(
        profile.country_breakdowns(reg), profile.manufacturer_model_counts(reg), n)


def top_facility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.top_facility(profile.country_breakdowns(
        registry(spark, data_dir), dims=("facility",)))


def top_facility_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = registry(spark, data_dir)
    top = profile.top_facility(profile.country_breakdowns(reg, dims=("facility",)))
    return profile.top_facility_profile(reg, top)


def facility_examples_job(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = registry(spark, data_dir)
    top = profile.top_facility(profile.country_breakdowns(reg, dims=("facility",)))
    return profile.facility_examples(reg, top)


def country_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.country_summary(registry(spark, data_dir))


def approx_energy_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_energy_stats(registry(spark, data_dir))


def approx_country_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_country_totals(registry(spark, data_dir))

