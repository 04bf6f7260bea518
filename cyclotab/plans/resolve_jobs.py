"""Manufacturer name resolution jobs over the registry and the stored state
(decisions, resolver answers). Each is a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.functions.text import clean_label
from cyclotab.operators import names as N
from cyclotab.operators import resolve as RS
from cyclotab.operators.similarity import best_score_any
from cyclotab.plans.profile_jobs import registry
from cyclotab.session import bounded_broadcast
from cyclotab.sources.tables import read_table


def _state(spark, data_dir):
    return read_table(spark, data_dir, "decisions"), read_table(spark, data_dir, "resolver_answers")


def name_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.name_keys(read_table(spark, data_dir, "registry_raw"))


def alias_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.alias_rules(N.name_keys(read_table(spark, data_dir, "registry_raw")))


def distinct_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.distinct_names(registry(spark, data_dir))


def canon_union_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.canon_union(read_table(spark, data_dir, "decisions"))


def canon_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.Canon(read_table(spark, data_dir, "decisions")).clusters


def canon_representative_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RS.Canon(read_table(spark, data_dir, "decisions")).rep_map


def fuzzy_best_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best canon label per distinct name, with the best score however low;
    the match is kept when the score reaches the threshold."""
    decisions = read_table(spark, data_dir, "decisions")
    canon = RS.Canon(decisions)
    names = N.name_counts(registry(spark, data_dir)).select("name")
    keyed = N.with_keys(names, "name", label="_l", cleaned=True).select("name", "tks")
    labels = canon.labels.select(F.col("label").alias("_lab"), "tks")
    best = best_score_any(keyed.where(F.col("tks") != ""), "name", "tks", labels, "_lab", "tks", N.MATCH_THRESHOLD)
    return (names.join(best, "name", "left")
            .select("name",
                    F.when(F.col("score") >= N.MATCH_THRESHOLD, F.col("_lab")).alias("match"),
                    "score"))


def _renamed_names(spark, data_dir, canon):
    names = N.name_counts(registry(spark, data_dir)).select("name")
    return canon.rename(names.withColumn("rn", F.col("name")), "rn")


def validate_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions, answers = _state(spark, data_dir)
    canon = RS.Canon(decisions)
    out = RS.validate_answers(_renamed_names(spark, data_dir, canon), answers, canon)
    return out.select("name", "answer", "result", "outcome")


def resolve_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions, answers = _state(spark, data_dir)
    names = N.name_counts(registry(spark, data_dir))
    return RS.resolve_names(names, decisions, answers, grow=False).select("name", "label", "method")


def grow_canon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions, answers = _state(spark, data_dir)
    names = N.distinct_names(registry(spark, data_dir))
    grown = RS.grown_canon(names.select("name"), decisions, answers)
    ords = names.select(F.col("name").alias("added_by"), F.col("ord").alias("added_ord"))
    return grown.join(ords, "added_by", "left").select("label", "added_by", "added_ord")


def map_manufacturers(reg: DataFrame, mapping: DataFrame) -> DataFrame:
    """Registry rows with manufacturer mapped to its label and the value
    before mapping kept as manufacturer_raw. A value that cleans to empty
    maps to the empty string; null stays null."""
    # One row per distinct name: broadcast after a size check, so a spelling
    # shared by a large share of the rows never lands on one task.
    m = bounded_broadcast(mapping.select(F.col("name").alias("_name"), F.col("label").alias("_label")))
    keyed = reg.withColumn("manufacturer_raw", F.col("manufacturer")) \
        .withColumn("_name", clean_label("manufacturer_raw"))
    return (keyed.join(m, "_name", "left")
            .withColumn("manufacturer", F.when(F.col("manufacturer_raw").isNull(), F.lit(None))
                        .when(F.col("_name") == "", F.lit(""))
                        .otherwise(F.coalesce("_label", "_name")))
            .drop("_name", "_label"))


def apply_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decisions, answers = _state(spark, data_dir)
    reg = registry(spark, data_dir)
    mapping = RS.resolve_names(N.name_counts(reg), decisions, answers, grow=False)
    return map_manufacturers(reg, mapping).select("row_id", "manufacturer_raw", "manufacturer")
