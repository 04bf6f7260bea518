"""Cleaning jobs: canonical countries with ISO3, canonical manufacturers with a
raw backup, numeric energy, and the rankings and audits over the clean
registry. Jobs that publish state write new snapshot folders under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.functions.text import clean_label
from cyclotab.operators import cleaning
from cyclotab.operators import countries as C
from cyclotab.operators import names as N
from cyclotab.operators import profile
from cyclotab.operators import resolve as RS
from cyclotab.operators import state as ST
from cyclotab.plans.profile_jobs import registry
from cyclotab.plans.resolve_jobs import map_manufacturers
from cyclotab.session import bounded_broadcast, cut_lineage, new_run_dir
from cyclotab.sources.registry_csv import read_registry_csv
from cyclotab.sources.tables import read_table

CLEAN_COLUMNS = ("row_id", "country", "city", "facility", "manufacturer", "model", "energy_text",
                 "country_iso3", "manufacturer_raw", "energy_num")


class Inputs:
    """The stored tables one cleaning run reads, with what earlier runs saved under ``state_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str | None = None):
        raw = read_table(spark, data_dir, "registry_raw")
        if "country" not in raw.columns:
            raise ValueError(f"registry has no country column; columns: {raw.columns}")
        self.registry = registry(spark, data_dir)
        self.aliases = read_table(spark, data_dir, "country_aliases")
        self.decisions = ST.with_saved(read_table(spark, data_dir, "decisions"), state_dir, "decisions")
        self.answers = ST.with_saved(read_table(spark, data_dir, "resolver_answers"), state_dir, "resolver_answers")


def canonicalize_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return C.canonicalize_countries(i.registry, i.aliases)


def country_fallback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return C.country_fallback(C.canonicalize_countries(i.registry, i.aliases), i.aliases, i.decisions, i.answers)


def country_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return C.country_mapping(i.registry, i.aliases, i.decisions, i.answers)


def _apply_countries(reg: DataFrame, mapping: DataFrame) -> DataFrame:
    # One row per distinct country value: broadcast after a size check, so a
    # country holding a large share of the rows never lands on one task.
    m = bounded_broadcast(cut_lineage(mapping.select(F.col("raw").alias("_raw"), F.col("label").alias("_label"),
                                                     F.col("iso3").alias("_iso3"))))
    return (reg.join(m, reg["country"] == m["_raw"], "left")
            .withColumn("country", F.col("_label")).withColumn("country_iso3", F.col("_iso3"))
            .drop("_raw", "_label", "_iso3"))


def country_iso3_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    mapping = C.country_mapping(i.registry, i.aliases, i.decisions, i.answers)
    return _apply_countries(i.registry, mapping).select("row_id", "country", "country_iso3")


def with_countries(i: Inputs) -> DataFrame:
    """The registry with canonical countries and their ISO3 codes."""
    return _apply_countries(i.registry, C.country_mapping(i.registry, i.aliases, i.decisions, i.answers))


def clean_registry_frame(i: Inputs, name_mapping: DataFrame | None = None) -> DataFrame:
    """The clean registry: countries and manufacturers canonical, energy numeric."""
    if name_mapping is None:
        name_mapping = RS.resolve_names(N.name_counts(i.registry), i.decisions, i.answers, grow=False)
    reg = map_manufacturers(with_countries(i), name_mapping)
    return reg.select(*CLEAN_COLUMNS)


def clean_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_registry_frame(Inputs(spark, data_dir))


def run_decisions(i: Inputs, name_mapping: DataFrame) -> DataFrame:
    """This run's decisions: resolved names and country fallbacks not taken
    from stored state (kind, raw, label, method)."""
    names = (name_mapping.where(F.col("method") != "stored")
             .select(F.lit("manufacturer").alias("kind"), F.col("name").alias("raw"), "label", "method"))
    fb = C.country_fallback(C.canonicalize_countries(i.registry, i.aliases), i.aliases, i.decisions, i.answers)
    fixes = (fb.where(F.col("method") != "stored")
             .select(F.lit("country_fix").alias("kind"), "raw", "label",
                     F.when(F.col("method") == "raw", F.lit("identity")).otherwise(F.col("method")).alias("method")))
    return names.unionByName(fixes)


def _ask_open_names(i: Inputs, ask: Callable[[str, str], str], state_dir: str) -> None:
    """Ask the resolver for every open name without a stored answer and save what it says before use."""
    from cyclotab.operators.resolver import ask_resolver, open_names

    misses = open_names(i.registry, i.aliases, i.decisions).join(i.answers, ["kind", "raw"], "left_anti")
    new = ST.write_snapshot(
        ask_resolver(misses, i.answers, ask).select(
            F.xxhash64("kind", "raw").alias("answer_id"), "kind", "raw", "answer",
            F.current_timestamp().alias("answered_at")),
        ST.snapshot_path(new_run_dir(misses.sparkSession, "asked"), "answers"))
    ST.save_rows(new, state_dir, "resolver_answers")
    i.answers = i.answers.unionByName(new)


def clean_registry_job(spark: SparkSession, data_dir: str, ask: Callable[[str, str], str] | None = None,
                       state_dir: str | None = None) -> DataFrame:
    """Clean the registry, publish it and the updated decision state, and
    return the published clean table.

    ``ask`` is a resolver taking (kind, name), called once for each name that
    nothing else settles. Its answers are kept in ``state_dir``, where the next
    run finds them; without one they are kept for this run alone."""
    i = Inputs(spark, data_dir, state_dir)
    if ask is not None:
        _ask_open_names(i, ask, state_dir or new_run_dir(spark, "clean-state"))
    name_mapping = RS.resolve_names(N.name_counts(i.registry), i.decisions, i.answers, grow=False)
    run_dir = new_run_dir(spark, "clean-registry")
    ST.write_snapshot(ST.upsert_decisions(i.decisions, run_decisions(i, name_mapping)),
                      ST.snapshot_path(run_dir, "decisions"))
    return ST.write_snapshot(clean_registry_frame(i, name_mapping), ST.snapshot_path(run_dir, "registry_clean"))


def clean_saved_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the raw registry as CSV and rebuild the clean registry from the saved files."""
    from cyclotab.plans.ingest_jobs import save_raw_csv

    path = ST.snapshot_path(new_run_dir(spark, "saved-csv"), "registry_raw_csv")
    save_raw_csv(read_table(spark, data_dir, "registry_raw"), path)
    return clean_from_csv(spark, data_dir, path)


def clean_from_csv(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The clean registry of the CSV files under ``path``, published and read back.
    Fails, naming the path, when nothing is there, and without a country column."""
    i = Inputs(spark, data_dir)
    i.registry = cleaning.prepared_registry(read_registry_csv(spark, path).withColumn("row_id", F.lit(None).cast("long")))
    clean = clean_registry_frame(i).drop("row_id")
    return ST.write_snapshot(clean, ST.snapshot_path(new_run_dir(spark, "clean-saved"), "registry_clean"))


def canon_group_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate canon labels with the registry rows that each member
    names itself and that all names resolved to the representative have."""
    i = Inputs(spark, data_dir)
    canon = RS.Canon(i.decisions)
    names = N.name_counts(i.registry)
    mapping = RS.resolve_names(names, i.decisions, i.answers, canon=canon)
    members = canon.clusters.join(canon.rep_map, "label").join(names.withColumnRenamed("name", "label"), "label", "left")
    groups = members.groupBy("leader", "representative").agg(F.array_sort(F.collect_list(
        F.struct("label", F.coalesce("n", F.lit(0)).cast("long").alias("rows")))).alias("members"))
    label_rows = mapping.join(names, "name").groupBy(F.col("label").alias("representative")).agg(
        F.sum("n").alias("label_rows"))
    return groups.join(label_rows, "representative", "left").select(
        "leader", "representative", "members", F.coalesce("label_rows", F.lit(0)).alias("label_rows"))


def decision_state_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    name_mapping = RS.resolve_names(N.name_counts(i.registry), i.decisions, i.answers, grow=False)
    state = ST.upsert_decisions(i.decisions, run_decisions(i, name_mapping))
    run_dir = new_run_dir(spark, "decision-state")
    return ST.write_snapshot(state, ST.snapshot_path(run_dir, "decisions"))


def canonicalize_manufacturers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every distinct manufacturer with canon growth on; publish the
    new canon, the upserted decisions and the mapped registry; return the
    name mapping (name, label, method)."""
    i = Inputs(spark, data_dir)
    names = N.name_counts(i.registry)
    growth = RS.Growth(names, i.decisions, i.answers)
    mapping = RS.resolve_names(names, i.decisions, i.answers, grow=True, growth=growth)
    mapping = ST.write_snapshot(mapping.select("name", "label", "method"),
                                ST.snapshot_path(new_run_dir(spark, "name-mapping"), "mapping"))
    run_dir = new_run_dir(spark, "canonicalize-manufacturers")
    ST.write_snapshot(growth.labels(), ST.snapshot_path(run_dir, "canon"))
    settled = (mapping.where(F.col("method").isin("rule", "fuzzy"))
               .select(F.lit("manufacturer").alias("kind"), F.col("name").alias("raw"), "label", "method"))
    ST.write_snapshot(ST.upsert_decisions(i.decisions, settled), ST.snapshot_path(run_dir, "decisions"))
    ST.write_snapshot(map_manufacturers(i.registry, mapping), ST.snapshot_path(run_dir, "registry_mapped"))
    return mapping


def resolve_misses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names rules, fuzzy match and stored state leave open, with the answer
    of the resolver (here: the stored answers), recorded before use."""
    from cyclotab.operators.resolver import ask_resolver, open_names

    i = Inputs(spark, data_dir)
    misses = open_names(i.registry, i.aliases, i.decisions)
    answers = ask_resolver(misses, i.answers)
    run_dir = new_run_dir(spark, "resolver-answers")
    return ST.write_snapshot(answers, ST.snapshot_path(run_dir, "answers"))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    from cyclotab.plans.enrich_jobs import clean_table

    return clean_table(spark, data_dir)


def top_countries_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    top = profile.top_values(clean, "country", 25)
    iso = clean.where(F.col("country").isNotNull()).groupBy("country").agg(F.first("country_iso3", True).alias("country_iso3"))
    return top.join(iso, "country", "left").select("country", "country_iso3", "n", "rank")


def top_manufacturers_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    counts = (clean.where(F.col("manufacturer").isNotNull()).groupBy("manufacturer")
              .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("manufacturer_raw").alias("spellings")))
    top = profile._ranked_top(counts, [F.desc("n"), F.asc("manufacturer")], 15)
    return top.select("manufacturer", "n", "spellings", "rank")


def energy_by_country_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.energy_by_value(_clean(spark, data_dir), "country", 25)


def manufacturer_label_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per resolved label and raw spelling: rows, resolution method and the
    spelling's share of the label's rows."""
    i = Inputs(spark, data_dir)
    name_mapping = RS.resolve_names(N.name_counts(i.registry), i.decisions, i.answers, grow=False)
    clean = clean_registry_frame(i, name_mapping)
    pairs = (clean.where(F.col("manufacturer_raw").isNotNull())
             .groupBy("manufacturer", "manufacturer_raw").agg(F.count(F.lit(1)).alias("n")))
    label_rows = clean.groupBy("manufacturer").agg(F.count(F.lit(1)).alias("label_rows"))
    methods = name_mapping.select(F.col("name").alias("_name"), F.col("method"))
    return (pairs.join(label_rows, "manufacturer")
            .withColumn("_name", clean_label("manufacturer_raw"))
            .join(methods, "_name", "left")
            .select(F.col("manufacturer").alias("label"), F.col("manufacturer_raw").alias("spelling"),
                    "method", "n", "label_rows", (F.col("n") / F.col("label_rows")).alias("spelling_share")))



def manufacturer_country_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.manufacturer_country_matrix(_clean(spark, data_dir))


def energy_bands_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.energy_bands(_clean(spark, data_dir))
