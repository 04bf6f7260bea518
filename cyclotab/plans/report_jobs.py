"""Report jobs: requests by country name, section texts, resolver request
records and the published report dataset. Each is a function of
``(spark, data_dir)``.

Request lists default to names Spark derives from the registry itself: every
stored spelling of a country (which finds its rows ignoring case and outer
spacing) and the first three letters of each, lower-cased (which usually
find nothing exactly and get suggestions).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.functions.text import trim_ws
from cyclotab.operators import enrich as EN
from cyclotab.operators import geo as G
from cyclotab.operators import profile
from cyclotab.operators import requests as RQ
from cyclotab.operators import state as ST
from cyclotab.operators.cleaning import with_country_key
from cyclotab.plans.profile_jobs import registry
from cyclotab.session import new_run_dir
from cyclotab.sources.tables import read_table

#: Canon labels in one request record, about.
CANON_BLOCK = 1000


def derived_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request strings derived from the stored country spellings."""
    raw = read_table(spark, data_dir, "registry_raw").where(F.col("country").isNotNull()).select("country")
    names = raw.select(F.col("country").alias("request"))
    prefixes = raw.select(F.lower(F.substring(trim_ws("country"), 1, 3)).alias("request"))
    reqs = names.unionByName(prefixes).distinct()
    return reqs.withColumn("req_pos", F.lit(1))


def country_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.country_filter(registry(spark, data_dir), derived_requests(spark, data_dir))


def did_you_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.did_you_mean(registry(spark, data_dir), derived_requests(spark, data_dir))


def select_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.select_countries(registry(spark, data_dir))


def country_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.country_digest(registry(spark, data_dir))


def section_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return RQ.section_summary(registry(spark, data_dir))


def resolver_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request records for the external resolver: (kind, raw, payload JSON)
    for open country values, open manufacturer names, and each top site's
    context. The canon comes once, in records of kind ``canon`` that hold a block
    of labels each; the names refer to it by its id, a hash of all labels."""
    from cyclotab.operators.resolve import Canon
    from cyclotab.operators.resolver import open_names
    from cyclotab.plans.enrich_jobs import clean_table

    reg = registry(spark, data_dir)
    decisions = read_table(spark, data_dir, "decisions")
    misses = open_names(reg, read_table(spark, data_dir, "country_aliases"), decisions)
    labels = Canon(decisions).labels.select("label", F.xxhash64("label").alias("hash"))
    facts = labels.agg(F.count("*").alias("n"), F.coalesce(F.bit_xor("hash"), F.lit(0)).alias("hash")).first()
    canon_id, blocks = f"{facts.hash % 2 ** 64:016x}", facts.n // CANON_BLOCK + 1
    opts = {"ignoreNullFields": "false"}
    country = misses.where(F.col("kind") == "country").select(
        "kind", "raw", F.to_json(F.struct(F.col("raw")), opts).alias("payload"))
    manu = misses.where(F.col("kind") == "manufacturer").select(
        "kind", "raw", F.to_json(F.struct("raw", F.lit(canon_id).alias("canon")), opts).alias("payload"))
    canon = (labels.groupBy(F.pmod("hash", F.lit(blocks)).alias("block"))
             .agg(F.array_sort(F.collect_list("label")).alias("labels"))
             .select(F.lit("canon").alias("kind"), F.concat(F.lit(f"{canon_id}-"), "block").alias("raw"),
                     F.to_json(F.struct(F.lit(canon_id).alias("canon"), "block", F.lit(blocks).alias("blocks"), "labels"),
                               opts).alias("payload")))
    sites = EN.top_sites(clean_table(spark, data_dir))
    site = sites.select(F.lit("site").alias("kind"), F.col("country_key").alias("raw"),
                        F.to_json(F.struct("country", "facility", "top_city", "facility_rows", "top_cities",
                                           "top_manufacturers", "top_models"), opts).alias("payload"))
    return country.unionByName(manu).unionByName(canon).unionByName(site)


def report_sections_job(spark: SparkSession, data_dir: str, requests: DataFrame | None = None, cap: int | None = None,
                        state_dir: str | None = None, generate: Callable[[dict], str] | None = None) -> DataFrame:
    """The report's country sections with their top site and its description.

    ``requests`` (``request``, ``req_pos``) and ``cap`` choose the countries; without
    them every country has a section. Sites without a stored description get one
    from ``generate``, which is saved under ``state_dir`` for later runs."""
    from cyclotab.plans.enrich_jobs import DEFAULT_MODEL, clean_table, site_descriptions

    clean = clean_table(spark, data_dir)
    sections = RQ.select_countries(clean, requests, cap).withColumn("country_key", F.lower(trim_ws("country")))
    totals = with_country_key(clean).groupBy("country_key").agg(F.count("*").alias("total"))
    sites = EN.top_sites(clean).join(sections.select("country_key"), "country_key", "left_semi")
    stored, written = site_descriptions(spark, data_dir, sites, None, 0, DEFAULT_MODEL, state_dir, generate)
    return (sections.join(totals, "country_key")
            .join(sites.select("country_key", F.col("facility").alias("top_facility")), "country_key", "left")
            .join(stored.select("country_key", F.col("blurb").alias("_stored")), "country_key", "left")
            .join(written.select("country_key", F.col("blurb").alias("_written")), "country_key", "left")
            .select("pos", "country", "total", "top_facility", F.coalesce("_stored", "_written").alias("description"),
                    F.when(F.col("_stored").isNotNull(), "stored").when(F.col("_written").isNotNull(), "written")
                    .alias("description_source")))


def report_dataset_job(spark: SparkSession, data_dir: str, requests: DataFrame | None = None,
                       cap: int | None = None) -> DataFrame:
    """Publish the report data: the global top tables and one row per clean
    country section with its summary, top-10 lists, map points, density
    range, top site, sources and stored or written description. ``requests``
    and ``cap`` choose the countries as for :func:`report_sections_job`."""
    from cyclotab.plans.enrich_jobs import DEFAULT_MODEL, DEFAULT_WEB, clean_table, site_descriptions

    clean = clean_table(spark, data_dir)
    run_dir = new_run_dir(spark, "report")
    ST.write_snapshot(profile.top_values(clean, "country", 10), os.path.join(run_dir, "top_countries"))
    ST.write_snapshot(profile.top_values(clean, "manufacturer", 10), os.path.join(run_dir, "top_manufacturers"))
    ST.write_snapshot(profile.energy_by_value(clean, "country", 10), os.path.join(run_dir, "energy_by_country"))

    summary = profile.country_summary(clean, 10)
    text = RQ.summary_lines(RQ.country_stats(clean))
    names = clean.where(F.col("country").isNotNull()).groupBy(F.lower("country").alias("country_key")) \
        .agg(F.min("country").alias("country"))
    if requests is not None or cap is not None:
        chosen = RQ.select_countries(clean, requests, cap).select(F.lower(trim_ws("country")).alias("country_key"))
        names = names.join(chosen, "country_key", "left_semi")
    pts = G.geocode_lookup(clean, read_table(spark, data_dir, "geocodes"))
    points = pts.groupBy(F.lower("country").alias("country_key")) \
        .agg(F.sort_array(F.collect_list(F.struct("city", "lat", "lon"))).alias("points"))
    bounds = G.boundary_lookup(clean, read_table(spark, data_dir, "boundaries"))
    dens = G.zonal_density(bounds.where(F.col("rings").isNotNull()).select("country", "rings"),
                           read_table(spark, data_dir, "density_grid"))
    dens = dens.select(F.lower("country").alias("country_key"), "p10", "p99")
    sites = EN.top_sites(clean)
    req = EN.enrichment_requests(sites)
    links = EN.dedup_links(req, read_table(spark, data_dir, "api_responses"))
    sources = (EN.report_sources(links).groupBy("country_key")
               .agg(F.sort_array(F.collect_list(F.struct("pos", "title", "link"))).alias("sources")))
    stored, written = site_descriptions(spark, data_dir, sites, None, DEFAULT_WEB, DEFAULT_MODEL, None, None)
    blurbs = stored.where("hit").unionByName(written, allowMissingColumns=True)
    site = sites.select("country_key", F.struct("facility", "top_city", "facility_rows", "top_cities",
                                                  "top_manufacturers", "top_models").alias("top_site"))
    out = (names.join(summary, "country_key").join(text, "country_key")
           .join(points, "country_key", "left").join(dens, "country_key", "left")
           .join(site, "country_key", "left").join(sources, "country_key", "left")
           .join(blurbs.select("country_key", "blurb"), "country_key", "left"))
    return ST.write_snapshot(out, os.path.join(run_dir, "sections"))
