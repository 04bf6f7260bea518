"""Enrichment jobs over the clean registry: geocodes, boundaries, density,
web evidence and site descriptions. Each is a function of
``(spark, data_dir)``.

Each job writes what it needs of the clean registry once into the shared
checkpoint folder and reads it back wherever it needs it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.operators import enrich as EN
from cyclotab.operators import geo as G
from cyclotab.operators import state as ST
from cyclotab.operators.ordering import ordered
from cyclotab.session import cut_lineage, new_run_dir
from cyclotab.sources.responses import geocode_results, search_items, usable_search
from cyclotab.sources.tables import read_table

# Cache key of stored descriptions: web flag and model name of this run.
DEFAULT_WEB = 0
DEFAULT_MODEL = "textgen-2"


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean registry of the tables as they are now, written once for the job that asks."""
    from cyclotab.plans.clean_jobs import clean_frame

    path = os.path.join(new_run_dir(spark, "registry-clean"), "registry_clean")
    clean_frame(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def place_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry with clean countries and other values as they are, written once: all
    that jobs about places need, without resolving any manufacturer's name."""
    from cyclotab.plans.clean_jobs import Inputs, with_countries

    path = os.path.join(new_run_dir(spark, "registry-places"), "registry_places")
    return ST.write_snapshot(with_countries(Inputs(spark, data_dir)), path)


def search_results_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_items(usable_search(read_table(spark, data_dir, "api_responses")))


def geocode_response_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode_results(read_table(spark, data_dir, "api_responses"))


def geocode_cache_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.cache_latest(read_table(spark, data_dir, "geocodes"))


def geocode_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.geocode_lookup(place_table(spark, data_dir), read_table(spark, data_dir, "geocodes"))


def cache_rows(found: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Hits and misses of a backfill as rows that follow those of the cache ``geocodes``."""
    last_seq = geocodes.agg(F.max("seq")).first()[0] or 0
    rows = ordered(found, ["country", "city"], "_o").withColumn("seq", F.lit(last_seq) + F.col("_o"))
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in geocodes.schema])


def geocode_backfill_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Locate uncached cities from stored geocoder responses and append hits
    and misses to the geocode cache as a new snapshot. They are saved under
    ``state_dir``, too, so a later run does not ask for a located city again."""
    geocodes = ST.with_saved(read_table(spark, data_dir, "geocodes"), state_dir, "geocodes")
    found = G.geocode_backfill(place_table(spark, data_dir), geocodes,
                               geocode_results(read_table(spark, data_dir, "api_responses")))
    run_dir = new_run_dir(spark, "geocode-backfill")
    found = ST.write_snapshot(found, os.path.join(run_dir, "backfill"))
    new_rows = ST.write_snapshot(cache_rows(found, geocodes), os.path.join(run_dir, "new"))
    ST.write_snapshot(geocodes.unionByName(new_rows), os.path.join(run_dir, "geocodes"))
    if state_dir is not None:
        ST.save_rows(new_rows, state_dir, "geocodes")
    return found


def boundary_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.boundary_lookup(place_table(spark, data_dir), read_table(spark, data_dir, "boundaries"))


def _shapes(spark, data_dir):
    b = G.boundary_lookup(place_table(spark, data_dir), read_table(spark, data_dir, "boundaries"))
    return b.where(F.col("rings").isNotNull()).select("country", "rings")


def zonal_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.zonal_density(_shapes(spark, data_dir), read_table(spark, data_dir, "density_grid"))


def population_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each country's people live from the nearest city with a machine."""
    clean = place_table(spark, data_dir)
    shapes = G.boundary_lookup(clean, read_table(spark, data_dir, "boundaries")).where(F.col("rings").isNotNull())
    sites = cut_lineage(G.geocode_lookup(clean, read_table(spark, data_dir, "geocodes")).select("lat", "lon").distinct())
    return G.population_coverage(shapes.select("country", "rings"), read_table(spark, data_dir, "density_grid"), sites)


def outage_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What it would mean for people if the machines of one place failed."""
    clean = place_table(spark, data_dir)
    located = cut_lineage(G.geocode_lookup(clean, read_table(spark, data_dir, "geocodes")))
    return G.outage_impact(clean, located, read_table(spark, data_dir, "density_grid"))


def country_map_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country with located cities: points, boundary and density range."""
    clean = place_table(spark, data_dir)
    pts = G.geocode_lookup(clean, read_table(spark, data_dir, "geocodes"))
    points = pts.groupBy("country").agg(F.sort_array(F.collect_list(F.struct("city", "lat", "lon"))).alias("points"))
    bounds = G.boundary_lookup(clean, read_table(spark, data_dir, "boundaries"))
    dens = G.zonal_density(bounds.where(F.col("rings").isNotNull()).select("country", "rings"),
                           read_table(spark, data_dir, "density_grid"))
    return (points.join(bounds.select("country", F.col("name").alias("boundary_name"), "rings"), "country", "left")
            .join(dens.select("country", "p10", "p99"), "country", "left")
            .select("country", "points", "boundary_name", "rings", "p10", "p99"))


def html_to_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EN.page_texts(read_table(spark, data_dir, "fetched_pages"))


def _sites(spark, data_dir):
    return EN.top_sites(clean_table(spark, data_dir))


def _site_places(spark, data_dir):
    """Top sites for jobs that use their place and name alone."""
    return EN.top_sites(place_table(spark, data_dir)).select("country_key", "country", "facility", "top_city")


def enrichment_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EN.enrichment_requests(_site_places(spark, data_dir))


def _links(spark, data_dir):
    req = cut_lineage(EN.enrichment_requests(_site_places(spark, data_dir)))
    return req, EN.dedup_links(req, read_table(spark, data_dir, "api_responses"))


def dedup_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _links(spark, data_dir)[1]


def site_page_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EN.site_page_texts(_links(spark, data_dir)[1], read_table(spark, data_dir, "fetched_pages"))


def report_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EN.report_sources(_links(spark, data_dir)[1])


def site_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    req, links = _links(spark, data_dir)
    texts = EN.site_page_texts(links, read_table(spark, data_dir, "fetched_pages"))
    return EN.evidence(req, links, texts, read_table(spark, data_dir, "api_responses"))


EVIDENCE = ("queries", "results", "page_texts")


def enrich_top_sites_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Evidence per top site. What has at least one usable search response is saved
    under ``state_dir``; a site with saved evidence keeps it in later runs."""
    run_dir = new_run_dir(spark, "site-evidence")
    found = ST.write_snapshot(site_evidence(spark, data_dir), os.path.join(run_dir, "evidence_run"))
    empty = found.select("key", *EVIDENCE, F.current_timestamp().alias("stored_at")).limit(0)
    saved = ST.with_saved(empty, state_dir, "evidence").groupBy("key").agg(
        F.min_by(F.struct(*EVIDENCE), "stored_at").alias("saved"))
    out = ST.write_snapshot(found.join(saved, "key", "left"), os.path.join(run_dir, "evidence"))
    new = out.where("saved IS NULL AND has_response").dropDuplicates(["key"])
    ST.save_rows(new.select("key", *EVIDENCE, F.current_timestamp().alias("stored_at")),
                 state_dir or new_run_dir(spark, "evidence-state"), "evidence")
    return out.select("country_key", "key", *[
        F.when(F.col("saved").isNull(), F.col(c)).otherwise(F.col("saved")[c]).alias(c) for c in EVIDENCE])


def evidence_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What newer search responses would change in the stored evidence."""
    stored = read_table(spark, data_dir, "evidence").unionByName(read_table(spark, data_dir, "evidence_log"))
    return EN.evidence_refresh(stored, read_table(spark, data_dir, "api_responses"), read_table(spark, data_dir, "fetched_pages"))


def truncate_blurbs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return EN.truncated_blurbs(read_table(spark, data_dir, "blurbs"))


def blurb_lookup_job(spark: SparkSession, data_dir: str, web: int = DEFAULT_WEB,
                     model: str = DEFAULT_MODEL) -> DataFrame:
    keys = EN.blurb_keys(_site_places(spark, data_dir), web, model)
    return EN.blurb_lookup(keys, read_table(spark, data_dir, "blurbs"))


def site_blurbs_job(spark: SparkSession, data_dir: str, web: int = DEFAULT_WEB,
                    model: str = DEFAULT_MODEL, state_dir: str | None = None,
                    generate: Callable[[dict], str] | None = None) -> DataFrame:
    """Describe each top site without a stored description. Non-empty ones are
    saved under ``state_dir``, so later runs neither write nor return them again."""
    evidence = site_evidence(spark, data_dir) if web else None
    return site_descriptions(spark, data_dir, _sites(spark, data_dir), evidence, web, model, state_dir, generate)[1]


def site_descriptions(spark: SparkSession, data_dir: str, sites: DataFrame, evidence: DataFrame | None, web: int,
                      model: str, state_dir: str | None, generate: Callable[[dict], str] | None
                      ) -> tuple[DataFrame, DataFrame]:
    """Stored descriptions of the sites (see ``blurb_lookup``) and those written now for the others."""
    from cyclotab.operators.describe import describe_sites

    run_dir = new_run_dir(spark, "site-blurbs")
    stored = ST.with_saved(read_table(spark, data_dir, "blurbs"), state_dir, "blurbs")
    looked = ST.write_snapshot(EN.blurb_lookup(EN.blurb_keys(sites, web, model), stored), os.path.join(run_dir, "looked_up"))
    misses = looked.where(~F.col("hit")).select("country_key", "blurb_key")
    written = ST.write_snapshot(describe_sites(misses, sites, evidence, generate), os.path.join(run_dir, "written"))
    ST.save_rows(written.where("blurb IS NOT NULL").select(
        F.xxhash64("blurb_key").alias("blurb_id"), "blurb_key", "blurb", F.current_timestamp().alias("created_at")),
        state_dir or run_dir, "blurbs")
    return looked, written
