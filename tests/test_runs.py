"""Jobs whose later runs start from what earlier ones saved."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cyclotab.operators import state
from cyclotab.plans import clean_jobs, enrich_jobs, report_jobs
from cyclotab.session import new_run_dir
from cyclotab.sources.csv_exports import NULL_MARKERS
from cyclotab.sources.tables import read_table


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_saved_csv_gives_the_clean_registry(spark, small_dir):
    clean = clean_jobs.clean_frame(spark, small_dir).drop("row_id")
    no_marker = ~F.exists(F.array("country", "city", "facility", "manufacturer_raw", "model", "energy_text"),
                          lambda v: F.coalesce(v.isin(*NULL_MARKERS), F.lit(False)))
    rebuilt = clean_jobs.clean_saved_csv_job(spark, small_dir)
    assert rebuilt.count() == clean.count()
    assert not _bag(clean.where(no_marker)) - _bag(rebuilt)
    with pytest.raises(FileNotFoundError, match="no-such-file"):
        clean_jobs.clean_from_csv(spark, small_dir, new_run_dir(spark, "no-such-file"))


def test_canon_groups_hold_every_label_once(spark, small_dir):
    groups = clean_jobs.canon_group_audit_job(spark, small_dir).collect()
    labels = [m["label"] for g in groups for m in g["members"]]
    assert len(labels) == len(set(labels)) and len({g["leader"] for g in groups}) == len(groups)
    for g in groups:
        own = [m["label"] for m in g["members"]]
        assert own == sorted(own) and g["leader"] == own[0] and g["representative"] in own


def test_sections_store_what_they_write(spark, small_dir):
    clean = clean_jobs.clean_frame(spark, small_dir)
    country = clean.groupBy("country").count().where("country IS NOT NULL").orderBy(F.desc("count")).first()[0]
    wanted = [f" {country.lower()} ", country, country, "Atlantis", "Peru"]
    requests = spark.createDataFrame([(r, i) for i, r in enumerate(wanted, 1)], "request string, req_pos int")
    state = new_run_dir(spark, "state")
    first, second = [report_jobs.report_sections_job(spark, small_dir, requests, 3, state).orderBy("pos").collect()
                     for _ in range(2)]
    assert [(r["pos"], r["country"]) for r in first] == [(1, country.lower()), (2, country)]
    assert first[0]["total"] == clean.where(F.lower("country") == country.lower()).count()
    assert {r["description_source"] for r in second} == {"stored"}
    assert [r["description"] for r in second] == [r["description"] for r in first]


def test_second_run_keeps_evidence_and_descriptions(spark, small_dir):
    state = new_run_dir(spark, "state")
    written = enrich_jobs.site_blurbs_job(spark, small_dir, state_dir=state)
    stored = written.where("blurb IS NOT NULL").count()
    assert stored and enrich_jobs.site_blurbs_job(spark, small_dir, state_dir=state).count() == written.count() - stored
    first = enrich_jobs.enrich_top_sites_job(spark, small_dir, state)
    saved = spark.read.parquet(f"{state}/evidence")
    n = saved.count()
    again = enrich_jobs.enrich_top_sites_job(spark, small_dir, state)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))
    assert spark.read.parquet(f"{state}/evidence").count() == n


def test_a_run_reads_its_own_part_only(spark):
    rows = spark.range(90).selectExpr("cast(id % 3 as int) as run", "id")
    parts = state.write_parts(rows, f"{new_run_dir(spark, 'parts')}/rows", "run")
    assert _bag(parts.select("run", "id")) == _bag(rows)
    own = parts.where("run = 2").select("id", F.input_file_name().alias("file")).collect()
    assert sorted(r["id"] for r in own) == list(range(2, 90, 3)) and all("/run=2/" in r["file"] for r in own)
