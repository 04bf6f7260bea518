import pytest

from cyclotab.plans import profile_jobs as P
from cyclotab.plans import profile_sql as S
from tests.oracle import assert_same

CASES = [
    (P.trim_columns_job, S.TRIMMED_REGISTRY_SQL),
    (P.null_sentinels_job, S.NULLED_REGISTRY_SQL),
    (P.extract_energy_job, S.ENERGY_NUMBERS_SQL),
    (P.top_countries_job, S.TOP_COUNTRIES_SQL),
    (P.top_manufacturers_job, S.TOP_MANUFACTURERS_SQL),
    (P.energy_by_country_job, S.ENERGY_BY_COUNTRY_SQL),
    (P.country_totals_job, S.COUNTRY_TOTALS_SQL),
    (P.country_energy_stats_job, S.COUNTRY_ENERGY_STATS_SQL),
    (P.country_breakdowns_job, S.COUNTRY_BREAKDOWNS_SQL),
    (P.manufacturer_model_counts_job, S.MANUFACTURER_MODEL_COUNTS_SQL),
    (P.data_quality_job, S.DATA_QUALITY_SQL),
    (P.top_n_per_country_job, S.TOP_N_PER_COUNTRY_SQL),
    (P.top_facility_job, S.TOP_FACILITY_SQL),
    (P.facility_examples_job, S.FACILITY_EXAMPLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_profile_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_same(job(spark, d), d, sql)


def test_added_clean_tables(spark):
    from cyclotab.operators import profile as PR

    # Made-up clean rows for the test.
    clean = spark.createDataFrame([
        ("Italy", "GE", 16.5), ("Italy", "GE", 18.0), ("Italy", "IBA", 30.0), ("Italy", None, 150.0),
        ("Peru", "GE", None), ("Peru", "", 11.9), (None, "GE", 5.0)],
        "country string, manufacturer string, energy_num double")
    m = {(r["country"], r["manufacturer"]): (r["n"], round(r["share"], 4), r["rank"])
         for r in PR.manufacturer_country_matrix(clean).collect()}
    assert m == {("Italy", "GE"): (2, 0.6667, 1), ("Italy", "IBA"): (1, 0.3333, 2), ("Peru", "GE"): (1, 1.0, 1)}
    b = {(r["country"], r["band"]): (r["upper"], r["n"]) for r in PR.energy_bands(clean).collect()}
    assert b == {("Italy", 12.0): (20.0, 2), ("Italy", 20.0): (40.0, 1), ("Italy", 100.0): (None, 1),
                 ("Peru", 0.0): (12.0, 1)}


def test_sketches_stay_within_their_bounds(spark, mid_dir):
    import math

    exact = {r["country_key"]: r for r in P.country_totals_job(spark, mid_dir).collect()}
    for r in P.approx_country_totals_job(spark, mid_dir).collect():
        e = exact[r["country_key"]]
        assert r["total_rows"] == e["total_rows"]
        for a, x in ((r["approx_cities"], e["all_cities_count"]), (r["approx_facilities"], e["all_facilities_count"])):
            assert abs(a - x) <= 0.05 * x and (a == 0) == (x == 0)
    reg = P.registry(spark, mid_dir).where("country IS NOT NULL AND energy_num IS NOT NULL")
    values = {}
    for row in reg.selectExpr("lower(country) AS k", "energy_num AS v").collect():
        values.setdefault(row["k"], []).append(row["v"])
    for r in P.approx_energy_by_country_job(spark, mid_dir).collect():
        vals = sorted(values[r["country_key"]])
        n = len(vals)
        assert r["count_numeric"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
