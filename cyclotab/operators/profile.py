"""Profiling and ranking of a cleaned registry, for every country in one job.

Input everywhere is a prepared registry (row_id, six text columns and
energy_num). Grouping keys are dropped when null, counts use map-side partial
aggregation, and per-group top lists use ranking windows that Spark turns
into a group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclotab.operators.cleaning import with_country_key

DIMENSIONS = ("city", "facility", "manufacturer", "model")
QUALITY_COLUMNS = ("city", "facility", "manufacturer", "model", "energy_text", "energy_num")


def _ranked_top(df: DataFrame, order_cols, k: int) -> DataFrame:
    """The first ``k`` rows in ``order_cols`` order, with a 1-based rank.

    The limit runs as a per-partition top-k merged on one task, so only k
    rows per partition move; the rank is then numbered over those k rows.
    """
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def top_values(registry: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent non-null values of ``column``: (column, n, rank)."""
    counts = registry.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return _ranked_top(counts, [F.desc("n"), F.asc(column)], k).select(column, "n", "rank")


def energy_by_value(registry: DataFrame, column: str, k: int) -> DataFrame:
    """Known-energy count, min, exact median and max per non-null ``column``
    value; the k values with most known energies."""
    stats = (
        registry.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(
            F.count("energy_num").alias("count"),
            F.min("energy_num").alias("min"),
            F.median("energy_num").alias("median"),
            F.max("energy_num").alias("max"),
        )
    )
    return _ranked_top(stats, [F.desc("count"), F.asc(column)], k).select(
        column, "count", "min", "median", "max", "rank")


def country_totals(registry: DataFrame) -> DataFrame:
    """Rows, distinct cities and distinct facility names per country key."""
    return with_country_key(registry).groupBy("country_key").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("city").alias("all_cities_count"),
        F.count_distinct("facility").alias("all_facilities_count"),
    )


def country_energy_stats(registry: DataFrame) -> DataFrame:
    """Known-energy count, min, exact median and max for every country key."""
    return with_country_key(registry).groupBy("country_key").agg(
        F.count("energy_num").alias("count_numeric"),
        F.min("energy_num").alias("min"),
        F.median("energy_num").alias("median"),
        F.max("energy_num").alias("max"),
    )


def country_breakdowns(registry: DataFrame, dims=DIMENSIONS) -> DataFrame:
    """Row counts per (country_key, dimension, label) for the four dimensions.

    The rows are unpivoted to (dimension, label) and counted in one
    aggregation, so the registry is scanned and shuffled once.
    """
    keyed = with_country_key(registry).select("country_key", *dims)
    long = keyed.unpivot("country_key", list(dims), "dimension", "label")
    return (
        long.where(F.col("label").isNotNull())
        .groupBy("country_key", "dimension", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def manufacturer_model_counts(registry: DataFrame) -> DataFrame:
    """Row counts per (country_key, manufacturer, model), both non-null."""
    return (
        with_country_key(registry)
        .where(F.col("manufacturer").isNotNull() & F.col("model").isNotNull())
        .groupBy("country_key", "manufacturer", "model")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def data_quality(registry: DataFrame, cols=QUALITY_COLUMNS) -> DataFrame:
    """Missing count and percent per checked column; an absent column is all
    missing and the percent is 0 on empty input."""
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for c in cols:
        if c in registry.columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(c))
    one = registry.agg(*aggs)
    for c in cols:
        if c not in registry.columns:
            one = one.withColumn(c, F.col("total_rows"))
    stacked = one.select(
        "total_rows",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.lit(i).alias("ord"), F.col(c).cast("bigint").alias("missing"))
            for i, c in enumerate(cols)
        ])).alias("s"),
    )
    return stacked.select(
        F.col("s.column").alias("column"),
        F.col("s.missing").alias("missing"),
        F.coalesce(F.try_divide(F.col("s.missing") * 100.0, F.col("total_rows")), F.lit(0.0)).alias("pct"),
        F.col("total_rows"),
    )


def top_n_per_country(breakdowns: DataFrame, pairs: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` entries per (country_key, dimension), pairs included as
    dimension 'pair' with the model in label2."""
    single = breakdowns.select("country_key", "dimension", "label",
                               F.lit(None).cast("string").alias("label2"), "n")
    pair = pairs.select("country_key", F.lit("pair").alias("dimension"),
                        F.col("manufacturer").alias("label"), F.col("model").alias("label2"), "n")
    w = Window.partitionBy("country_key", "dimension").orderBy(F.desc("n"), F.asc("label"), F.asc("label2"))
    return (
        single.unionByName(pair)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("country_key", "dimension", "rank", "label", "label2", "n")
    )


def top_facility(breakdowns: DataFrame) -> DataFrame:
    """Each country's most frequent facility (ties to the first by code point)."""
    w = Window.partitionBy("country_key").orderBy(F.desc("n"), F.asc("label"))
    return (
        breakdowns.where(F.col("dimension") == "facility")
        .withColumn("r", F.row_number().over(w))
        .where(F.col("r") == 1)
        .select("country_key", F.col("label").alias("facility"), "n")
    )


def _ranked_list(counts: DataFrame, key_cols, k) -> DataFrame:
    """Collapse (keys, label, n) rows to an array of (label, n) in rank order,
    cut to ``k`` entries when ``k`` is given."""
    w = Window.partitionBy(*key_cols).orderBy(F.desc("n"), F.asc("label"))
    ranked = counts.withColumn("r", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("r") <= k)
    lst = F.sort_array(F.collect_list(F.struct("r", "label", "n")))
    return ranked.groupBy(*key_cols).agg(
        F.transform(lst, lambda s: F.struct(s["label"].alias("label"), s["n"].alias("n"))).alias("items"))


def top_facility_profile(registry: DataFrame, top: DataFrame, k: int = 3) -> DataFrame:
    """Top city and the top ``k`` cities, manufacturers and models of each
    country's top facility."""
    rows = with_country_key(registry).join(
        top.select("country_key", "facility"), ["country_key", "facility"], "left_semi")
    long = (rows.unpivot("country_key", ["city", "manufacturer", "model"], "dimension", "label")
            .where(F.col("label").isNotNull())
            .groupBy("country_key", "dimension", "label").agg(F.count(F.lit(1)).alias("n")))
    lists = _ranked_list(long, ["country_key", "dimension"], k)
    pivoted = lists.groupBy("country_key").agg(*[
        F.max(F.when(F.col("dimension") == d, F.col("items"))).alias(d) for d in ("city", "manufacturer", "model")
    ])
    empty = F.array().cast("array<struct<label:string,n:bigint>>")
    return (
        top.join(pivoted, "country_key", "left")
        .select(
            "country_key", "facility", F.col("n").alias("facility_rows"),
            F.col("city")[0]["label"].alias("top_city"),
            F.coalesce("city", empty).alias("top_cities"),
            F.coalesce("manufacturer", empty).alias("top_manufacturers"),
            F.coalesce("model", empty).alias("top_models"),
        )
    )


EXAMPLE_COLUMNS = ("facility", "city", "manufacturer", "model", "energy_text", "energy_num")


def facility_examples(registry: DataFrame, top: DataFrame, k: int = 8) -> DataFrame:
    """The first ``k`` rows (by row_id) of each country's top facility."""
    rows = with_country_key(registry).join(
        top.select("country_key", "facility"), ["country_key", "facility"], "left_semi")
    w = Window.partitionBy("country_key").orderBy("row_id")
    return (
        rows.withColumn("pos", F.row_number().over(w).cast("int"))
        .where(F.col("pos") <= k)
        .select("country_key", "pos", "row_id", *EXAMPLE_COLUMNS)
    )


def country_summary(registry: DataFrame, n: int = 15) -> DataFrame:
    """One nested profile row per country key."""
    totals = country_totals(registry)
    energy = country_energy_stats(registry).select(
        "country_key", F.struct("count_numeric", "min", "median", "max").alias("energy"))
    breakdowns = country_breakdowns(registry)
    pairs = manufacturer_model_counts(registry)

    capped = _ranked_list(breakdowns.where(F.col("dimension") != "manufacturer"),
                          ["country_key", "dimension"], n)
    uncut = _ranked_list(breakdowns.where(F.col("dimension") == "manufacturer"),
                         ["country_key", "dimension"], None)
    lists = capped.unionByName(uncut).groupBy("country_key").agg(*[
        F.max(F.when(F.col("dimension") == d, F.col("items"))).alias(d) for d in DIMENSIONS
    ])

    wp = Window.partitionBy("country_key").orderBy(F.desc("n"), F.asc("manufacturer"), F.asc("model"))
    pair_list = (
        pairs.withColumn("r", F.row_number().over(wp)).where(F.col("r") <= n)
        .groupBy("country_key")
        .agg(F.sort_array(F.collect_list(F.struct("r", "manufacturer", "model", "n"))).alias("p"))
        .select("country_key", F.transform("p", lambda s: F.struct(
            s["manufacturer"].alias("manufacturer"), s["model"].alias("model"), s["n"].alias("n")))
            .alias("manufacturer_model_top"))
    )
    empty = F.array().cast("array<struct<label:string,n:bigint>>")
    empty_pairs = F.array().cast("array<struct<manufacturer:string,model:string,n:bigint>>")
    return (
        totals.join(energy, "country_key", "left")
        .join(lists, "country_key", "left")
        .join(pair_list, "country_key", "left")
        .select(
            "country_key", "total_rows", "all_cities_count", "all_facilities_count", "energy",
            F.coalesce("city", empty).alias("cities_top"),
            F.coalesce("facility", empty).alias("facilities_top"),
            F.coalesce("manufacturer", empty).alias("manufacturers"),
            F.coalesce("model", empty).alias("models_top"),
            F.coalesce("manufacturer_model_top", empty_pairs).alias("manufacturer_model_top"),
        )
    )


def approx_energy_stats(registry: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count, min and max with sketched 10th, 50th and 90th percentiles
    per country key; each percentile is a stored value whose rank is within
    ``count / accuracy`` of the exact one, in fixed memory per group."""
    pct = F.percentile_approx("energy_num", [0.1, 0.5, 0.9], accuracy)
    return (
        with_country_key(registry).where(F.col("energy_num").isNotNull())
        .groupBy("country_key")
        .agg(F.count("energy_num").alias("count_numeric"), F.min("energy_num").alias("min"),
             pct.alias("p"), F.max("energy_num").alias("max"))
        .select("country_key", "count_numeric", "min",
                F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"), F.col("p")[2].alias("p90"), "max")
    )


def approx_country_totals(registry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows with HyperLogLog++ estimates of distinct cities and
    facilities per country key (fixed memory per group)."""
    return with_country_key(registry).groupBy("country_key").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.approx_count_distinct("city", rsd).cast("double").alias("approx_cities"),
        F.approx_count_distinct("facility", rsd).cast("double").alias("approx_facilities"),
    )


def manufacturer_country_matrix(clean: DataFrame) -> DataFrame:
    """Machines per (country, manufacturer) with the manufacturer's share of
    the country's machines that have a manufacturer, and its rank there."""
    rows = clean.where(F.col("country").isNotNull() & F.col("manufacturer").isNotNull() & (F.col("manufacturer") != ""))
    pairs = rows.groupBy("country", "manufacturer").agg(F.count(F.lit(1)).alias("n"))
    w_total = Window.partitionBy("country")
    w_rank = Window.partitionBy("country").orderBy(F.desc("n"), F.asc("manufacturer"))
    return pairs.select("country", "manufacturer", "n",
                        (F.col("n") / F.sum("n").over(w_total)).alias("share"),
                        F.row_number().over(w_rank).cast("int").alias("rank"))


# Lower bounds of the proton-energy bands, in MeV.
ENERGY_BANDS = (0.0, 12.0, 20.0, 40.0, 100.0)


def energy_bands(clean: DataFrame, bounds=ENERGY_BANDS) -> DataFrame:
    """Machines per country and energy band: band is the lower bound and
    upper the next one (null for the last band); machines without a known
    energy are not counted."""
    edges = sorted(bounds)
    band = F.lit(None).cast("double")
    for lo in edges:
        band = F.when(F.col("energy_num") >= lo, F.lit(lo)).otherwise(band)
    upper = F.lit(None).cast("double")
    for lo, hi in reversed(list(zip(edges, edges[1:]))):
        upper = F.when(F.col("band") == lo, F.lit(hi)).otherwise(upper)
    return (clean.where(F.col("country").isNotNull() & F.col("energy_num").isNotNull())
            .withColumn("band", band).where(F.col("band").isNotNull())
            .groupBy("country", "band").agg(F.count(F.lit(1)).alias("n"))
            .select("country", "band", upper.alias("upper"), "n"))
