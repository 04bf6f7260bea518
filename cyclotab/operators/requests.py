"""Requests for countries by name: exact lookup ignoring case and outer
spacing, suggestions for misses, the list of report sections, and the
plain-text digests and summaries of those sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclotab.functions.text import trim_ws
from cyclotab.operators import profile
from cyclotab.operators.cleaning import with_country_key
from cyclotab.operators.ordering import ordered

MAX_SUGGESTIONS = 20
SUGGESTION_GRAM = 3
DIGEST_DIMENSIONS = (("city", "cities"), ("facility", "facilities"),
                     ("manufacturer", "manufacturers"), ("model", "models"))


def request_frame(spark, requests) -> DataFrame:
    """A request list as a table (request, req_pos), first position kept."""
    rows = [(r, i) for i, r in enumerate(requests, start=1)]
    return spark.createDataFrame(rows, "request string, req_pos int")


def country_filter(registry: DataFrame, requests: DataFrame) -> DataFrame:
    """(request, row_id) for each distinct request and each registry row whose
    lower-cased country equals the request trimmed and lower-cased."""
    req = requests.select("request").distinct().withColumn("country_key", F.lower(trim_ws("request")))
    rows = with_country_key(registry).select("country_key", "row_id")
    return req.join(rows, "country_key").select("request", "row_id")


def did_you_mean(registry: DataFrame, requests: DataFrame, k: int = MAX_SUGGESTIONS) -> DataFrame:
    """(request, pos, suggestion): for requests with no exact match, up to k
    registry countries (code-point order) containing the request literally.

    Candidates come from an equi-join on the request's leading characters
    (up to three) against every substring of that length of each country,
    then an exact containment test; no request meets every country."""
    req = requests.select("request").distinct().withColumn("q", F.lower(trim_ws("request")))
    keys = with_country_key(registry).select("country_key").distinct()
    misses = req.join(keys, req["q"] == keys["country_key"], "left_anti")
    countries = registry.where(F.col("country").isNotNull()).select("country").distinct() \
        .withColumn("lc", F.lower("country"))
    g = F.least(F.length("q"), F.lit(SUGGESTION_GRAM))
    probe = misses.withColumn("g", g).withColumn("sig", F.substring("q", 1, SUGGESTION_GRAM).substr(F.lit(1), g))
    grams = countries.select("country", "lc", F.explode(F.sequence(F.lit(0), F.lit(SUGGESTION_GRAM))).alias("g"))
    grams = grams.select("country", "lc", "g", F.explode(F.when(
        F.col("g") == 0, F.array(F.lit(""))).otherwise(F.transform(
            F.sequence(F.lit(1), F.greatest(F.length("lc") - F.col("g") + 1, F.lit(1))),
            lambda i: F.substring(F.col("lc"), i, F.col("g"))))).alias("sig")).distinct()
    hits = (probe.join(grams, ["g", "sig"])
            .where(F.col("lc").contains(F.col("q")))
            .select("request", "country").distinct())
    w = Window.partitionBy("request").orderBy("country")
    return (hits.withColumn("pos", F.row_number().over(w).cast("int"))
            .where(F.col("pos") <= k).select("request", "pos", F.col("country").alias("suggestion")))


def candidates(registry: DataFrame, requests: DataFrame | None = None, cap: int | None = None) -> DataFrame:
    """(pos, country) before unknown names are dropped: every registry country
    in code-point order, or the request list trimmed, without empty entries
    and exact repeats (first kept), in list order; then cut to ``cap``."""
    if requests is None:
        names = registry.where(F.col("country").isNotNull()).select("country").distinct()
        out = ordered(names, "country", "pos")
    else:
        cleaned = requests.select(trim_ws("request").alias("country"), "req_pos").where(F.col("country") != "")
        first = cleaned.groupBy("country").agg(F.min("req_pos").alias("req_pos"))
        out = ordered(first, "req_pos", "pos").drop("req_pos")
    if cap is not None:
        out = out.where(F.col("pos") <= cap)
    return out.select(F.col("pos").cast("int").alias("pos"), "country")


def select_countries(registry: DataFrame, requests: DataFrame | None = None, cap: int | None = None) -> DataFrame:
    """(pos, country) of the report sections: candidates with a match."""
    cand = candidates(registry, requests, cap).withColumn("country_key", F.lower(trim_ws("country")))
    keys = with_country_key(registry).select("country_key").distinct()
    kept = cand.join(keys, "country_key", "left_semi")
    w = Window.orderBy("pos")
    return kept.select(F.row_number().over(w).cast("int").alias("pos"), "country") if requests is not None \
        else kept.select("pos", "country")


def py_str(col) -> F.Column:
    """A value printed as Python prints it: null as None, whole doubles with .0,
    and no exponent for numbers from 0.0001 up to 10 to the 16th."""
    text = col.cast("string")
    digits = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), "0+$", "")
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    size = F.abs(text.try_cast("double"))
    scientific = text.rlike(r"^-?[0-9.]+E-?[0-9]+$") & (size >= 1e-4) & (size < 1e16)
    return F.coalesce(F.when(scientific, plain).otherwise(text), F.lit("None"))


def country_stats(registry: DataFrame) -> DataFrame:
    return profile.country_totals(registry).join(profile.country_energy_stats(registry), "country_key")


def summary_lines(stats: DataFrame) -> DataFrame:
    """country_key and the three-line section summary."""
    energy = F.format_string("{'count_numeric': %s, 'min': %s, 'median': %s, 'max': %s}",
                             F.col("count_numeric").cast("string"), py_str(F.col("min")),
                             py_str(F.col("median")), py_str(F.col("max")))
    text = F.concat_ws("\n",
                       F.concat(F.lit("Total cyclotrons (rows): "), F.col("total_rows").cast("string")),
                       F.concat(F.lit("Energy stats (MeV): "), energy),
                       F.format_string("Unique cities: %s, Unique facilities: %s",
                                       F.col("all_cities_count").cast("string"),
                                       F.col("all_facilities_count").cast("string")))
    return stats.select("country_key", text.alias("summary"))


def digest_lines(registry: DataFrame, n: int = 10) -> DataFrame:
    """country_key with the digest body after its 'Country:' line."""
    stats = country_stats(registry)
    tops = profile.top_n_per_country(profile.country_breakdowns(registry),
                                     profile.manufacturer_model_counts(registry), n)
    lines = (tops.where(F.col("dimension") != "pair")
             .groupBy("country_key", "dimension")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "label", "n"))).alias("l"))
             .select("country_key", "dimension",
                     F.array_join(F.transform("l", lambda x: F.format_string("- %s: %s", x["label"], x["n"])),
                                  "\n").alias("txt")))
    per = lines.groupBy("country_key").pivot("dimension", [d for d, _ in DIGEST_DIMENSIONS]).agg(F.first("txt"))
    parts = [F.concat(F.lit("Total cyclotrons (rows): "), F.col("total_rows").cast("string")),
             F.concat(F.lit("Unique cities: "), F.col("all_cities_count").cast("string")),
             F.concat(F.lit("Unique facilities: "), F.col("all_facilities_count").cast("string")),
             F.format_string("Energy (MeV) numeric count=%s, min=%s, median=%s, max=%s",
                             F.col("count_numeric").cast("string"), py_str(F.col("min")),
                             py_str(F.col("median")), py_str(F.col("max")))]
    for dim, title in DIGEST_DIMENSIONS:
        parts += [F.lit(""), F.lit(f"Top {n} {title}"), F.col(dim)]
    return stats.join(per, "country_key", "left").select("country_key", F.concat_ws("\n", *parts).alias("body"))


def country_digest(registry: DataFrame, requests: DataFrame | None = None, cap: int | None = None,
                   n: int = 10) -> DataFrame:
    """(country, digest) for every candidate name: the digest of its country,
    or a 'did you mean' line when nothing matches."""
    cand = candidates(registry, requests, cap).withColumn("country_key", F.lower(trim_ws("country")))
    body = digest_lines(registry, n)
    found = cand.join(body, "country_key").select(
        "country", F.concat(F.lit("Country: "), F.col("country"), F.lit("\n"), F.col("body")).alias("digest"))
    lost = cand.join(body.select("country_key"), "country_key", "left_anti")
    sugg = did_you_mean(registry, lost.select(F.col("country").alias("request")))
    hint = (sugg.groupBy("request")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "suggestion"))),
                                          lambda x: x["suggestion"]), ", ").alias("h")))
    missing = (lost.join(hint, lost["country"] == hint["request"], "left")
               .select("country", F.format_string("No exact match for '%s'. Did you mean: %s?", F.col("country"),
                                                  F.coalesce("h", F.lit("(no close matches)"))).alias("digest")))
    return found.unionByName(missing)


def section_summary(registry: DataFrame) -> DataFrame:
    """(country, summary) for every report section."""
    sel = select_countries(registry).withColumn("country_key", F.lower(trim_ws("country")))
    return sel.join(summary_lines(country_stats(registry)), "country_key").select("country", "summary")
