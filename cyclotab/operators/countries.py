"""Country names: pre-map, alias table, stored fixes and resolver answers.

Every step works on the distinct country values only, and the result is
joined back to the registry once. The alias table is small and fixed;
adaptive execution measures it at run time and broadcasts it when it is
under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclotab.functions.text import trim_ws
from cyclotab.operators.resolve import latest_answers, stored_decisions, strip_answer
from cyclotab.session import cut_lineage

# Sub-national names mapped to their country before the alias lookup
# (compared in lower case).
PRE_MAP = (("dubai", "United Arab Emirates"), ("northern ireland", "United Kingdom"))


def premap(col) -> F.Column:
    c = trim_ws(F.col(col) if isinstance(col, str) else col)
    out = c
    for key, name in reversed(PRE_MAP):
        out = F.when(F.lower(c) == key, F.lit(name)).otherwise(out)
    return out


def _alias_key(col) -> F.Column:
    return F.lower(trim_ws(F.col(col) if isinstance(col, str) else col))


def alias_names(aliases: DataFrame) -> DataFrame:
    """(alias_key, name_short) with the smallest name_short per key."""
    t = aliases.select(_alias_key("alias").alias("alias_key"), "name_short")
    return t.groupBy("alias_key").agg(F.min("name_short").alias("name_short"))


def alias_iso3(aliases: DataFrame) -> DataFrame:
    """(alias_key, iso3) with the smallest non-null iso3 per key."""
    t = aliases.select(_alias_key("alias").alias("alias_key"), "iso3")
    return t.groupBy("alias_key").agg(F.min("iso3").alias("iso3"))


def canonicalize_countries(values: DataFrame, aliases: DataFrame) -> DataFrame:
    """raw, premapped, name_short (null when the alias table has no match)
    for each distinct non-null value of column ``country``."""
    d = values.select(F.col("country").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    d = d.withColumn("premapped", premap("raw")).withColumn("alias_key", _alias_key("premapped"))
    return d.join(alias_names(aliases), "alias_key", "left").select("raw", "premapped", "name_short")


def country_fallback(canon: DataFrame, aliases: DataFrame, decisions: DataFrame,
                     answers: DataFrame) -> DataFrame:
    """raw, label, method for values the alias table misses: a usable stored
    fix, else a resolver answer naming a known country, else the name."""
    miss = canon.where(F.col("name_short").isNull()).select("raw", trim_ws("premapped").alias("n"))
    stored = stored_decisions(decisions, "country_fix").withColumnRenamed("raw", "n")
    ans = latest_answers(answers, "country").select(F.col("raw").alias("n"), strip_answer("answer").alias("a"))
    shorts = aliases.select(F.col("name_short").alias("a")).distinct().withColumn("exact", F.col("a"))
    by_alias = alias_names(aliases).select("alias_key", F.col("name_short").alias("via_alias"))
    ans = (ans.where(F.col("a") != "")
           .join(shorts, "a", "left")
           .withColumn("alias_key", _alias_key("a"))
           .join(by_alias, "alias_key", "left")
           .select("n", F.coalesce("exact", "via_alias").alias("resolver_label")))
    out = miss.join(stored, "n", "left").join(ans, "n", "left")
    return out.select(
        "raw",
        F.coalesce("stored_label", "resolver_label", "n").alias("label"),
        F.when(F.col("stored_label").isNotNull(), F.lit("stored"))
        .when(F.col("resolver_label").isNotNull(), F.lit("resolver"))
        .otherwise(F.lit("raw")).alias("method"),
    )


def country_mapping(registry: DataFrame, aliases: DataFrame, decisions: DataFrame,
                    answers: DataFrame) -> DataFrame:
    """raw, label, iso3, method, rows for every distinct non-null country."""
    # One pass over the registry; all else works on its distinct countries.
    rows = cut_lineage(registry.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("rows")))
    canon = canonicalize_countries(rows, aliases)
    fb = country_fallback(canon, aliases, decisions, answers)
    m = (canon.join(fb, "raw", "left")
         .select("raw", F.coalesce("name_short", "label").alias("label"),
                 F.when(F.col("name_short").isNotNull(), F.lit("alias")).otherwise(F.col("method")).alias("method")))
    m = with_iso3(m, "label", aliases, "iso3")
    return m.join(rows.withColumnRenamed("country", "raw"), "raw").select("raw", "label", "iso3", "method", "rows")


def with_iso3(df: DataFrame, label_col: str, aliases: DataFrame, out: str = "country_iso3") -> DataFrame:
    """Add the ISO3 code of ``label_col`` (matched to an alias ignoring case
    and outer white space), null when unknown."""
    iso = alias_iso3(aliases).withColumnRenamed("iso3", out)
    return (df.withColumn("alias_key", _alias_key(label_col))
            .join(iso, "alias_key", "left").drop("alias_key"))

