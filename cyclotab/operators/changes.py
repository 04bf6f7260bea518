"""What changed between two snapshots of the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclotab.functions.text import TEXT_COLUMNS
from cyclotab.operators.ordering import ordered
from cyclotab.session import cut_lineage

SITE = ("country", "city", "facility", "manufacturer")


def _paired(rows: DataFrame, same: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """Old and new rows that agree in ``same``, first with first and second with
    second in the given order: the columns of ``same`` with ``old`` and ``new``,
    one of them null where a row has no partner.

    Places come from one sort of all rows, so a site with very many rows is
    neither ranked nor paired by a single task."""
    keyed = rows.withColumn("_key", F.to_json(F.struct(*same), {"ignoreNullFields": "false"}))
    placed = ordered(keyed.withColumn("_tie", F.monotonically_increasing_id()), ["side", "_key", *order, "_tie"], "_at")
    first = placed.groupBy("side", "_key").agg(F.min("_at").alias("_first"))
    placed = placed.join(first, ["side", "_key"]).withColumn("_place", F.col("_at") - F.col("_first"))
    item = F.struct("model", "energy_text")
    return placed.groupBy("_key", "_place").agg(
        *[F.first(F.struct(c))[c].alias(c) for c in SITE],
        F.max(F.when(F.col("side") == "old", item)).alias("old"),
        F.max(F.when(F.col("side") == "new", item)).alias("new")).drop("_key", "_place")


def registry_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed or changed from ``old`` to ``new``.

    Rows equal in all six text columns cancel one for one. What is left of a site
    and manufacturer pairs up as changed: equal models first, then the others.
    Null equals null, and repeated rows count each time."""
    both = (old.select(*TEXT_COLUMNS, F.lit(-1).alias("n"))
            .unionByName(new.select(*TEXT_COLUMNS, F.lit(1).alias("n"))))
    left = (both.groupBy(*TEXT_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
            .withColumn("side", F.when(F.col("n") > 0, "new").otherwise("old"))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("n")))).drop("n", "_copy"))
    by_model = cut_lineage(_paired(left, (*SITE, "model"), ("energy_text",)))
    alone = by_model.where("old IS NULL OR new IS NULL").select(
        *SITE, F.coalesce("old", "new").alias("item"), F.when(F.col("old").isNull(), "new").otherwise("old").alias("side"))
    others = _paired(alone.select(*SITE, "item.*", "side"), SITE, ("model", "energy_text"))
    pairs = by_model.where("old IS NOT NULL AND new IS NOT NULL").unionByName(others)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.select(change.alias("change"), *SITE, F.col("old.model").alias("old_model"),
                        F.col("new.model").alias("new_model"), F.col("old.energy_text").alias("old_energy_text"),
                        F.col("new.energy_text").alias("new_energy_text"))


def registry_history(snapshots: DataFrame) -> DataFrame:
    """Since when and until when each record was listed: one row per record and
    stretch of consecutive snapshots that list it equally often (``machines``).

    ``valid_to`` is the first snapshot after the stretch, null if there is none.
    Rows with valid_from <= t < valid_to restore the registry of any time t."""
    times = snapshots.select("taken_at").distinct()
    # The window runs over one row per snapshot.
    order = Window.orderBy("taken_at")
    numbered = times.select("taken_at", F.row_number().over(order).alias("turn"), F.lead("taken_at").over(order).alias("next_at"))
    counts = snapshots.groupBy(*TEXT_COLUMNS, "taken_at").agg(F.count("*").alias("machines"))
    line = Window.partitionBy(*TEXT_COLUMNS).orderBy("turn")
    same = (F.lag("turn").over(line) == F.col("turn") - 1) & (F.lag("machines").over(line) == F.col("machines"))
    runs = (counts.join(numbered, "taken_at").withColumn("begins", F.when(same, 0).otherwise(1))
            .withColumn("run", F.sum("begins").over(line)))
    return runs.groupBy(*TEXT_COLUMNS, "machines", "run").agg(
        F.min("taken_at").alias("valid_from"), F.max_by("next_at", "turn").alias("valid_to")).drop("run")
