"""Manufacturer name keys, alias rules and the canon of labels.

The canon is the set of labels names resolve to. It starts as the stored
canon plus nine seed labels, near-duplicates are grouped (each label joins
the earliest group whose first member is similar enough), and every group is
represented by one label.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cyclotab.functions.similarity import sorted_tokens
from cyclotab.functions.text import clean_label, light_key, strong_key
from cyclotab.operators.ordering import ordered
from cyclotab.operators.similarity import similarity_join
from cyclotab.session import cut_lineage

# The nine seed labels of the manufacturer canon.
SEED_CANON = (
    "Rosatom",
    "Advanced Cyclotron Systems, Inc. (ACSI)",
    "Siemens Healthineers",
    "Avelion (Alcen)",
    "Best Cyclotron Systems (BCS)",
    "Sichuan Longevous Beamtech Co., Ltd (LBT)",
    "TCC (The Cyclotron Corporation)",
    "Scanditronix",
    "Sumitomo",
)

MATCH_THRESHOLD = 93
CLUSTER_THRESHOLD = 95
ACCEPT_THRESHOLD = 90


def with_keys(df: DataFrame, src: str, label: str = "label", cleaned: bool = False) -> DataFrame:
    """Add the cleaned label, light key k, strong key ks and the token-sorted
    strong key tks of column ``src`` (``cleaned``: src is already a label)."""
    lab = F.col(src) if cleaned else clean_label(src)
    return (df.withColumn(label, lab)
            .withColumn("k", light_key(F.col(label)))
            .withColumn("ks", strong_key(F.col(label)))
            .withColumn("tks", sorted_tokens(F.col("ks"))))


def _has(col: str, *words: str):
    cond = F.lit(False)
    for w in words:
        cond = cond | F.col(col).contains(w)
    return cond


def alias_rule_columns():
    """(rule number, label) of the first alias rule that fires on k and ks,
    both null when none does. 'Has' is a substring test and w is the first
    word of k."""
    w = F.split(F.col("k"), " ")[0]
    ks = F.col("ks")
    rules = [
        ("Rosatom", _has("k", "rosatom", "rossatom") | _has("ks", "rosatom", "rossatom")),
        ("Advanced Cyclotron Systems, Inc. (ACSI)",
         w.isin("acsi", "asci") | ks.isin("acsi", "asci")
         | _has("k", "advanced cyclotron systems") | _has("ks", "advanced cyclotron")),
        ("Siemens Healthineers", _has("k", "siemens") | _has("ks", "siemens") | (w == "cti") | (ks == "cti")),
        ("Avelion (Alcen)", _has("k", "pmb") | _has("ks", "pmb", "alcen", "avelion")),
        ("Best Cyclotron Systems (BCS)",
         (w == "abt") | (ks == "abt") | _has("k", "advanced beam technologies", "best cyclotron systems", "bcs")
         | _has("ks", "bcs", "best cyclotron")),
        ("Sichuan Longevous Beamtech Co., Ltd (LBT)", _has("ks", "longevous") | ks.rlike("(^| )lbt( |$)")),
        ("TCC (The Cyclotron Corporation)", _has("ks", "tcc") | (_has("ks", "cyclotron") & _has("ks", "corporation"))),
        ("Scanditronix", _has("ks", "scanditronix")),
        ("Sumitomo", _has("ks", "sumitomo", "sumotomo")),
    ]
    rule = F.lit(None).cast("int")
    label = F.lit(None).cast("string")
    for i, (lab, cond) in reversed(list(enumerate(rules, start=1))):
        rule = F.when(cond, F.lit(i)).otherwise(rule)
        label = F.when(cond, F.lit(lab)).otherwise(label)
    return rule, label


def name_keys(raw_names: DataFrame, col: str = "manufacturer") -> DataFrame:
    """One row per distinct non-null raw value: raw, label, k, ks."""
    names = raw_names.select(F.col(col).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return with_keys(names, "raw").select("raw", "label", "k", "ks")


def alias_rules(keys: DataFrame) -> DataFrame:
    """raw, rule, label of the first alias rule that fires (nulls if none)."""
    rule, label = alias_rule_columns()
    return keys.select("raw", rule.alias("rule"), label.alias("label"))


def name_counts(registry: DataFrame, col: str = "manufacturer") -> DataFrame:
    """Distinct non-empty cleaned names with their row count (name, n)."""
    return (registry.where(F.col(col).isNotNull())
            .select(clean_label(col).alias("name"))
            .where(F.col("name") != "")
            .groupBy("name").agg(F.count(F.lit(1)).alias("n")))


def distinct_names(registry: DataFrame, col: str = "manufacturer") -> DataFrame:
    """Distinct non-empty cleaned names with their visiting order (ascending
    code-point order) and row count: name, ord, n."""
    return ordered(name_counts(registry, col), "name").select("name", "ord", "n")


def canon_union(decisions: DataFrame, seeds=SEED_CANON) -> DataFrame:
    """Stored canon labels united with the seed labels: label, seed."""
    spark = decisions.sparkSession
    stored = (decisions.where((F.col("kind") == "canon") & F.col("label").isNotNull() & (F.col("label") != ""))
              .select("label").distinct().withColumn("seed", F.lit(False)))
    seed_df = spark.createDataFrame([(s,) for s in seeds], "label string").withColumn("seed", F.lit(True))
    return (stored.unionByName(seed_df).groupBy("label").agg(F.max("seed").alias("seed")))


#: Links that one pass over the nodes in order decides at once.
FEW_LINKS = 200_000


def ordered_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Leaders of a greedy pass in node order: a node leads unless an earlier
    neighbour leads. ``nodes`` has ``id``; ``edges`` has (a, b) with a before b.
    Where ``edges`` has ``calls``, a node with calling edges leads only if one of
    those comes from a leader, and no other edge does; one that calls itself waits
    for another to do so.

    Large graphs are decided in parallel rounds (Blelloch, Fineman and Shun, SPAA
    2012): a node is settled once its earlier neighbours are, or as soon as one
    that rules it out leads. When FEW_LINKS or fewer lead to open nodes, a single
    pass over them ends it, so long chains take no round per link. Returns
    (id, leader boolean).
    """
    calls = F.col("calls") if "calls" in edges.columns else F.lit(False)
    links = cut_lineage(edges.select("a", "b", calls.alias("calls")).distinct())
    waiting = links.select(F.col("b").alias("id")).distinct().withColumn("waits", F.lit(True))
    status = nodes.select("id").join(waiting, "id", "left").select(
        "id", F.when(F.col("waits").isNull(), F.lit(True)).alias("leader"))
    while True:
        known = links.join(status.select(F.col("id").alias("a"), F.col("leader").alias("leads")), "a")
        few = known.limit(FEW_LINKS + 1).collect()
        if len(few) <= FEW_LINKS:
            break
        leads = F.coalesce("leads", F.lit(False))
        seen = known.groupBy(F.col("b").alias("id")).agg(
            F.max(leads & ~F.col("calls")).alias("ruled_out"), F.max(leads & F.col("calls")).alias("called"),
            F.max("calls").alias("on_call"), F.max(F.col("leads").isNull() & (F.col("a") != F.col("b"))).alias("open"))
        status = cut_lineage(status.join(seen, "id", "left").select("id", F.coalesce(
            "leader", F.when(F.col("ruled_out"), F.lit(False))
            .when(~F.col("open"), F.col("called") | ~F.col("on_call"))).alias("leader")))
        still = status.where(F.col("leader").isNull()).select(F.col("id").alias("b"))
        links = cut_lineage(links.join(still, "b", "left_semi"))

    decided: dict = {}
    for node, ahead in groupby(sorted(few, key=lambda r: r["b"]), key=lambda r: r["b"]):
        ahead = [(decided.get(r["a"], r["leads"]), r["calls"]) for r in ahead]
        called = (True, True) in ahead or not any(by_call for _, by_call in ahead)
        decided[node] = called and (True, False) not in ahead
    found = nodes.sparkSession.createDataFrame(list(decided.items()), StructType([
        StructField("id", nodes.schema["id"].dataType), StructField("found", BooleanType())]))
    return status.join(found, "id", "left").select("id", F.coalesce("leader", "found").alias("leader"))


def canon_clusters(canon: DataFrame, threshold: float = CLUSTER_THRESHOLD) -> DataFrame:
    """label, leader, group_size: each label in code-point order joins the
    earliest group whose leader scores >= threshold against it, else leads.

    Labels with equal keys always share a group, so only the first label of
    each key is compared."""
    keyed = with_keys(canon.select("label").distinct(), "label", label="label", cleaned=True).select("label", "tks")
    keyed = cut_lineage(keyed.withColumn("id", F.min("label").over(Window.partitionBy("tks"))))
    firsts = keyed.where(F.col("label") == F.col("id")).select("id", "tks")
    pairs = similarity_join(firsts, "id", "tks", firsts, "id", "tks", threshold)
    edges = cut_lineage(pairs.where(F.col("left_id") < F.col("right_id")).select(
        F.col("left_id").alias("a"), F.col("right_id").alias("b")))
    status = ordered_leaders(firsts, edges)
    leaders = status.where(F.col("leader")).select(F.col("id").alias("a"))
    member_of = edges.join(leaders, "a").groupBy(F.col("b").alias("id")).agg(F.min("a").alias("first"))
    assigned = (keyed.join(status, "id").join(member_of, "id", "left")
                .select("label", F.when(F.col("leader"), F.col("id")).otherwise(F.col("first")).alias("leader")))
    sizes = assigned.groupBy("leader").agg(F.count(F.lit(1)).alias("group_size"))
    return assigned.join(sizes, "leader").select("label", "leader", "group_size")


def canon_representatives(clusters: DataFrame) -> DataFrame:
    """label, representative: per group, prefer a cleaned label holding both
    '(' and ')', then the longest cleaned label, then the first label."""
    c = clean_label("label")
    scored = clusters.withColumn(
        "pref", F.struct(
            F.when(c.contains("(") & c.contains(")"), 0).otherwise(1).alias("p"),
            (-F.length(c)).alias("l"),
            F.col("label").alias("x")))
    reps = scored.groupBy("leader").agg(F.min_by("label", "pref").alias("representative"))
    return clusters.join(reps, "leader").select("label", "representative")
