"""Similarity joins on token-sort score, without comparing every pair.

Two keys can reach a score threshold t only if their lengths are close and
they differ by at most d = floor((100 - t) * (la + lb) / 100) insert/delete
edits. Splitting the right key into d + 1 segments, one segment must then
appear unedited in the left key, shifted by at most d positions (the
pigeonhole principle used by Pass-Join, Li et al., PVLDB 2011). Both sides
emit those segment signatures, an equi-join on them yields every candidate
pair, and only candidates are scored exactly. The join shuffles on the
signature, so neither side has to fit in memory.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclotab.functions.similarity import sorted_score, sorted_score_udf
from cyclotab.session import cut_lineage


def _len_range(t: float, n):
    lo = F.when(n == 0, F.lit(0)).otherwise(F.ceil(F.lit(t) * n / F.lit(200 - t)))
    hi = F.when(n == 0, F.lit(0)).otherwise(F.floor(F.lit(200 - t) * n / F.lit(t)))
    return F.sequence(lo.cast("int"), hi.cast("int"))


def _edits(t: float, la, lb):
    return F.floor(F.lit(100 - t) * (la + lb) / F.lit(100)).cast("int")


def _seg_layout(df: DataFrame) -> DataFrame:
    """Add segment length ``sl`` and start ``sp`` (0-based) of segment ``i`` of a
    string of length ``lb`` cut into d + 1 near-equal parts."""
    k = F.col("d") + 1
    base = F.floor(F.col("lb") / k).cast("int")
    extra = (F.col("lb") % k).cast("int")
    short = k - extra
    return df.withColumns({
        "sl": base + F.when(F.col("i") >= short, 1).otherwise(0),
        "sp": F.col("i") * base + F.greatest(F.lit(0), F.col("i") - short),
    })


def similarity_join(left: DataFrame, left_id: str, left_key: str,
                    right: DataFrame, right_id: str, right_key: str,
                    threshold: float) -> DataFrame:
    """All (left_id, right_id, score) pairs whose keys score >= ``threshold``.

    Keys must already be token-sorted (see ``sorted_tokens``). Ids must be
    unique on each side. The output holds matches only.
    """
    t = float(threshold)
    lid, rid = "l_id", "r_id"
    L = left.select(F.col(left_id).alias(lid), F.col(left_key).alias("lkey")).where(F.col("lkey").isNotNull())
    R = right.select(F.col(right_id).alias(rid), F.col(right_key).alias("rkey")).where(F.col("rkey").isNotNull())

    # Right side: one signature per segment, for every edit budget it may need.
    rs = (R.withColumn("lb", F.length("rkey"))
          .withColumn("la", F.explode(_len_range(t, F.col("lb"))))
          .withColumn("d", _edits(t, F.col("la"), F.col("lb")))
          .select(rid, "rkey", "lb", "d").distinct()
          .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("d")))))
    rs = _seg_layout(rs).select(rid, "rkey", "lb", "d", "i",
                                F.substring(F.col("rkey"), F.col("sp") + 1, F.col("sl")).alias("sig"))

    # Left side: every substring that could be an unedited right segment.
    ls = (L.withColumn("la", F.length("lkey"))
          .withColumn("lb", F.explode(_len_range(t, F.col("la"))))
          .withColumn("d", _edits(t, F.col("la"), F.col("lb")))
          .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("d")))))
    ls = _seg_layout(ls)
    lo = F.greatest(F.lit(0), F.col("sp") - F.col("d"))
    hi = F.least(F.col("la") - F.col("sl"), F.col("sp") + F.col("d"))
    ls = (ls.withColumn("q", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))))
          .select(lid, "lkey", "lb", "d", "i",
                  F.substring(F.col("lkey"), F.col("q") + 1, F.col("sl")).alias("sig")))

    cand = (ls.join(rs, ["lb", "d", "i", "sig"])
            .select(lid, "lkey", rid, "rkey").dropDuplicates([lid, rid]))
    scored = cand.withColumn("score", sorted_score_udf(F.col("lkey"), F.col("rkey")))
    return (scored.where(F.col("score") >= F.lit(t))
            .select(F.col(lid).alias(left_id if left_id != right_id else "left_id"),
                    F.col(rid).alias(right_id if left_id != right_id else "right_id"),
                    "score"))


def best_match(left: DataFrame, left_id: str, left_key: str,
               right: DataFrame, right_id: str, right_key: str,
               threshold: float) -> DataFrame:
    """Per left id, the right id with the highest score >= ``threshold``;
    ties go to the smallest right id. Left ids without a match are absent."""
    pairs = similarity_join(left, left_id, left_key, right, right_id, right_key, threshold)
    lcol = left_id if left_id != right_id else "left_id"
    rcol = right_id if left_id != right_id else "right_id"
    return pairs.groupBy(lcol).agg(
        F.min_by(F.struct(F.col(rcol), F.col("score")),
                 F.struct(-F.col("score"), F.col(rcol))).alias("b")
    ).select(lcol, F.col("b")[rcol].alias(rcol), F.col("b.score").alias("score"))


# Rows of either side that one task compares with each other.
BLOCK_ROWS = 2000


def _best_in_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """The best-scoring right key of each left key. A common subsequence has no more
    characters than the keys share, which bounds every score; keys are compared in
    order of that bound, until no other can win."""
    right = right.sort_values("r_id")
    ids, others = right["r_id"].tolist(), right["r_key"].tolist()
    sizes = np.array(list(map(len, others)))
    columns = {c: i for i, c in enumerate(sorted(set("".join(others))))}
    counts = np.zeros((len(others), len(columns)), np.int32)
    np.add.at(counts, (np.repeat(np.arange(len(others)), sizes), [columns[c] for key in others for c in key]), 1)
    found = []
    for lid, key in zip(left["l_id"], left["l_key"], strict=True):
        own = np.bincount([columns[c] for c in key if c in columns], minlength=len(columns))
        total = sizes + len(key)
        bound = np.where(total == 0, 100.0, 200.0 * np.minimum(counts, own).sum(1) / np.maximum(total, 1))
        best, at = -1.0, len(ids)
        for j in np.argsort(-bound, kind="stable").tolist():
            if bound[j] < best:
                break
            score = sorted_score(key, others[j])
            if score > best or (score == best and j < at):
                best, at = score, j
        found.append((lid, ids[at], best))
    return pd.DataFrame(found, columns=["l_id", "r_id", "score"])


def best_score_any(left: DataFrame, left_id: str, left_key: str,
                   right: DataFrame, right_id: str, right_key: str, threshold: float) -> DataFrame:
    """Per left id, the best-scoring right id and its score, however low.

    The similarity join settles every row with a score from ``threshold`` on.
    For the others both sides are cut into blocks and every pair of blocks is a
    task, so neither side is ever held whole; within it few keys are compared.
    """
    matched = cut_lineage(best_match(left, left_id, left_key, right, right_id, right_key, threshold))
    rest = cut_lineage(left.join(matched, left_id, "left_anti").where(F.col(left_key).isNotNull())
                       .select(F.col(left_id).alias("l_id"), F.col(left_key).alias("l_key")))
    others = right.where(F.col(right_key).isNotNull()).select(F.col(right_id).alias("r_id"), F.col(right_key).alias("r_key"))
    rows, columns = rest.count() // BLOCK_ROWS + 1, others.count() // BLOCK_ROWS + 1

    def dealt(df, own, own_blocks, other, other_blocks, key):
        return (df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))

    schema = f"l_id {left.schema[left_id].dataType.simpleString()}, " \
             f"r_id {right.schema[right_id].dataType.simpleString()}, score double"
    scored = (dealt(rest, "row", rows, "col", columns, "l_id").groupBy("row", "col")
              .cogroup(dealt(others, "col", columns, "row", rows, "r_id").groupBy("row", "col"))
              .applyInPandas(_best_in_block, schema))
    best = scored.groupBy("l_id").agg(F.min_by(F.struct("r_id", "score"), F.struct(-F.col("score"), "r_id")).alias("b"))
    return matched.select(left_id, right_id, "score").unionByName(best.select(
        F.col("l_id").alias(left_id), F.col("b.r_id").alias(right_id), F.col("b.score").alias("score")))
