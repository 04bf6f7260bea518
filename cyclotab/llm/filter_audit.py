"""What each filter of a corpus removes, alone and after others, in every order.

A filter set lets a document pass if the document fails none of its filters. With
five filters there are 32 sets, so a document is one 32-bit word: bit S is set if
it survives set S. Adding up the words bit by bit gives the survivors of all sets
in one pass, and every count of every filter order is a difference of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.llm.common import read_table, stored
from cyclotab.session import ship_package

#: Short, repetitive, shouting, markup-like, copied.
FILTERS = "ABCDE"
SETS = 1 << len(FILTERS)
COPIED = 1 << FILTERS.index("E")

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SIGNS = b"#$%&*|"


def failures(text: bytes) -> int:
    """The filters that a UTF-8 text fails by itself, as a bit each: under 200
    words; under half of its words distinct; more than 3 % capitals; a sign of markup."""
    words = text.split()  # of bytes: at ASCII white space only
    characters = len(text.decode(errors="replace"))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * characters) << 2 | (len(text.translate(None, _SIGNS)) < len(text)) << 3)


def surviving_sets(failed: int) -> int:
    """The word of a document that fails the filters ``failed``."""
    return sum(1 << s for s in range(SETS) if not s & failed)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    Three words add up to a word of sums and one of carries, which counts twice,
    for all bits at once. So a third of the words is left after each step, until
    there are at most two of each weight.
    """
    counts = np.zeros(SETS, np.int64)
    places = np.arange(SETS, dtype=np.uint32)
    level, weight = words.astype(np.uint32), 1
    while len(level):
        carries = []
        while len(level) > 2:
            third = len(level) // 3
            a, b, c = level[:third], level[third:2 * third], level[2 * third:3 * third]
            half = a ^ b
            carries.append((a & b) | (half & c))
            level = np.concatenate([half ^ c, level[3 * third:]])
        counts += weight * ((level[:, None] >> places) & 1).sum(0, dtype=np.int64)
        level, weight = np.concatenate(carries) if carries else level[:0], 2 * weight
    return counts


def _checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [t or b"" for t in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "part": batch["part"],
                            "failed": [failures(t) for t in texts], "digest": [sha256(t).digest() for t in texts]})


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        groups = [(*group, positional_counts(rows["word"].to_numpy()))
                  for group, rows in batch.groupby(["part", "good", "toxic"])]
        yield pd.DataFrame(groups, columns=["part", "good", "toxic", "survivors"])


def count_survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``filter_set`` and the documents that survive it: ``kept`` of
    all, ``good`` and ``toxic`` of those with that label.

    Only the first document of equal texts passes the filter for copies. All
    documents are counted as copies, and the first of each text once more with
    the sets that it survives beyond that: no text, however common, gathers its rows.
    """
    ship_package(docs.sparkSession)
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    own = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"))
    checked = own.mapInPandas(_checked, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, "
                                        "failed int, digest binary")
    marked = stored(checked.join(marks, "doc_id", "left").select(
        "doc_id", "part", "failed", "digest", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]), "checked")
    # Documents without an id come after all others.
    first = marked.groupBy("digest").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("late"), "doc_id", "part", "good", "toxic", "failed")).alias("d")).select("d.*")

    table = [surviving_sets(f) for f in range(SETS)]

    def word(failed: Column) -> Column:
        return F.element_at(F.array(*[F.lit(w).cast("long") for w in table]), (failed + 1).cast("int"))

    as_copy = word(F.col("failed") + COPIED)
    words = marked.select("part", "good", "toxic", as_copy.alias("word")).unionByName(
        first.select("part", "good", "toxic", word(F.col("failed")).bitwiseXOR(as_copy).alias("word")))
    counts = words.mapInPandas(_counted, "part string, good boolean, toxic boolean, survivors array<long>")
    sets = counts.select("part", "good", "toxic", F.posexplode("survivors").alias("filter_set", "n"))
    return sets.groupBy("part", "filter_set").agg(
        F.sum("n").alias("kept"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def audit_orders(survivors: DataFrame) -> DataFrame:
    """The counts of every step of every filter order, from ``count_survivors``."""
    per_part = survivors.groupBy("part").agg(*[F.map_from_entries(F.collect_list(F.struct("filter_set", c))).alias(c)
                                               for c in ("kept", "good", "toxic")])
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = per_part.select("*", F.explode(F.array(*map(F.lit, orders))).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))

    def bit(letter: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), F.ascii(letter) - ord("A"))

    own = bit(F.substring("filter_order", F.col("step"), F.lit(1)))
    before = F.aggregate(F.sequence(F.lit(0), F.col("step") - 1), F.lit(0), lambda acc, i: acc + F.when(
        i > 0, bit(F.substring("filter_order", i, F.lit(1)))).otherwise(0))
    steps = steps.withColumns({"own": own, "before": before})

    def left(column: str, filters: Column) -> Column:
        return F.element_at(F.col(column), filters.cast("int"))

    everything = F.lit(SETS - 1)
    after = F.col("before") + F.col("own")
    removed = left("kept", F.col("before")) - left("kept", after)
    counts = steps.select(
        "part", "filter_order", "step", "own", left("kept", after).alias("kept"), removed.alias("removed"),
        (left("kept", F.lit(0)) - left("kept", F.col("own")) - removed).alias("redundant"),
        (left("kept", everything - F.col("own")) - left("kept", everything)).alias("unique_fails"),
        *[(left(c, F.col("before")) - left(c, after)).alias(f"{c}_lost") for c in ("good", "toxic")])
    shares = counts.groupBy("part", "own").agg(F.sum("removed").alias("shapley"))
    return counts.join(shares, ["part", "own"]).drop("own")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part (language; null: empty), filter order and step what the step's
    filter removes, leaves and repeats.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``; other columns are left out. Null texts are empty.
    Of repeated rows all but one are copies; a document with several labels has
    each of them. Without documents there are no rows.
    """
    return audit_orders(count_survivors(docs, labels))


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five filters over all documents."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
