"""Document fingerprints from closed syncmers.

A run of K bytes is an anchor if its smallest inner run of S bytes lies at
either edge. Whether it is one depends on nothing outside it, so equal passages
have equal anchors wherever they stand. All anchors with their positions tell
which passages two texts share. A fingerprint is only the anchors with the
smallest hashes, in text order; two fingerprints tell how much of the texts is
alike and in the same order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclotab.llm.common import mixed, read_table, stored

K = 24
S = 8
#: Fingerprints take shorter anchors, so that half of a short text still has some.
PRINT_K = 8
PRINT_S = 4
ANCHORS = 64
MOST_RANGES = 16_384
#: Places of one anchor that are compared in one go, and the most anchors that are split for having more.
SPLIT = 1000
MOST_SPLIT = 500_000


def closed_syncmers(text: str, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in UTF-8 bytes) and hashes of a text's anchors. A text of fewer
    than ``k`` bytes is one anchor as a whole; an empty text has none. ``s`` is 2, 4
    or 8 and divides ``k``."""
    raw = text.encode()
    if len(raw) < k:
        return np.zeros(int(bool(raw)), np.int64), np.array([xxhash.xxh64_intdigest(raw)] if raw else [], np.uint64)
    run = np.frombuffer(raw, np.uint8).astype(np.uint64)
    width = 1
    while width < s:  # s bytes as one number
        run, width = (run[:-width] << np.uint64(8 * width)) | run[width:], 2 * width
    inner = mixed(run)
    window = k - s + 1
    least, width = inner, 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    n = len(inner) - window + 1
    least = np.minimum(least[:n], least[window - width:window - width + n])
    at = np.nonzero((inner[:n] == least) | (inner[window - 1:] == least))[0]
    hashes = inner[at]
    for part in range(s, k, s):
        hashes = mixed(hashes + run[at + part])
    return at, hashes


def fingerprint(text: str | None, anchors: int = ANCHORS) -> str:
    """The smallest anchor hashes, 8 hexadecimal digits each, in the order in which
    they first occur in the text."""
    hashes = closed_syncmers(text or "", PRINT_K, PRINT_S)[1] >> np.uint64(32)
    first = np.sort(np.unique(hashes, return_index=True)[1][:anchors])
    return hashes[first].astype(">u4").tobytes().hex()


def likeness(a: str, b: str, anchors: int = ANCHORS) -> float:
    """Estimated share of anchors that two texts have in common and in the same
    order (0 to 1): of two texts with swapped halves, only one half counts."""
    if not a or not b:
        return float(a == b)
    x, y = (np.frombuffer(bytes.fromhex(s), ">u4").astype(np.uint32) for s in (a, b))
    both = np.union1d(x, y)[:anchors]
    shared, in_x, in_y = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    near = shared <= both[-1]
    # ends[i] is the earliest place in y at which a common sequence of i + 1 anchors can end.
    ends: list[int] = []
    for place in in_y[near][np.argsort(in_x[near])].tolist():
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends) / len(both)


def anchor_positions(docs: DataFrame) -> DataFrame:
    """All anchors of all texts: ``doc_id``, ``at`` and ``length`` (in UTF-8 bytes)
    and ``anchor``, the hash. Rows without an id or a text have none."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                at, hashes = closed_syncmers(text)
                yield pd.DataFrame({"doc_id": doc_id, "at": at, "length": min(K, len(text.encode())),
                                    "anchor": hashes.view(np.int64)})

    return (docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
            .mapInPandas(find, "doc_id long, at long, length long, anchor long"))


def matching_spans(docs: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """The passages that texts of ``docs`` share with texts of ``others``, or with
    each other (every pair once, smaller id first).

    Gives ``doc_id``, ``other_id``, ``at``, ``other_at`` and ``length`` in UTF-8 bytes.
    Every shared passage of 2 K - S bytes or more is found, up to its outermost
    anchors. The places of a frequent anchor are dealt into parts on both sides,
    and each pair of parts is joined on its own.
    """
    left = stored(anchor_positions(docs), "anchors")
    right = left if others is None else stored(anchor_positions(others), "anchors")
    limit = max(SPLIT, (left.count() + right.count()) // MOST_SPLIT)
    sides = left.select("anchor", F.lit(1).alias("l"), F.lit(0).alias("r")).unionAll(
        right.select("anchor", F.lit(0).alias("l"), F.lit(1).alias("r")))
    # At most MOST_SPLIT anchors can have more than ``limit`` places, so their list is small.
    hot = F.broadcast(sides.groupBy("anchor").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
                      .where(F.greatest("l", "r") > limit).where("l > 0 AND r > 0")
                      .select("anchor", F.ceil(F.col("l") / limit).alias("l"), F.ceil(F.col("r") / limit).alias("r")))

    def dealt(places: DataFrame, own: str, other: str) -> DataFrame:
        parts, copies = (F.coalesce(F.col(c), F.lit(1)) for c in (own, other))
        return (places.join(hot, "anchor", "left")
                .withColumn(f"{own}_part", F.pmod(F.xxhash64("doc_id", "at"), parts))
                .withColumn(f"{other}_part", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1))).drop("l", "r"))

    met = dealt(left, "l", "r").join(
        dealt(right, "r", "l").select("anchor", "l_part", "r_part", F.col("doc_id").alias("other_id"),
                                      F.col("at").alias("other_at")), ["anchor", "l_part", "r_part"])
    if others is None:
        met = met.where("doc_id < other_id")
    # Anchors of one passage overlap or touch and are equally far apart in both texts.
    line = Window.partitionBy("doc_id", "other_id", "shift").orderBy("at")
    begins = F.coalesce(F.col("at") > F.lag(F.col("at") + F.col("length")).over(line), F.lit(True))
    runs = (met.withColumn("shift", F.col("other_at") - F.col("at")).withColumn("begins", begins.cast("int"))
            .withColumn("run", F.sum("begins").over(line)))
    return (runs.groupBy("doc_id", "other_id", "shift", "run")
            .agg(F.min("at").alias("at"), F.max(F.col("at") + F.col("length")).alias("end"))
            .select("doc_id", "other_id", "at", (F.col("at") + F.col("shift")).alias("other_at"),
                    (F.col("end") - F.col("at")).alias("length")))


def with_next(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``print`` and with ``next_text`` and
    ``next_print`` of the document before it by ``doc_id``; the first one's next is
    the last. Null ids come last; equal ids follow in order of their texts' hashes.

    Ids from all over the table cut it into ranges. Each range also gets the
    document that follows it, so no order over the whole table is needed.
    """
    least = -2 ** 63
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("doc_id", F.lit(least)).cast("long").alias("key"))
    facts = keyed.agg(F.count("*").alias("n"), F.max("key").alias("top")).first()
    cuts = [r.key for r in keyed.select("key").orderBy(F.xxhash64("key"), "key")
            .limit(min(MOST_RANGES, facts.n // 100)).collect()]
    ends = np.unique(np.array([*cuts, least if facts.top is None else facts.top], np.int64))

    @F.pandas_udf("print string, ranges array<int>")
    def prepare(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        own = np.searchsorted(ends, keys.to_numpy())
        follows = np.isin(keys.to_numpy(), ends)  # also follows the range above; the largest id follows the last
        return pd.DataFrame({"print": texts.map(fingerprint), "ranges": [
            [r, (r + 1) % len(ends)] if f else [r] for r, f in zip(own.tolist(), follows, strict=True)]})

    rows = (keyed.withColumn("made", prepare("key", "text"))
            .select("doc_id", "text", "key", F.col("made.print").alias("print"),
                    F.posexplode("made.ranges").alias("guest", "range")))
    order = Window.partitionBy("range").orderBy("guest", F.desc("key"), F.xxhash64("text"))
    return (rows.withColumns({"next_text": F.lead("text").over(order), "next_print": F.lead("print").over(order)})
            .where("guest = 0").drop("guest", "range", "key"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, and its text with the second half replaced by
    the beginning of the next document. Null texts count as empty."""

    @F.pandas_udf("print string, edited double, next double")
    def compare(edited: pd.Series, prints: pd.Series, following: pd.Series) -> pd.DataFrame:
        made = edited.map(fingerprint)
        return pd.DataFrame({"print": made, "edited": list(map(likeness, prints, made)),
                             "next": list(map(likeness, prints, following))})

    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substr("next_text", F.lit(1), half))
    rows = (with_next(docs).withColumn("n_chars", F.char_length("text").cast("long"))
            .withColumn("edited", edited).withColumn("made", compare("edited", "print", "next_print")))
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                       F.col("print").alias("fingerprint"), F.col("made.print").alias("edited_fingerprint"),
                       F.col("made.edited").alias("near_edited"), F.col("made.next").alias("near_next"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they hold up when half a text changes."""
    return compare_edited(read_table(spark, data_dir, "documents"))
