"""Importance resampling: draw the documents whose words are most like a target's.

Features (words, and pairs of neighbouring words if wanted) fall into buckets by
their CRC-32. A bucket that is more frequent in the target than in the documents
gains, and a document weighs as much as its features gain on average. A random
term that depends on the document alone turns the highest scores into a draw.

The target's frequent words and pairs are known beforehand: tasks get the CRC
state after each word, from which the CRC of any pair goes on, and the bucket of
each pair. All other features take their CRC directly. Both ways give the same
buckets, so totals and weights are exact whatever is known.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.llm.common import read_table, stored
from cyclotab.operators.ordering import ordered
from cyclotab.session import ship_package

BUCKETS = 10_000
#: Frequent words, and frequent pairs, that every task gets.
HEAD = 20_000
#: Bytes of text whose features are counted together.
GROUP_BYTES = 1 << 22

_BYTES = bytes(range(256))
_KEPT = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
#: A-Z as a-z, and a space for every character that is in no word.
_FOLD = bytes(b if b in _KEPT else 32 for b in _BYTES.lower())


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of digits, a-z (A-Z become these) and all that is not ASCII."""
    return (text or b"").translate(_FOLD).split()


@dataclass
class Head:
    """CRC-32 of frequent words, and buckets of frequent pairs."""

    longest: int = 1
    buckets: int = BUCKETS
    states: dict[bytes, int] = field(default_factory=dict)
    pairs: dict[tuple[bytes, bytes], int] = field(default_factory=dict)

    def features(self, text: bytes | None) -> list[bytes | tuple[bytes, bytes]]:
        """Words and, if wanted, pairs of neighbours, repeats included."""
        found = words(text)
        return [*found, *pairwise(found)] if self.longest == 2 else found

    def bucket(self, feature: bytes | tuple[bytes, bytes]) -> int:
        if isinstance(feature, bytes):
            state = self.states.get(feature)
            return (crc32(feature) if state is None else state) % self.buckets
        known = self.pairs.get(feature)
        if known is not None:
            return known
        first, second = feature
        state = self.states.get(first)
        return crc32(b" " + second, crc32(first) if state is None else state) % self.buckets


def _groups(texts: Iterable[bytes | None]) -> Iterator[list[bytes | None]]:
    group: list[bytes | None] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text or b"")
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    yield group


def learn_head(target: DataFrame, longest: int = 1, buckets: int = BUCKETS, size: int = HEAD) -> Head:
    """The ``size`` most frequent words, and pairs if ``longest`` is 2, of all target texts."""
    if longest not in (1, 2):
        raise ValueError("features are single words, or words and pairs")
    plain = Head(longest, buckets)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in _groups(batch["text"]):
                times = Counter(f for text in group for f in plain.features(text))
                yield pd.DataFrame({"feature": [f if isinstance(f, bytes) else b" ".join(f) for f in times],
                                    "pair": [isinstance(f, tuple) for f in times], "n": list(times.values())})

    counts = (target.select(F.col("text").cast("binary").alias("text"))
              .mapInPandas(counted, "feature binary, pair boolean, n long").groupBy("pair", "feature").agg(F.sum("n").alias("n")))
    head = Head(longest, buckets)
    for pair in (False, True)[:longest]:
        for row in counts.where(F.col("pair") == pair).orderBy(F.desc("n"), "feature").limit(size).collect():
            if pair:
                first, second = bytes(row["feature"]).split(b" ")
                head.pairs[first, second] = plain.bucket((first, second))
            else:
                head.states[bytes(row["feature"])] = crc32(row["feature"])
    return head


def bucket_totals(texts: DataFrame, head: Head) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros(head.buckets, np.int64)
        for batch in batches:
            for group in _groups(batch["text"]):
                times = Counter(f for text in group for f in head.features(text))
                at = np.fromiter(map(head.bucket, times), np.int64, len(times))
                np.add.at(totals, at, np.fromiter(times.values(), np.int64, len(times)))
        found = np.flatnonzero(totals)
        yield pd.DataFrame({"bucket": found, "n": totals[found]})

    rows = (texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(counted, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    totals = np.zeros(head.buckets, np.int64)
    for bucket, n in rows:
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in
    the target, rounded down; every bucket counts one feature more than it has."""
    s, t, size = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + size) / ((a + 1) * (t + size))))
                     for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, head: Head, gains: np.ndarray) -> DataFrame:
    """``doc_id``, its number of features and their mean gain, rounded down (0 without any)."""

    @F.pandas_udf("n_features long, weight long")
    def weighed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in _groups(texts):
            split = [head.features(text) for text in group]
            gain = {f: int(gains[head.bucket(f)]) for f in set().union(*split)}
            rows += [(len(fs), sum(map(gain.__getitem__, fs)) // len(fs) if fs else 0) for fs in split]
        return pd.DataFrame(rows, columns=["n_features", "weight"])

    return docs.select("doc_id", weighed(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` features or more.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every
    document; the rank is null where it is not drawn. Only ``doc_id`` and ``text``
    are read. Null texts have no features; equal scores go to the smaller
    ``doc_id``, and repeated rows are drawn one by one. Without a target all
    features gain alike; without documents there are no rows.
    """
    ship_package(docs.sparkSession)
    head = learn_head(target, longest, buckets)
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
              .cast("double") + 0.5) / 2 ** 32
    scored = stored(weigh(docs, head, gains).select(
        "*", (F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))).alias("score")), "scored")
    enough = F.col("n_features") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    placed = ordered(scored.select("*", (~enough).alias("short"), (-F.col("score")).alias("low")),
                     ["short", "low", "doc_id"], "place")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents towards the words of the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
