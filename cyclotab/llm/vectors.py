"""Near-duplicate embeddings by an inverted multi-index.

Either half of a vector has a codebook of its own; the two nearest codewords
name a cell of their product grid. A vector is compared with the vectors of the
cells nearest to it, visited in order of distance until the target recall.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.llm.common import read_table, stored
from cyclotab.llm.components import connected_components

LEAST_COSINE = 0.9
RECALL = 0.98
#: Vectors that the codebooks are fitted on, and the most codewords of a half.
FIT_ROWS = 10_000
CODEWORDS = 512
#: Vectors that a cell should hold, and the most that one task compares with as many others.
CELL_ROWS = 1000
BLOCK_ROWS = 2000


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (x ** 2).sum(1)[:, None] + (words ** 2).sum(1) - 2 * x @ words.T


def _codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    words = x[:size].copy()
    for _ in range(rounds):
        near = _distances(x, words).argmin(1)
        sums = np.zeros_like(words)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=len(words))
        words[n > 0] = sums[n > 0] / n[n > 0, None]
    return words


class MultiIndex:
    """Codebooks of both halves, and how much further than its own cell a vector looks."""

    def __init__(self, sample: np.ndarray, size: int, recall: float, cosine: float) -> None:
        self.half = sample.shape[1] // 2
        self.books = [_codebook(part, min(size, len(sample))) for part in self._halves(sample)]
        # Partners at random cosines from the threshold to 1 show how far away cells of true pairs lie.
        rng = np.random.default_rng(0)
        side = rng.normal(size=sample.shape)
        side -= (side * sample).sum(1)[:, None] * sample
        side /= np.maximum(np.linalg.norm(side, axis=1), 1e-12)[:, None]
        near = rng.uniform(cosine, 1, len(sample))[:, None]
        first, second = self.distances(sample)
        cell = self.cells(near * sample + np.sqrt(1 - near ** 2) * side)
        rows, width = np.arange(len(sample)), len(self.books[1])
        self.reach = float(np.quantile(first[rows, cell // width] + second[rows, cell % width]
                                       - first.min(1) - second.min(1), recall)) + 1e-9

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :self.half], x[:, self.half:]

    def distances(self, x: np.ndarray) -> list[np.ndarray]:
        return [_distances(part, book) for part, book in zip(self._halves(x), self.books, strict=True)]

    def cells(self, x: np.ndarray) -> np.ndarray:
        first, second = self.distances(x)
        return first.argmin(1) * len(self.books[1]) + second.argmin(1)

    def visits(self, x: np.ndarray) -> list[list[int]]:
        """Cells within reach of each vector, its own first, then by distance. Walking
        both halves' sorted distances, a step that is too far ends its row."""
        out = []
        for first, second in zip(*self.distances(x), strict=True):
            i, j = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
            limit = first[i[0]] + second[j[0]] + self.reach
            found = []
            for a in i:
                here = j[:np.searchsorted(second[j], limit - first[a], "right")]
                if not len(here):
                    break
                found += zip(first[a] + second[here], a * len(second) + here, strict=True)
            own = int(i[0]) * len(second) + int(j[0])
            out.append([own] + [int(c) for _, c in sorted(found) if c != own])
        return out


def fit_indexes(vectors: DataFrame, recall: float = RECALL, cosine: float = LEAST_COSINE) -> dict[int, MultiIndex]:
    """An index for each length of vectors among at most FIT_ROWS, chosen by a hash
    of their id. The number of codewords grows with the vectors of that length."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("embedding").toPandas()["embedding"]
    samples = {int(width): _unit(np.stack(group)) for width, group in rows.groupby(rows.map(len))}
    share = vectors.count() / max(1, len(rows))
    return {width: MultiIndex(sample, min(CODEWORDS, max(1, round((share * len(sample) / CELL_ROWS) ** 0.5))), recall, cosine)
            for width, sample in samples.items()}


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _linked(cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks of a cell: each vector's number of links, and
        one other vector through which all vectors connected here are connected."""
        low, high = rows["low"].iloc[0], rows["high"].iloc[0]
        ids, own, block = (rows[c].to_numpy() for c in ("vec_id", "own", "block"))
        x = _unit(np.stack(rows["embedding"]))
        left, right = np.nonzero(block == low)[0], np.nonzero(block == high)[0]
        pairs = []
        for start in range(0, len(left), 500):
            part = left[start:start + 500]
            a, b = np.nonzero(x[part] @ x[right].T >= cosine)
            a, b = part[a], right[b]
            fine = (own[a] | own[b]) & ((a < b) if low == high else True)
            pairs.append(np.stack([a[fine], b[fine]]))
        a, b = np.concatenate(pairs, axis=1) if pairs else np.empty((2, 0), int)
        copies, links = rows["copies"].to_numpy(), np.zeros(len(ids), np.int64)
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root, before = ids.copy(), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
        found = links > 0
        return pd.DataFrame({"vec_id": ids[found], "links": links[found], "root": root[found]})

    return compare


def link_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of
    ``vectors`` (``vec_id``, ``embedding``).

    Equal vectors are compared once and count as often as they occur. Vectors
    that are null, zero or hold a null or non-finite component link with
    nothing. Vectors link with those of their own length; a length too rare for
    an index of its own is compared whole. Rows that repeat an id are linked
    vectors of their own; they share the id's component.
    """
    rows = vectors.select("vec_id", "embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(sound & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keyed = stored(rows.where(usable).select("vec_id", "embedding", F.xxhash64("embedding").alias("h1"),
                                             F.xxhash64(F.lit(1), "embedding").alias("h2")), "vectors")
    groups = stored(keyed.groupBy("h1", "h2").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"),
                                                  F.first("embedding").alias("embedding")), "distinct")
    distinct = groups.select(F.col("first").alias("vec_id"), "copies", "embedding")
    indexes = fit_indexes(distinct, recall, cosine)
    members = keyed.select("vec_id", "h1", "h2").join(groups.drop("embedding"), ["h1", "h2"])
    if not indexes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))

    @F.pandas_udf("array<int>")
    def visits(batch: pd.Series) -> pd.Series:
        found = pd.Series([[0]] * len(batch), batch.index, object)
        for width, group in batch.groupby(batch.map(len)):
            if width in indexes:
                found[group.index] = pd.Series(indexes[width].visits(_unit(np.stack(group))), group.index)
        return found

    # A pair is compared in the cell of the larger number, which the other vector visits.
    visited = (distinct.withColumns({"cells": visits("embedding"), "width": F.size("embedding")})
               .withColumn("home", F.col("cells")[0])
               .withColumn("cell", F.explode(F.filter("cells", lambda c: c >= F.col("cells")[0])))
               .select("vec_id", "copies", "embedding", "width", "cell", (F.col("cell") == F.col("home")).alias("own")))
    visited = stored(visited, "visits")
    blocks = visited.groupBy("width", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = (visited.join(blocks, ["width", "cell"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    found = stored(dealt.groupBy("width", "cell", "low", "high").applyInPandas(
        _linked(cosine), "vec_id long, links long, root long"), "links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "first")
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    known = (members.join(links, "first", "left")
             .join(components.withColumnRenamed("node", "first"), "first", "left")
             .groupBy("vec_id").agg(F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                    F.min(F.coalesce("component_id", "first")).alias("component_id")))
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all stored embeddings that are nearly equal."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
