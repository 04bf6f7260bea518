"""Balanced shards from a consistent-hash ring.

Every shard owns many virtual nodes on a ring of cells. A row belongs to the
first node clockwise of its hash. Each shard has room for its exact share of
all rows; what doesn't fit continues clockwise to the next shard with room. So
counts differ by one row at most, and a new shard moves few rows between others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclotab.llm.common import read_table, stored

SHARDS = 8
NODES_PER_SHARD = 64
CELL_BITS = 14


def ring_nodes(spark: SparkSession, shards: int, nodes: int = NODES_PER_SHARD) -> list[tuple[int, int]]:
    """Cell and shard of each virtual node, clockwise. A shard's nodes don't
    depend on how many shards there are."""
    at = F.shiftrightunsigned(F.xxhash64(F.lit("node"), "shard", "node"), 64 - CELL_BITS)
    rows = (spark.range(shards * nodes).select((F.col("id") % shards).alias("shard"), F.floor(F.col("id") / shards)
                                               .alias("node")).select(at.alias("cell"), "shard").collect())
    return sorted((r.cell, r.shard) for r in rows)


def fill_ring(counts: dict[int, int], ring: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Give each cell's rows to shards: (cell, first row, end row, shard, first slot).

    Only counts per cell enter, at most two to the CELL_BITS numbers however
    large the table is. Own rows come first, clockwise; overflow follows.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, pieces, over, at = [0] * shards, [], [], 0

    def give(cell: int, start: int, count: int, shard: int) -> int:
        n = min(count, room[shard] - used[shard])
        if n:
            pieces.append((cell, start, start + n, shard, used[shard]))
            used[shard] += n
        return n

    for cell in sorted(counts):
        while at < len(ring) and ring[at][0] < cell:
            at += 1
        n = give(cell, 0, counts[cell], ring[at % len(ring)][1])
        if n < counts[cell]:
            over.append((cell, n, at))
    for cell, start, node in over:
        while start < counts[cell]:
            node += 1
            start += give(cell, start, counts[cell] - start, ring[node % len(ring)][1])
    return pieces


def assign_shards(rows: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` and ``slot`` (gapless from 0 within the shard).

    Ties between rows with equal keys go by their other columns; null keys hash
    alike and spread by overflow. An empty table gives no rows. Columns named
    ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    spark, others = rows.sparkSession, [c for c in rows.columns if c != key]
    placed = stored(rows.withColumn("_at", F.xxhash64(F.lit("row"), key)), "rows").withColumn(
        "_cell", F.shiftrightunsigned("_at", 64 - CELL_BITS))
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    pieces = spark.createDataFrame(fill_ring(counts, ring_nodes(spark, shards), shards),
                                   "_cell long, _from long, _to long, shard int, _slot long")
    order = Window.partitionBy("_cell").orderBy("_at", key, *others)
    ranked = placed.withColumn("_row", F.row_number().over(order) - 1)
    # One piece per cell, and at most a few more for each full shard: the ring's size bounds this table.
    here = (ranked["_cell"] == pieces["_cell"]) & (F.col("_row") >= F.col("_from")) & (F.col("_row") < F.col("_to"))
    return ranked.join(F.broadcast(pieces), here).select(
        key, *others, "shard", (F.col("_slot") + F.col("_row") - F.col("_from")).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of eight shards with equal numbers of rows."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(sizes).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"))
