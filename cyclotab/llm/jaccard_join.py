"""Self-join of documents on the Jaccard similarity of their word shingles.

The join is exact and ends in classes of linked documents:

1. Two similar sets share a known number of their smallest shingles. Documents
   of which too few small shingles occur elsewhere are done.
2. Equal sets are joined once. The others meet in families: documents that
   share one of the rarest shingles that a partner of theirs must have.
3. Within a family the sets form a prefix tree. Walking it once for many
   documents shares the overlap of common beginnings; a branch ends for the
   documents that can't reach the similarity with what remains.

Large families are split into pairs of blocks, so no task holds one whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.llm.common import give_back_memory, mixed, read_table, stored
from cyclotab.llm.components import connected_components
from cyclotab.llm.shingles import shingle_sets
from cyclotab.session import bounded_broadcast

#: Documents link from this similarity on: numerator and denominator.
SIMILAR = (3, 4)
#: One in so many shingles is compared beyond those that similar sets must share.
SPARE = 10
SLOT_BITS = 20
CHUNK_BITS = 16
#: Shingles in more sets than this, and than so many times the mean slot, are very common.
COMMON = 1000
COMMON_SLOTS = 8
BLOCK_SETS = 1000
#: Rows that a worker handles at a time.
BATCH_ROWS = 3000
STEP = 32
MATRIX_BYTES = 1 << 26


def _beyond(n: np.ndarray | int) -> np.ndarray | int:
    """How many of n shingles a similar set may lack."""
    return n - -(-n * SIMILAR[0] // SIMILAR[1])


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of few rows: a worker keeps what its largest part has taken."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)
    give_back_memory()


def _rows(batch: pa.RecordBatch) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    return batch.column("doc_id").to_numpy(), shingle_sets(batch.column("text").to_pylist())


def _join_all(parts: list[np.ndarray], kind: type = np.uint64) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, kind)


def _deal(parts: int):
    """Send each document's smallest shingles to the part that counts them. What
    this task has seen in two documents is known to be shared and goes out once."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            ids, sets = _rows(batch)
            sizes, small = np.zeros(len(ids), np.int64), []
            for i, s in enumerate(sets):
                sizes[i] = len(s)
                small.append(s[:_beyond(len(s)) - (-len(s) // SPARE)].copy())
            owner = np.repeat(np.arange(len(ids)), [len(s) for s in small])
            tokens = _join_all(small)
            order = np.argsort(tokens, kind="stable")
            tokens, owner = tokens[order], owner[order]
            same = tokens[1:] == tokens[:-1]
            again, ahead = np.append(False, same)[:len(tokens)], np.append(same, False)[:len(tokens)]
            shared = np.bincount(owner[again | ahead], minlength=len(ids))
            out = [(int(ids[0]) % parts if len(ids) else 0, ids.astype(np.int64).tobytes(), b"", b"",
                    np.stack([sizes, shared]).astype(np.int64).tobytes())]
            cuts = np.searchsorted(tokens, np.array([(k << 64) // parts for k in range(1, parts)], np.uint64))
            for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(tokens)], strict=True)):
                alone, first = ~again[a:b] & ~ahead[a:b], ~again[a:b] & ahead[a:b]
                part = np.argsort(owner[a:b][alone], kind="stable")  # neighbouring ids compress well
                out.append((k, ids[owner[a:b][alone][part]].astype(np.int64).tobytes(),
                            _short(tokens[a:b][alone][part]), _short(tokens[a:b][first]), b""))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int32()] + [pa.binary()] * 4, strict=True)],
                ["part", "ids", "alone", "shared", "facts"])

    return deal


def _short(tokens: np.ndarray) -> bytes:
    """The low five bytes of each number, which tell shingles of one part apart."""
    return np.ascontiguousarray(tokens).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view(np.uint64).ravel()


def _count_shared(parts: int):
    """Per document, count how many of the shingles dealt to this part occur elsewhere.
    The counts go back packed, in ``parts`` groups of documents: a document may have some
    in every part, more the larger the table is."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        facts = rows[rows["facts"].str.len() > 0]
        given = [np.vstack([np.frombuffer(i, np.int64), np.frombuffer(f, np.int64).reshape(2, -1)])
                 for i, f in zip(facts["ids"], facts["facts"], strict=True)]
        rows = rows[rows["facts"].str.len() == 0]
        ids = np.frombuffer(b"".join(rows["ids"]), np.int64)
        alone, shared = _long(b"".join(rows["alone"])), _long(b"".join(rows["shared"]))
        found, index, n = np.unique(alone, return_inverse=True, return_counts=True)
        elsewhere = (n > 1) | np.isin(found, shared)
        docs, times = np.unique(ids[elsewhere[index]], return_counts=True)
        counts = np.hstack([*given, np.vstack([docs, np.zeros_like(docs), times])])
        part = (mixed(counts[0]) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        part, counts = part[order], counts[:, order]
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
        return pd.DataFrame([(int(part[a]), counts[:, a:b].tobytes()) for a, b in pairwise(cuts)],
                            columns=["part", "counts"])

    return count


def _add_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """Size and number of shared shingles of each document in a group."""
    ids, sizes, shared = np.hstack([np.frombuffer(c, np.int64).reshape(3, -1) for c in rows["counts"]])
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    return pd.DataFrame({"doc_id": ids[first], "size": np.maximum.reduceat(sizes[order], first),
                         "shared": np.add.reduceat(shared[order], first)})


def _make_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        ids, sets = _rows(batch)
        made = list(sets)
        keys = [np.frombuffer(np.add.reduce(s * (s >> np.uint64(7) | np.uint64(1))).tobytes()
                              + np.bitwise_xor.reduce(s).tobytes(), np.int64) for s in made]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array([len(s) for s in made], pa.int32()), pa.array([k[0] for k in keys], pa.int64()),
             pa.array([k[1] for k in keys], pa.int64()), pa.array([s.tobytes() for s in made], pa.binary())],
            ["doc_id", "size", "key1", "key2", "tokens"])


def _slots(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << SLOT_BITS, np.uint32)
    for batch in _small(batches):
        for tokens in batch.column("tokens"):
            counts[_slots(np.frombuffer(tokens.as_py(), np.uint64))] += 1
    chunks = counts.reshape(-1, 1 << CHUNK_BITS)
    used = np.flatnonzero(chunks.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([chunks[k].tobytes() for k in used],
                                                                           pa.binary())], ["chunk", "counts"])


def _add_slots(rows: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(1 << CHUNK_BITS, np.int64)
    for counts in rows["counts"]:
        total += np.frombuffer(counts, np.uint32)
    return pd.DataFrame({"chunk": rows["chunk"].iloc[:1], "counts": [total.tobytes()]})


def slot_counts(sets: DataFrame) -> np.ndarray:
    """How common shingles are, counted over all sets in a table of fixed size.
    Shingles that share a slot seem more common, so it only tells which may be very common."""
    total = np.zeros((1 << SLOT_BITS - CHUNK_BITS, 1 << CHUNK_BITS), np.int64)
    for row in (sets.select("tokens").mapInArrow(_count_slots, "chunk int, counts binary").groupBy("chunk")
                .applyInPandas(_add_slots, "chunk int, counts binary").toLocalIterator()):
        total[row.chunk] = np.frombuffer(row.counts, np.int64)
    return total.ravel()


def _parcels(part: np.ndarray, owner: np.ndarray, docs: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Pack shingles into one row per part: the documents that they come from (a
    column of ``docs`` each, with its number of shingles) and the shingles' values."""
    order = np.argsort(part, kind="stable")
    part, owner = part[order], owner[order]
    for a, b in pairwise(np.flatnonzero(np.diff(part, prepend=-1, append=-1))):
        held, times = np.unique(owner[a:b], return_counts=True)
        yield int(part[a]), np.vstack([docs[:, held], times]).tobytes(), *(c[order[a:b]].tobytes() for c in columns)


def _opened(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents in a part's parcels, each shingle's document and the shingles."""
    docs = np.hstack([np.frombuffer(d, np.int64).reshape(4, -1) for d in rows["docs"]])
    return docs[:3], np.repeat(np.arange(docs.shape[1]), docs[3]), np.frombuffer(b"".join(rows["tokens"]), np.uint64)


def _deal_rare(parts: int, common, limit: float):
    """Send the shingles that aren't very common to the part that counts them, with
    each document's id, places left beyond them and a mark that tells repeated ids apart."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            sets = [np.frombuffer(t.as_py(), np.uint64) for t in batch.column("tokens")]
            rare = [s[common.value[_slots(s)] <= limit] for s in sets]
            docs = np.stack([batch.column("doc_id").to_numpy(),
                             np.array([_beyond(len(s)) + 1 - len(r) for s, r in zip(sets, rare, strict=True)], np.int64),
                             np.array([np.bitwise_xor.reduce(s) for s in sets], np.uint64).view(np.int64)])
            tokens = _join_all(rare)
            part = ((tokens >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            out = list(_parcels(part, np.repeat(np.arange(len(sets)), [len(r) for r in rare]), docs, tokens))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*out, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["part", "docs", "tokens"])

    return deal


def _count_rare(parts: int):
    """Count each shingle of a part, and send those of several documents back to
    them, in ``parts`` groups of documents."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        docs, owner, tokens = _opened(rows)
        _, index, n = np.unique(tokens, return_inverse=True, return_counts=True)
        n = n[index]
        shared = n > 1
        part = (mixed(docs[0]) % np.uint64(parts)).astype(np.int64)[owner[shared]]
        return pd.DataFrame(_parcels(part, owner[shared], docs, tokens[shared], n[shared].astype(np.uint32)),
                            columns=["part", "docs", "tokens", "counts"])

    return count


def _choose_rarest(rows: pd.DataFrame) -> pd.DataFrame:
    """Fill the places that shingles of one document alone leave with the rarest others."""
    docs, owner, tokens = _opened(rows)
    ids, places, marks = docs[:, owner]
    order = np.lexsort((tokens, np.frombuffer(b"".join(rows["counts"]), np.uint32), marks, ids))
    ids, places, marks, tokens = ids[order], places[order], marks[order], tokens[order]
    first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (marks[1:] != marks[:-1])))
    shared = np.diff(first, append=len(ids))
    kept = np.arange(len(ids)) - np.repeat(first, shared) < places + np.repeat(shared, shared)
    return pd.DataFrame({"doc_id": ids[kept], "token": tokens[kept].view(np.int64)})


def _fill_with_common(common, limit: float):
    """The very common shingles of documents that have too few others."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            ids, kept = batch.column("doc_id").to_numpy(), []
            for tokens in batch.column("tokens"):
                s = np.frombuffer(tokens.as_py(), np.uint64)
                n = common.value[_slots(s)]
                last = np.lexsort((s, n))[(n <= limit).sum():_beyond(len(s)) + 1]
                kept.append(s[last])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(k) for k in kept])), pa.array(_join_all(kept).view(np.int64))],
                ["doc_id", "token"])

    return fill


def rarest_shingles(sets: DataFrame, parts: int) -> DataFrame:
    """The rarest shingles of each set (``doc_id``, ``token``), of which a similar set
    must hold one; those that no other set has are left out.

    Shingles are ordered by how many sets hold them, counted exactly: documents
    that only share common passages then don't meet. Very common ones come last
    and aren't sent anywhere to be counted, so no part grows with a hot passage.
    """
    counts = slot_counts(sets)
    limit = max(COMMON, COMMON_SLOTS * counts.mean())
    common = sets.sparkSession.sparkContext.broadcast(counts)
    dealt = sets.mapInArrow(_deal_rare(parts, common, limit), "part int, docs binary, tokens binary")
    rare = (dealt.groupBy("part").applyInPandas(_count_rare(-(-parts // 4)), "part int, docs binary, tokens binary, counts binary")
            .groupBy("part").applyInPandas(_choose_rarest, "doc_id long, token long"))
    return rare.union(sets.mapInArrow(_fill_with_common(common, limit), "doc_id long, token long"))


class PrefixTree:
    """Sets in one order of their shingles, sorted, so that sets that begin alike
    stand together: every branch of the tree is a range of them."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray) -> None:
        found, index, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(found), np.int64)
        rank[np.lexsort((found, -times))] = np.arange(len(found))  # the most common first: long shared beginnings
        self.width = int((times > 1).sum())  # a shingle of one set alone can't overlap
        cuts = np.cumsum([len(s) for s in sets])[:-1]
        lists = [np.sort(r[r < self.width]) for r in np.split(rank[index], cuts)]
        self.order = np.array(sorted(range(len(sets)), key=lambda i: lists[i].astype(">i4").tobytes()), np.int64)
        self.lists, self.sizes = [lists[i] for i in self.order], sizes[self.order].astype(np.int64)
        self.lengths = np.array([len(x) for x in self.lists], np.int64)

    def link(self, side: np.ndarray | None) -> np.ndarray:
        """Label the sets so that linked ones have equal labels. With ``side``, only
        sets of different sides are compared."""
        n = len(self.lists)
        self.label = np.arange(n)
        self.side = None if side is None else side[self.order]
        step = max(1, MATRIX_BYTES // max(1, self.width))
        for start in range(0, n, step):
            asking = np.arange(start, min(n, start + step))
            self.holds = np.zeros((self.width, len(asking)), np.uint8)
            for column, i in enumerate(asking):
                self.holds[self.lists[i], column] = 1
            self.first = start
            self._walk(asking)
        out = np.empty(n, np.int64)
        out[self.order] = self.order[self.label]
        return out

    def _walk(self, asking: np.ndarray) -> None:
        branches = [(0, len(self.lists), 0, asking, np.zeros(len(asking), np.int64))]
        while branches:
            low, high, depth, asking, overlap = branches.pop()
            open_ = asking > low  # each pair is met once, at the earlier set
            if high - low == 1:
                open_ &= self.label[asking] != self.label[low]
                if self.side is not None:
                    open_ &= self.side[asking] != self.side[low]
            asking, overlap = asking[open_], overlap[open_]
            first, last = self.lists[low], self.lists[high - 1]
            end = min(len(first), len(last), depth + STEP)
            differ = np.flatnonzero(first[depth:end] != last[depth:end])
            end = depth + int(differ[0]) if len(differ) else end
            if end > depth and len(asking):
                overlap = overlap + self.holds[first[depth:end]][:, asking - self.first].sum(0, dtype=np.int64)
            rest = np.minimum(self.lengths[low:high].max() - end, self.lengths[asking] - overlap)
            whole, part = sum(SIMILAR), SIMILAR[0]
            fine = whole * (overlap + rest) >= part * (self.sizes[asking] + self.sizes[low:high].min())
            asking, overlap = asking[fine], overlap[fine]
            if not len(asking):
                continue
            if high - low == 1:
                if end == len(first):
                    for other in np.unique(self.label[asking]):
                        self.label[self.label == other] = self.label[low]
                else:
                    branches.append((low, high, end, asking, overlap))
                continue
            following = np.array([x[end] if len(x) > end else -1 for x in self.lists[low:high]])
            parted = (following[1:] != following[:-1]) | (following[1:] < 0)
            cuts = [low, *(low + 1 + np.flatnonzero(parted)), high]
            branches += [(int(a), int(b), end, asking, overlap) for a, b in zip(cuts, cuts[1:], strict=False)]


def _join_families(rows: pd.DataFrame) -> pd.DataFrame:
    """Links within each family, or between two blocks of one: every set that has
    a link, with one set that all sets connected to it here are connected to."""
    found = []
    for (_, low, high), family in rows.groupby(["family", "low", "high"], sort=False):
        ids = family["doc_id"].to_numpy()
        sets = [np.frombuffer(t, np.uint64) for t in family["tokens"]]
        side = None if low == high else family["block"].to_numpy()
        label = PrefixTree(sets, family["size"].to_numpy()).link(side) if len(ids) > 1 else np.arange(1)
        linked = label != np.arange(len(ids))
        found.append(np.stack([ids[linked], ids[label[linked]]]))
    return pd.DataFrame(np.hstack(found).T, columns=["a", "b"])


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id`` that links
    lead to) for the documents in ``docs`` (``doc_id``, ``text``).

    Null and empty texts have no shingles and link with nothing. Rows that repeat
    a ``doc_id`` count as one document with the links of all and the largest size;
    rows without one are left out.
    """
    spark = docs.sparkSession
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sizes = stored(
        rows.mapInArrow(_deal(parts), "part int, ids binary, alone binary, shared binary, facts binary")
        .groupBy("part").applyInPandas(_count_shared(parts), "part int, counts binary")
        .groupBy("part").applyInPandas(_add_shared, "doc_id long, size long, shared long"), "shared")
    # A partner may be smaller by the similarity and then shares fewer spare shingles.
    least = F.greatest(F.lit(1), F.ceil(F.col("size") * SIMILAR[0] / (SIMILAR[1] * SPARE)))
    open_ids = sizes.where((F.col("size") > 0) & (F.col("shared") >= least)).select("doc_id")
    sets = stored(rows.join(bounded_broadcast(open_ids, 2_000_000), "doc_id", "left_semi")
                  .mapInArrow(_make_sets, "doc_id long, size int, key1 long, key2 long, tokens binary"), "sets")
    keys = ["size", "key1", "key2"]
    first = sets.groupBy(*keys).agg(F.min("doc_id").alias("first"))
    copies = stored(sets.select("doc_id", *keys).join(first, keys).select("doc_id", "first"), "copies")
    distinct = stored(sets.join(bounded_broadcast(copies.where("doc_id = first").select("doc_id"), 2_000_000),
                                "doc_id", "left_semi").select("doc_id", "size", "tokens"), "distinct")

    tokens = stored(rarest_shingles(distinct, parts), "rarest")
    leaders = tokens.groupBy("token").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    families = stored(connected_components(tokens.join(leaders, "token").select(
        F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()).toDF("doc_id", "family"), "families")
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("blocks"))
    members = stored(families.join(blocks, "family"), "members")
    tasks = members.count() // BLOCK_SETS * 4 + 1
    dealt = (distinct.join(bounded_broadcast(members, 2_000_000), "doc_id")  # the sets move once, to their task
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
             .withColumn("task", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks)))
                         .otherwise(F.xxhash64("family", "low", "high"))))
    links = dealt.groupBy("task").applyInPandas(_join_families, "a long, b long")
    components = connected_components(stored(links, "links").union(copies.where("doc_id <> first")))
    return (sizes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near-duplicate documents over the whole table."""
    return link_documents(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of linked ones, that with the
    smallest ``doc_id``, and one row of each ``doc_id``. Documents without an id stay."""
    classes = link_documents(docs)
    gone = classes.where("component_id <> doc_id").select("doc_id")
    left = docs.join(bounded_broadcast(gone, 2_000_000), "doc_id", "left_anti")
    repeated = bounded_broadcast(
        left.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), 2_000_000)
    return left.join(repeated, "doc_id", "left_anti").unionByName(
        left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
