"""Mixing sources to target weights.

Each source's words form one stream, cut into blocks of equal length. The mix
is a row of slots, each holding one block; a shard is a run of slots. How many
slots of a shard go to each source is a multinomial draw, taken jointly for all
shards so that every source ends at its target. Permutations of the index,
computed from hashes, say which block a slot holds, so no list is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cyclotab.llm.common import read_table, stored

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 8192
#: Documents that share one step of the running count of words.
STEP_DOCS = 512

WORD = r"[^\x20\x09-\x0D]+"


def permuted(index: Column, size: Column, *seed: Column, undo: bool = False) -> Column:
    """A pseudorandom permutation of 0 to ``size`` - 1, by a swap-or-not shuffle:
    in every round an index trades places with its partner, or does not, by a
    coin that both see alike. ``undo`` gives the index that was sent to this one."""

    def turn(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*seed, i), size) - x, size)
        return F.when(F.xxhash64(*seed, i, F.greatest(x, partner)) % 2 == 0, x).otherwise(partner)

    rounds = F.sequence(F.lit(24), F.lit(1), F.lit(-1)) if undo else F.sequence(F.lit(1), F.lit(24))
    return F.aggregate(rounds, index.cast("long"), turn)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Words that the mix should take from each source (``source``, ``size``).

    The sources, by name with null last, weigh ``weights`` in turn and share the
    words of all sources. A target stops at ``most`` times its source's words;
    the others share what that leaves. The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name, by_room = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("room", "number")
    everything = Window.partitionBy(F.lit(1))
    weighed = (totals.withColumn("number", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.col("number") % len(weights) + 1).cast("int")))
               .withColumn("room", F.col("source_size") * most / F.col("weight"))
               .withColumn("all_words", F.sum("source_size").over(everything)))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("all_words") - F.coalesce(F.sum(F.col("source_size") * most).over(before), F.lit(0))
    level = weighed.withColumn("level", left / F.sum("weight").over(rest))
    # Past the last full source the level would only fall, so its highest value there is the final one.
    full = F.col("room") <= F.col("level")
    final = F.max(F.when(~full, F.col("level"))).over(everything)
    return (level.withColumn("target", F.when(full, F.col("source_size").cast("double") * most)
                             .otherwise(final * F.col("weight")))
            .select("source", "number", "source_size", "target"))


def placed(docs: DataFrame) -> DataFrame:
    """One row per document with its number of words, its text's hash and its place
    (``start``) in the stream of its source. The order is by hash of the id; a hot
    source is counted in steps of bounded length."""
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size"), F.xxhash64("doc_id").alias("at"),
                               F.xxhash64("text").alias("text_hash")), "sizes")
    steps = sizes.count() // STEP_DOCS + 1
    sizes = sizes.withColumn("step", F.pmod("at", F.lit(steps)))
    earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.groupBy("source", "step").agg(F.sum("size").alias("words"))
               .select(F.col("source").alias("of"), F.col("step").alias("in_step"),
                       F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset")))
    inside = (Window.partitionBy("source", "step").orderBy("at", "doc_id", "size", "text_hash")
              .rowsBetween(Window.unboundedPreceding, 0))
    within = sizes.withColumn("start", F.sum("size").over(inside) - F.col("size"))
    return (within.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("step") == F.col("in_step")))
            .select("doc_id", "source", "size", "text_hash", (F.col("start") + F.col("offset")).alias("start")))


def mix(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """The mix as rows ``shard``, ``slot``, ``offset`` and ``words`` with the columns of
    ``documents`` but for ``size``: a slot's block holds so many words of the document,
    from the one at ``offset`` (counted from 0) on.

    ``documents`` has ``number`` (the source's), ``start`` and ``size``. A source of n blocks whose
    target is k blocks gives each block k // n times, and once more to k % n of them.
    Its last slot holds the words still due, so the source ends at its target.
    """
    size, blocks = F.col("source_size"), F.ceil(F.col("source_size") / BLOCK_WORDS)
    turns = F.floor(F.col("target") / F.greatest(size, F.lit(1)))
    plan = targets.where("source_size > 0").select(
        "number", "source_size", blocks.alias("blocks"), turns.alias("turns"),
        (F.round("target").cast("long") - turns * size).alias("rest"))
    # In its last turn a source gives some of its blocks, among them perhaps its last one, which is shorter.
    short_at = permuted(F.col("blocks") - 1, F.col("blocks"), F.col("number"), F.col("turns"), undo=True)

    def words_of(count: Column) -> Column:
        return count * BLOCK_WORDS - F.when(F.col("short_at") < count, F.col("blocks") * BLOCK_WORDS - size).otherwise(0)

    least = F.ceil(F.col("rest") / BLOCK_WORDS)
    plan = (plan.withColumn("short_at", short_at)
            .withColumn("more", least + F.when(words_of(least) < F.col("rest"), 1).otherwise(0))
            .withColumn("due", F.when(F.col("rest") > 0, F.col("rest") - words_of(F.col("more") - 1)).otherwise(BLOCK_WORDS))
            .withColumn("slots", F.col("turns") * F.col("blocks") + F.col("more")))
    upto = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    plan = (plan.withColumn("first", F.sum("slots").over(upto) - F.col("slots"))
            .withColumn("all_slots", F.sum("slots").over(Window.partitionBy(F.lit(1)))))
    # The k-th block of a source's share lies in the slot that the permutation of all slots gives it.
    runs = F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SHARD_SLOTS)))
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = (plan.where("slots > 0").select("*", runs.alias("run"))
              .repartition(tasks, "number", "run")
              .select("*", F.explode(F.sequence(F.col("run") * SHARD_SLOTS, F.least(
                  F.col("slots"), (F.col("run") + 1) * SHARD_SLOTS) - 1)).alias("k")))
    turn = F.floor(F.col("k") / F.col("blocks"))
    slots = shares.select(
        "number", permuted(F.col("first") + F.col("k"), F.col("all_slots"), F.lit("slots")).alias("slot"),
        permuted(F.col("k") % F.col("blocks"), F.col("blocks"), F.col("number"), turn).alias("block"),
        F.when(F.col("k") == F.col("slots") - 1, F.col("due")).otherwise(BLOCK_WORDS).alias("most"))
    last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    parts = documents.where("size > 0").select("*", F.explode(
        F.sequence(F.floor(F.col("start") / BLOCK_WORDS), last)).alias("block"))
    begin = F.greatest("start", F.col("block") * BLOCK_WORDS)
    words = F.least(F.col("start") + F.col("size"), F.col("block") * BLOCK_WORDS + F.col("most")) - begin
    # Both sides grow with the documents, whatever their size looks like before they are made.
    return slots.hint("merge").join(parts, ["number", "block"]).where(words > 0).select(
        F.floor(F.col("slot") / SHARD_SLOTS).alias("shard"), "slot", (begin - F.col("start")).alias("offset"),
        words.alias("words"), *(c for c in documents.columns if c != "size"))


def _mixed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The placed documents with their source's target, and the rows of :func:`mix`."""
    documents = placed(docs)
    targets = stored(source_targets(documents), "targets")
    documents = stored(documents.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
                       .drop("of"), "placed")
    return documents, mix(documents, targets)


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document (``doc_id``, ``source``, ``text``).

    Gives ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.
    Texts that are null or hold no word have size 0 and are never taken. Repeated
    rows are documents of their own. An empty table gives no rows.
    """
    documents, spans = _mixed(docs)
    taken = spans.groupBy("number", "start").agg(F.sum("words").alias("taken"))
    taken = taken.withColumn("filled", F.lit(True))
    return (documents.withColumn("filled", F.col("size") > 0).join(taken, ["number", "start", "filled"], "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_spans(docs: DataFrame) -> DataFrame:
    """The mix of ``docs`` as an index: which words of which document each slot holds.

    Gives ``shard``, ``slot``, ``source``, ``start``, ``doc_id``, ``text_hash``,
    ``offset`` and ``words``. The spans of a slot follow each other by ``start``.
    """
    return _mixed(docs)[1].select("shard", "slot", "source", "start", "doc_id", "text_hash", "offset", "words")


def _span_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The words of every span (``slot``, ``start``, ``text``), each with the white space after it, and the other columns of its document as
    ``rest``. Rows of ``docs`` that are equal in id and text share one row's columns."""
    # Keys without nulls let the grouped texts stay where they are for the join.
    keys = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.isnull("doc_id").alias("no_id"), F.col("text_hash")]
    wanted = (spans.select(*keys, "slot", "start", "offset", "words").groupBy("id", "no_id", "text_hash")
              .agg(F.collect_list(F.struct("slot", "start", "offset", "words")).alias("spans")))
    texts = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text",
                         F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))
             .select(*keys, F.struct("text", "rest").alias("doc"))
             .groupBy("id", "no_id", "text_hash").agg(F.first("doc").alias("doc")))

    def cut(words: Column) -> Column:
        return F.transform("spans", lambda s: F.struct(
            s["slot"].alias("slot"), s["start"].alias("start"),
            F.array_join(F.slice(words, s["offset"].cast("int") + 1, s["words"].cast("int")), "").alias("text")))

    words = F.regexp_extract_all("doc.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    found = texts.join(wanted, ["id", "no_id", "text_hash"])
    # As the only item of an array, a text's words are found once and not again for every span.
    parts = found.select("doc.rest", F.explode(F.flatten(F.transform(F.array(words), cut))).alias("part"))
    return parts.select("part.*", "rest")


def block_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """The text of every slot (``shard``, ``slot``, ``source``, ``text``), from the
    rows of :func:`mixed_spans` for the same ``docs``. Words keep the white space
    after them; a new document in a block begins on a new line."""
    whole = F.array_sort(F.collect_list(F.struct("start", "text")))
    shard = F.floor(F.col("slot") / SHARD_SLOTS).alias("shard")
    return _span_texts(docs, spans).groupBy(shard, "slot", F.col("rest.source").alias("source")).agg(
        F.array_join(F.transform(whole, lambda p: p["text"]), "\n").alias("text"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The blocks of the mix in the columns of ``docs``: one row for every document
    that a block holds words of, with these words as its ``text``.

    The rows of a shard lie together, in the order of its slots. Null texts, and
    those without a word, are never taken; a null id is one like any other.
    """
    shard = F.floor(F.col("slot") / SHARD_SLOTS)
    parts = _span_texts(docs, mixed_spans(docs)).repartition(shard).sortWithinPartitions("slot", "start")
    return parts.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents to the default weights and report each one's share."""
    return mixed_sizes(read_table(spark, data_dir, "documents")).drop("source")
