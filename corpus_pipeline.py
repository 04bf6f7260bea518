"""From raw documents to training data: filter, deduplicate, mix and encode.

Every stage takes the documents that the one before has kept, from storage, and
returns a DataFrame. All but the last return documents in the same columns, and
leave the values of columns that they don't need as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclotab.llm import common, jaccard_join, language, mixing, pieces, quality


def _packed(docs: DataFrame) -> DataFrame:
    """The texts with their whole rows, so that added columns clash with none."""
    return docs.select("text", F.struct("*").alias("doc"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects. Null texts count as empty."""
    model = quality.fit_on_labels(docs, common.read_table(spark, data_dir, "labels"))
    return quality.score_texts(_packed(docs), model).where(F.col("score") >= quality.KEEP_SCORE).select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null texts, texts without a letter and texts that are far from every language with
    labels. Without any labels, all texts with a letter stay."""
    profiles = language.learn_profiles(docs.where(~common.is_held_out()))
    if not profiles:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    # Stored, since the least score needs the scores of all labelled texts before any text can go.
    found = common.stored(language.identify(_packed(docs), profiles).drop("text"), "languages")
    taught = found.where(F.col("doc.lang").isNotNull() & ~common.is_held_out("doc.doc_id"))
    near = found["score"] >= language.least_score(taught)
    return found.where((found["lang_pred"] != language.UNKNOWN) & near).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into blocks and repeat or leave out blocks, so that the sources have
    their target weights. Each row is what one block holds of one document, and ``n_chars``
    its length. Texts without a word go; a null source is a source like any other."""
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return mixing.mixed_documents(docs).withColumn("n_chars", length)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as piece ids; null texts have none."""
    return pieces.encoded(docs, pieces.read_model())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written before the next reads it."""
    docs = common.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
