"""Stored CSV export files: parsing and header standardization.

Each stored file is one row holding the whole text. Files are parsed in
parallel, one Arrow batch of files at a time, with Python's csv module (a
small per-file helper); header mapping and column selection are Spark
expressions over the parsed records.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclotab.functions.text import trim_ws

# Header aliases, in priority order, of the registry's columns (compared
# trimmed and in lower case). A column's own name is tried first.
COUNTRY_ALIASES = ("country", "member state", "state", "country/region", "country region",
                   "nation", "country name")
ENERGY_ALIASES = ("proton energy (mev)", "proton energy", "energy (mev)", "proton energy mev",
                  "proton energy/mev")
COLUMN_ALIASES = (
    ("country", COUNTRY_ALIASES),
    ("city", ("city",)),
    ("facility", ("facility",)),
    ("manufacturer", ("manufacturer",)),
    ("model", ("model",)),
    ("energy_text", ENERGY_ALIASES),
)
REGISTRY_COLUMNS = tuple(c for c, _ in COLUMN_ALIASES)

# Field values read as missing, compared exactly (the usual CSV reader markers).
NULL_MARKERS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")

RECORDS_PER_BATCH = 10_000
RECORD_SCHEMA = "file_id long, rec_no int, fields array<string>"


def _parse_files(batches, headers_only=False):
    import csv
    import io
    import sys

    import pandas as pd

    csv.field_size_limit(sys.maxsize)  # a field may be as long as its file

    def frame():
        return pd.DataFrame({"file_id": pd.Series(ids, dtype="int64"),
                             "rec_no": pd.Series(nos, dtype="int32"), "fields": fields})

    for pdf in batches:
        ids, nos, fields = [], [], []
        for fid, text in zip(pdf["file_id"], pdf["csv_text"]):
            if text is None:
                continue
            if text.startswith("\ufeff"):
                text = text[1:]
            n = 0
            for rec in csv.reader(io.StringIO(text, newline="")):
                if not rec:
                    continue
                ids.append(fid)
                nos.append(n)
                fields.append(rec)
                n += 1
                if headers_only:
                    break
                if len(ids) == RECORDS_PER_BATCH:
                    yield frame()
                    ids, nos, fields = [], [], []
        yield frame()


def parse_records(exports: DataFrame, headers_only: bool = False) -> DataFrame:
    """(file_id, rec_no, fields): record 0 is the header, blank lines skipped."""
    return exports.select("file_id", "csv_text").mapInPandas(partial(_parse_files, headers_only=headers_only), RECORD_SCHEMA)


def header_mapping(records: DataFrame) -> DataFrame:
    """file_id, position, header, column, has_country for every header field.

    A column maps the last header equal to its highest-priority alias that
    the file has; other headers stay unmapped.
    """
    hdr = (records.where(F.col("rec_no") == 0)
           .select("file_id", F.posexplode("fields").alias("p", "h"))
           .select("file_id", (F.col("p") + 1).cast("int").alias("position"),
                   trim_ws("h").alias("header")))
    hdr = hdr.withColumn("hkey", F.lower("header"))
    cands = []
    for col, aliases in COLUMN_ALIASES:
        for prio, alias in enumerate(aliases):
            cands.append(F.struct(F.lit(col).alias("column"), F.lit(prio).alias("prio"), F.lit(alias).alias("alias")))
    alias_tbl = F.explode(F.array(*cands)).alias("a")
    hits = hdr.select("file_id", "position", "hkey", alias_tbl).where(F.col("hkey") == F.col("a.alias"))
    hits = hits.select("file_id", "position", F.col("a.column").alias("column"), F.col("a.prio").alias("prio"))
    w = Window.partitionBy("file_id", "column").orderBy(F.col("prio"), F.desc("position"))
    chosen = hits.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1).select("file_id", "position", "column")
    out = hdr.join(chosen, ["file_id", "position"], "left")
    has_country = out.groupBy("file_id").agg(F.max(F.col("column") == "country").alias("has_country"))
    return (out.join(has_country, "file_id")
            .select("file_id", "position", "header", "column",
                    F.coalesce("has_country", F.lit(False)).alias("has_country")))


def registry_rows(records: DataFrame, mapping: DataFrame) -> DataFrame:
    """file_id, line_no and the six registry columns for each data record of
    files that map a country column; markers and empty fields are null."""
    pos = (mapping.where(F.col("has_country") & F.col("column").isNotNull())
           .groupBy("file_id")
           .agg(*[F.max(F.when(F.col("column") == c, F.col("position"))).alias(f"p_{c}")
                  for c in REGISTRY_COLUMNS]))
    data = records.where(F.col("rec_no") > 0).join(pos, "file_id")

    def field(c):
        v = F.when(F.col(f"p_{c}").isNotNull(), F.try_element_at("fields", F.col(f"p_{c}")))
        return F.when((v == "") | v.isin(*NULL_MARKERS), F.lit(None)).otherwise(v).alias(c)

    return data.select("file_id", F.col("rec_no").alias("line_no"), *[field(c) for c in REGISTRY_COLUMNS])
