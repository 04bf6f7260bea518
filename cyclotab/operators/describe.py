"""Short descriptions of top sites that have no stored one.

A description generator is any function from a site context (a dict) to
text, such as a client of a language model; it is called once per site
lacking a stored description, inside Arrow batches. The built-in generator
writes a plain summary from the registry profile alone, so it never names
another site. Failed or empty generations give null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclotab.functions.text import truncate_text

CONTEXT_SCHEMA = ("country_key string, blurb_key string, country string, facility string, top_city string, "
                  "facility_rows long, manufacturers array<string>, models array<string>, n_sources int")


def _items(value) -> list:
    return [] if value is None else list(value)


def summary_text(ctx: dict) -> str:
    """A factual summary of one site from its registry profile."""
    place = ", ".join(x for x in (ctx.get("top_city"), ctx.get("country")) if x)
    n = int(ctx.get("facility_rows") or 0)
    text = f"{ctx.get('facility')} is a cyclotron site" + (f" in {place}" if place else "") + "."
    text += f" The registry lists {n} machine{'s' if n != 1 else ''} there"
    makers = [m for m in _items(ctx.get("manufacturers")) if m]
    models = [m for m in _items(ctx.get("models")) if m]
    if makers:
        text += ", mostly from " + " and ".join(makers[:2])
    text += "."
    if models:
        text += " Models recorded: " + ", ".join(models[:3]) + "."
    sources = int(ctx.get("n_sources") or 0)
    if sources:
        text += f" {sources} web source{'s' if sources != 1 else ''} describe the site."
    return text


def describe_sites(misses: DataFrame, sites: DataFrame, evidence: DataFrame | None,
                   generate: Callable[[dict], str] | None = None) -> DataFrame:
    """country_key, blurb_key, blurb for each miss: the generator's text,
    trimmed and cut to 1,800 characters at a word boundary; null when the
    generator fails or returns nothing."""
    gen = generate or summary_text
    ctx = misses.join(sites, "country_key").select(
        "country_key", "blurb_key", "country", "facility", "top_city", F.col("facility_rows").cast("long"),
        F.transform("top_manufacturers", lambda x: x["label"]).alias("manufacturers"),
        F.transform("top_models", lambda x: x["label"]).alias("models"))
    if evidence is not None:
        ctx = ctx.join(evidence.select("country_key", F.size("results").cast("int").alias("n_sources")),
                       "country_key", "left")
    else:
        ctx = ctx.withColumn("n_sources", F.lit(0))

    def run(batches):
        import pandas as pd

        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                try:
                    text = gen(rec)
                except Exception:
                    text = None
                out.append(text if text and str(text).strip() else None)
            yield pd.DataFrame({"country_key": pdf["country_key"], "blurb_key": pdf["blurb_key"], "blurb": out})

    raw = ctx.select(*[c.split()[0] for c in CONTEXT_SCHEMA.split(", ")]).mapInPandas(
        run, "country_key string, blurb_key string, blurb string")
    return raw.select("country_key", "blurb_key", truncate_text("blurb").alias("blurb"))
