"""Web evidence and descriptions for each country's top site.

Sites are one row per country, so everything here is small per site; the
work that grows with the data (responses, fetched pages, blurbs) is reduced
by key with partial aggregation before it meets the sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cyclotab.functions.text import html_to_text, trim_ws, truncate_text
from cyclotab.operators import profile
from cyclotab.operators.resolve import latest
from cyclotab.session import bounded_broadcast, cut_lineage, spread
from cyclotab.sources.responses import SEARCH_SOURCE, search_items, usable_search

# Search topics, in query order.
SEARCH_TOPICS = ("radiopharmacy", "cyclotron", "PET radiopharmaceuticals")
MAX_RESULTS = 5
MAX_PAGES = 2
REPORT_SOURCES = 3


def top_sites(clean: DataFrame) -> DataFrame:
    """One row per country key with a top facility: country_key, country (the
    key's smallest clean label), facility, top_city and the site profile."""
    top = profile.top_facility(profile.country_breakdowns(clean, dims=("facility",)))
    prof = profile.top_facility_profile(clean, top)
    names = (clean.where(F.col("country").isNotNull()).groupBy(F.lower("country").alias("country_key"))
             .agg(F.min("country").alias("country")))
    return prof.join(names, "country_key")


def _blank(c) -> F.Column:
    return F.coalesce(trim_ws(c), F.lit(""))


def enrichment_requests(sites: DataFrame) -> DataFrame:
    """country_key, query_key ('country|facility|city'), key (first 16 hex
    digits of its SHA-256) and the three search strings per site."""
    c, f, t = _blank(F.col("country")), _blank(F.col("facility")), _blank(F.col("top_city"))
    qk = F.concat_ws("|", c, f, t)
    queries = F.array(*[F.format_string('"%s" %s %s %s', f, F.lit(topic), t, c) for topic in SEARCH_TOPICS])
    return sites.select("country_key", qk.alias("query_key"),
                        F.substring(F.sha2(qk, 256), 1, 16).alias("key"), queries.alias("queries"))


def dedup_links(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per site, its search results in query then list order, empty links
    dropped and each link kept at its first occurrence: country_key, pos,
    query_no, title, link, snippet, position."""
    q = requests.select("country_key", F.posexplode("queries").alias("qi", "query")) \
        .withColumn("query_no", (F.col("qi") + 1).cast("int"))
    asked = bounded_broadcast(q.select("query").distinct())
    usable = usable_search(responses.join(asked, "query", "left_semi"))
    chosen = latest(usable.select("response_id", "query", "requested_at"), ["query"],
                    ["requested_at", "response_id"], ["response_id"])
    items = search_items(usable.join(chosen.select("response_id"), "response_id", "left_semi"))
    j = (q.join(chosen, "query").join(items.drop("query", "requested_at"), "response_id")
         .where(F.col("link").isNotNull() & (F.col("link") != "")))
    first = j.groupBy("country_key", "link").agg(
        F.min_by(F.struct("query_no", "item", "title", "snippet", "position"),
                 F.struct("query_no", "item")).alias("f"))
    w = Window.partitionBy("country_key").orderBy("f.query_no", "f.item")
    return first.select("country_key", F.row_number().over(w).cast("int").alias("pos"),
                        F.col("f.query_no").alias("query_no"), F.col("f.title").alias("title"), "link",
                        F.col("f.snippet").alias("snippet"), F.col("f.position").alias("position"))


def page_texts(pages: DataFrame) -> DataFrame:
    """fetch_id, url, text of every fetched page with html."""
    return spread(pages.where(F.col("html").isNotNull())).select("fetch_id", "url", html_to_text("html").alias("text"))


def site_page_texts(links: DataFrame, pages: DataFrame, k: int = MAX_PAGES) -> DataFrame:
    """Text of the pages behind each site's first ``k`` unique links; a link
    whose latest fetch failed is skipped and not replaced."""
    first = links.where(F.col("pos") <= k).select("country_key", "pos", F.col("link").alias("url"))
    wanted = pages.join(bounded_broadcast(first.select("url").distinct()), "url", "left_semi")
    last = latest(wanted, ["url"], ["fetched_at", "fetch_id"], ["status", "html"])
    ok = last.where((F.col("status") < 400) & F.col("html").isNotNull())
    return (first.join(ok, "url")
            .select("country_key", "pos", "url", html_to_text("html").alias("text")))


def report_sources(links: DataFrame, k: int = REPORT_SOURCES) -> DataFrame:
    return links.where(F.col("pos") <= k).select("country_key", "pos", "title", "link")


def evidence(requests: DataFrame, links: DataFrame, texts: DataFrame, responses: DataFrame) -> DataFrame:
    """Per site: key, queries, the first results and the page texts, plus
    ``has_response`` (some query has a usable stored response)."""
    res = (links.where(F.col("pos") <= MAX_RESULTS)
           .groupBy("country_key")
           .agg(F.sort_array(F.collect_list(F.struct("pos", "title", "link", "snippet", "position"))).alias("r")))
    res = res.select("country_key", F.transform("r", lambda x: F.struct(
        x["title"].alias("title"), x["link"].alias("link"), x["snippet"].alias("snippet"),
        x["position"].alias("position"), F.lit(SEARCH_SOURCE).alias("source"))).alias("results"))
    txt = (texts.groupBy("country_key")
           .agg(F.sort_array(F.collect_list(F.struct("pos", "url", "text"))).alias("t"))
           .select("country_key", F.transform("t", lambda x: F.struct(x["url"].alias("url"), x["text"].alias("text")))
                   .alias("page_texts")))
    usable_queries = usable_search(responses).select("query").distinct()
    answered = (requests.select("country_key", F.explode("queries").alias("query"))
                .join(usable_queries, "query", "left_semi").select("country_key").distinct()
                .withColumn("has_response", F.lit(True)))
    empty_r = F.array().cast("array<struct<title:string,link:string,snippet:string,position:int,source:string>>")
    empty_t = F.array().cast("array<struct<url:string,text:string>>")
    return (requests.join(res, "country_key", "left").join(txt, "country_key", "left")
            .join(answered, "country_key", "left")
            .select("country_key", "key", "query_key", "queries",
                    F.coalesce("results", empty_r).alias("results"),
                    F.coalesce("page_texts", empty_t).alias("page_texts"),
                    F.coalesce("has_response", F.lit(False)).alias("has_response")))


def _differences(old: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """Per key, the sorted items that only ``new`` has, that only ``old`` has, and
    whose values differ. Both have key, item and value; no item occurs twice."""
    both = old.withColumn("was", F.lit(True)).withColumnRenamed("value", "before").join(
        new.withColumn("now", F.lit(True)), ["key", "item"], "full")
    was, now = F.coalesce("was", F.lit(False)), F.coalesce("now", F.lit(False))
    kinds = {"added": ~was, "dropped": ~now, "changed": was & now & ~F.col("before").eqNullSafe(F.col("value"))}
    return both.groupBy("key").agg(*[F.sort_array(F.collect_list(F.when(kind, F.col("item")))).alias(f"{name}_{suffix}")
                                     for suffix, kind in kinds.items()])


def evidence_refresh(stored: DataFrame, responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Sites whose stored evidence is older than a usable response to one of its
    searches, and what gathering it anew would change.

    A key's evidence is what was stored first. Only sites with a newer response
    are gathered again; a site without any change still has a row."""
    first = stored.groupBy("key").agg(F.min_by(F.struct("stored_at", "queries", "results", "page_texts"),
                                               F.struct("stored_at", "evidence_id")).alias("s")).select("key", "s.*")
    asked = first.select("key", F.explode("queries").alias("query"))
    known = usable_search(responses.join(bounded_broadcast(asked.select("query").distinct()), "query", "left_semi"))
    newest = (asked.join(known.groupBy("query").agg(F.max("requested_at").alias("at")), "query")
              .groupBy("key").agg(F.max("at").alias("newest_response")))
    stale = cut_lineage(first.join(newest, "key").where("newest_response > stored_at"))
    links = cut_lineage(dedup_links(stale.select(F.col("key").alias("country_key"), "queries"), responses))

    def once(items: str, item: str, *values: str) -> DataFrame:
        rows = stale.select("key", F.posexplode(items).alias("at", "x")).where(F.coalesce(F.col("x")[item], F.lit("")) != "")
        value = F.struct(*[F.col("x")[v].alias(v) for v in values])
        return rows.groupBy("key", F.col("x")[item].alias("item")).agg(F.min_by(value, "at").alias("value"))

    results = links.where(F.col("pos") <= MAX_RESULTS).select(
        F.col("country_key").alias("key"), F.col("link").alias("item"), F.struct("title", "snippet", "position").alias("value"))
    texts = site_page_texts(links, pages).select(
        F.col("country_key").alias("key"), F.col("url").alias("item"), F.struct("text").alias("value"))
    out = stale.select("key", "stored_at", "newest_response")
    for part in (_differences(once("results", "link", "title", "snippet", "position"), results, "links"),
                 _differences(once("page_texts", "url", "text"), texts, "pages")):
        out = out.join(part, "key", "left").select(*out.columns, *[
            F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in part.columns[1:]])
    return out


def truncated_blurbs(blurbs: DataFrame, max_chars: int = 1800) -> DataFrame:
    return blurbs.select("blurb_id", truncate_text("blurb", max_chars).alias("text"))


def blurb_keys(sites: DataFrame, web: int, model: str) -> DataFrame:
    """country_key and blurb_key 'country|facility|city|web=w|model=m' (a
    null city is written 'None'; values untrimmed)."""
    key = F.concat_ws("|", F.coalesce("country", F.lit("None")), F.coalesce("facility", F.lit("None")),
                      F.coalesce("top_city", F.lit("None")), F.lit(f"web={int(web)}"), F.lit(f"model={model}"))
    return sites.select("country_key", key.alias("blurb_key"))


def blurb_lookup(keys: DataFrame, blurbs: DataFrame) -> DataFrame:
    """country_key, blurb_key, blurb (the earliest usable stored text, null on
    a miss) and hit."""
    usable = blurbs.where(F.col("blurb").isNotNull() & (trim_ws("blurb") != ""))
    first = usable.groupBy("blurb_key").agg(
        F.min_by("blurb", F.struct("created_at", "blurb_id")).alias("blurb"))
    return (keys.join(first, "blurb_key", "left")
            .select("country_key", "blurb_key", "blurb", F.col("blurb").isNotNull().alias("hit")))
