"""Turn saved, paginated API responses into rows.

A *listing* is every saved page of one request sequence, e.g. one crawl of
"who starred owner/repo", or "what did user X star". Its *stop page* is the
smallest page answered with 422, or with 200 and an empty JSON array. Before
the stop, each 200 page whose body is a valid JSON array contributes its
elements in order; other pages contribute nothing and do not stop the listing;
pages at or after the stop are ignored.

Plan shape: the stop page per listing is an aggregate over small per-page
summaries (keys, page, status, flags; no bodies), then joined back to the
pages. That side has one row per listing, so Spark broadcasts it when its
measured size allows; otherwise it is a regular shuffle join. The bodies are
parsed once, inside the scan's stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlens.functions import is_empty_json_array, is_json_array, json_array_elements
from starlens.schemas import STARGAZER_PAGE, STARRED_PAGE

STAR_LISTING = ("crawl_id", "owner", "repo")
USER_LISTING = ("login",)


def _stop_condition() -> Column:
    return (F.col("status") == 422) | ((F.col("status") == 200) & is_empty_json_array("body"))


def page_summaries(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per page: keys, page, status, validity of a 200 body, stop flag and element count."""
    ok = F.col("status") == 200
    n = F.json_array_length("body")
    return pages.select(
        *keys,
        "page",
        "status",
        (ok & is_json_array("body")).alias("valid_array"),
        _stop_condition().alias("is_stop"),
        F.when(ok & is_json_array("body"), n).alias("n_items"),
    )


def listing_stops(pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per listing: stop_page and stop_status (NULL when the listing has no stop)."""
    stop = F.min(F.when(_stop_condition(), F.struct("page", "status")))
    return (
        pages.select(*keys, "page", "status", "body")
        .groupBy(*keys)
        .agg(stop.alias("stop"))
        .select(*keys, F.col("stop.page").alias("stop_page"), F.col("stop.status").alias("stop_status"))
    )


def explode_pages(pages: DataFrame, keys: Sequence[str], page_schema: T.ArrayType) -> DataFrame:
    """One row per element of the pages that count: keys, page, item_index (0-based) and the parsed ``item``.

    Pages count with status 200 and a valid JSON array, before the listing's
    stop. Other bodies have no elements, so one parse tells both. Elements are
    parsed one by one, so an element that is no object has NULL fields and does
    not affect its page.
    """
    stops = listing_stops(pages, keys).select(*keys, "stop_page")
    before_stop = F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page"))
    elements = (
        pages.join(stops, list(keys), "left")
        .where(before_stop & (F.col("status") == 200))
        .select(*keys, "page", F.posexplode(json_array_elements("body")).alias("item_index", "element"))
    )
    return elements.select(
        *keys,
        "page",
        F.col("item_index").cast("int").alias("item_index"),
        F.from_json("element", page_schema.elementType).alias("item"),
    )


def star_page_items(star_pages: DataFrame) -> DataFrame:
    """Stars listed by saved stargazer pages, one row per element per crawl.

    Columns: crawl_id, owner, repo, starred_repo (owner/repo exactly as
    requested), page, item_index, starred_at, user (the 32-field struct, with
    the fields the listing does not carry left NULL).
    """
    items = explode_pages(star_pages, STAR_LISTING, STARGAZER_PAGE)
    return items.select(
        *STAR_LISTING,
        F.concat(F.col("owner"), F.lit("/"), F.col("repo")).alias("starred_repo"),
        "page",
        "item_index",
        F.col("item.starred_at").alias("starred_at"),
        F.col("item.user").alias("user"),
    )


def parsed_star_pages(star_pages: DataFrame) -> DataFrame:
    """Stop pages and readable pages by themselves, each parsed once: listing, page, is_stop, items.

    ``items`` holds (starred_at, login, user_id) of every element. Which pages
    count is left to the reader, so this works on pages that arrive one by one.
    """
    element = STARGAZER_PAGE.elementType

    def star(text: Column) -> Column:
        item = F.from_json(text, element)
        return F.struct(item["starred_at"].alias("starred_at"), item["user"]["login"].alias("login"), item["user"]["id"].alias("user_id"))

    readable = (F.col("status") == 200) & is_json_array("body")
    return star_pages.where(_stop_condition() | readable).select(
        *STAR_LISTING,
        "page",
        _stop_condition().alias("is_stop"),
        F.when(readable, F.transform(json_array_elements("body"), star)).alias("items"),
    )


def ingest_star_pages(star_pages: DataFrame) -> DataFrame:
    """(crawl_id, starred_repo, page, item_index, starred_at, login, user_id) per listed star."""
    return star_page_items(star_pages).select(
        "crawl_id",
        "starred_repo",
        "page",
        "item_index",
        "starred_at",
        F.col("user.login").alias("login"),
        F.col("user.id").alias("user_id"),
    )


def star_events_from_pages(star_pages: DataFrame) -> DataFrame:
    """The star events table written by ingestion: (starred_at, user, starred_repo)."""
    return star_page_items(star_pages).select("starred_at", "user", "starred_repo")


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Saved 200 pages whose body is not a valid JSON array (e.g. truncated), body kept."""
    return pages.where((F.col("status") == 200) & ~is_json_array("body")).withColumn(
        "body_chars", F.char_length("body").cast("int")
    )


def page_audit(pages: DataFrame, keys: Sequence[str] = STAR_LISTING) -> DataFrame:
    """Per listing: pages, stop, and how many pages were kept, failed, quarantined or ignored."""
    summary = page_summaries(pages, keys)
    stops = summary.groupBy(*keys).agg(
        F.min(F.when(F.col("is_stop"), F.struct("page", "status"))).alias("stop")
    )
    s = summary.join(stops, list(keys), "left")
    stop_page = F.col("stop.page")
    before = stop_page.isNull() | (F.col("page") < stop_page)
    after = stop_page.isNotNull() & (F.col("page") > stop_page)
    ok = before & F.col("valid_array")

    def count_if(c: Column) -> Column:
        return F.sum(c.cast("int")).cast("int")

    return s.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.first(stop_page).alias("stop_page"),
        F.first(F.col("stop.status")).alias("stop_status"),
        count_if(ok).alias("ok_pages"),
        count_if(before & (F.col("status") != 200)).alias("failed_pages"),
        count_if(before & (F.col("status") == 200) & ~F.col("valid_array")).alias("quarantined_pages"),
        count_if(after).alias("ignored_pages"),
        F.coalesce(F.sum(F.when(ok, F.col("n_items"))), F.lit(0)).cast("bigint").alias("items_kept"),
    )


def starred_lists(starred_pages: DataFrame) -> DataFrame:
    """(login, repos): every repository a requested user starred, in page then position order.

    Duplicates are kept. The list of one user is bounded by that user's stars.
    """
    items = explode_pages(starred_pages, USER_LISTING, STARRED_PAGE)
    ordered = F.sort_array(F.collect_list(F.struct("page", "item_index", F.col("item.full_name").alias("full_name"))))
    return items.groupBy("login").agg(ordered.alias("items")).select(
        "login", F.transform("items", lambda x: x["full_name"]).alias("repos")
    )
