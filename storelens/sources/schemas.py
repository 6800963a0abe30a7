"""Explicit schemas of the landed and stored tables, and of the common catalog."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)


def _schema(spec: str) -> StructType:
    types = {
        "string": StringType(), "bigint": LongType(), "int": IntegerType(),
        "double": DoubleType(), "boolean": BooleanType(), "date": DateType(),
        "timestamp": TimestampType(), "array<string>": ArrayType(StringType()),
        "array<bigint>": ArrayType(LongType()),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.strip().rsplit(" ", 1)
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


ARCHIVE_LISTINGS = _schema(
    "app_id string, title string, developer string, developer_id string, genre string, "
    "genre_id string, free bigint, price double, min_price double, max_price double, "
    "offers_iap bigint, ad_supported bigint, contains_ads bigint, score double, "
    "ratings bigint, reviews bigint, min_installs string, histogram1 bigint, "
    "histogram2 bigint, histogram3 bigint, histogram4 bigint, histogram5 bigint, "
    "released_year int, released_month string, released_day string, "
    "released_text string, date_updated string, screenshot_count int")

STORE_LISTINGS = _schema(
    "app_id string, title string, description string, summary string, installs string, "
    "min_installs bigint, max_installs bigint, score double, ratings bigint, reviews bigint, "
    "histogram string, price double, free boolean, currency string, sale boolean, "
    "original_price double, developer string, developer_id string, developer_email string, "
    "developer_website string, genre string, genre_id string, categories string, "
    "screenshots string, content_rating string, ad_supported boolean, contains_ads boolean, "
    "in_app_purchases boolean, size string, android_version string, updated bigint, "
    "version string, recent_changes string, scraped_at timestamp")

DETAIL_PAYLOADS = _schema(
    "app_id string, country string, payload string, error string, fetched_at timestamp, "
    "seq bigint")

COUNTRY_STATS = _schema(
    "id bigint, app_id string, country string, installs string, min_installs bigint, "
    "score double, ratings bigint, reviews bigint, price double, free boolean, "
    "scrape_date date, scraped_at timestamp")

SIGHTINGS = _schema(
    "sighting_id bigint, app_id string, source string, country string, category string, "
    "keyword string, collection string, chart_rank int, discovered_at timestamp")

CRAWL_QUEUE = _schema(
    "app_id string, status string, min_installs bigint, source_count int, "
    "first_discovered_at timestamp, last_discovered_at timestamp, processed_at timestamp, "
    "last_error string")

TASK_ATTEMPTS = _schema(
    "attempt_id bigint, source string, country string, category string, keyword string, "
    "collection string, status string, app_count int, last_error string, "
    "completed_at timestamp")

LANDED_PAGES = _schema(
    "page_id bigint, fetch_id bigint, page_no int, country string, category string, "
    "collection string, html string, fetched_at timestamp")

LANDED_SEARCHES = _schema(
    "search_id bigint, country string, keyword string, hits array<string>, "
    "fetched_at timestamp")

SEARCH_TERMS = _schema("term_id bigint, country string, kind string, term string, position int")

MAJOR_PUBLISHERS = _schema("pattern_id bigint, pattern string")

TABLES: dict[str, StructType] = {
    "archive_listings": ARCHIVE_LISTINGS,
    "store_listings": STORE_LISTINGS,
    "detail_payloads": DETAIL_PAYLOADS,
    "country_stats": COUNTRY_STATS,
    "sightings": SIGHTINGS,
    "crawl_queue": CRAWL_QUEUE,
    "task_attempts": TASK_ATTEMPTS,
    "landed_pages": LANDED_PAGES,
    "landed_searches": LANDED_SEARCHES,
    "search_terms": SEARCH_TERMS,
    "major_publishers": MAJOR_PUBLISHERS,
}

# The conformed catalog: archive and snapshot rows in one schema, tagged by `snapshot`.
CATALOG = _schema(
    "snapshot string, app_id string, title string, genre string, developer string, "
    "developer_id string, content_rating string, min_installs bigint, ratings bigint, "
    "reviews bigint, score double, price double, iap_min_price double, "
    "iap_max_price double, free boolean, contains_ads boolean, ad_supported boolean, "
    "offers_iap boolean, histogram array<bigint>, released_year int, n_screenshots int, "
    "updated_at timestamp")

CATALOG_COLUMNS = [f.name for f in CATALOG.fields]
STORE_LISTING_COLUMNS = [f.name for f in STORE_LISTINGS.fields]
COUNTRY_STATS_COLUMNS = [f.name for f in COUNTRY_STATS.fields]
CRAWL_QUEUE_COLUMNS = [f.name for f in CRAWL_QUEUE.fields]
