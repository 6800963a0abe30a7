"""Chart movements, refreshed rankings and whole new listings, on rows made up for the tests."""

import datetime as dt
import json
import os

from storelens.operators import ingest
from storelens.plans import trends
from storelens.sources.schemas import STORE_LISTINGS
from tests.small import write_tables


def test_each_chart_movement(spark):
    chart = {"source": "chart_page", "country": "us", "category": None, "collection": "top"}
    ranks = {  # days and ranks; 4 January is a Sunday
        "a.new": {4: 7}, "a.up": {4: 5, 5: 3, 11: 4}, "a.down": {1: 1, 6: 2}, "a.same": {2: 9, 8: 9}, "a.back": {3: 8, 13: 8}}
    sightings = [{"app_id": app, "chart_rank": rank, "discovered_at": dt.datetime(2026, 1, day, 23), **chart} for app, days in ranks.items() for day, rank in days.items()]
    other = [{"app_id": "a.new", "chart_rank": 1, "discovered_at": dt.datetime(2026, 1, 5), **chart, "country": "de"},
             {"app_id": "a.new", "chart_rank": 0, "discovered_at": dt.datetime(2026, 1, 5), **chart},
             {"app_id": "a.new", "chart_rank": 1, "discovered_at": dt.datetime(2026, 1, 5), **chart, "source": "search"}]
    rows = trends.chart_movement(spark, write_tables(spark, {"sightings": sightings * 2 + other})).where("country = 'us'").collect()
    first, second, third = dt.date(2025, 12, 29), dt.date(2026, 1, 5), dt.date(2026, 1, 12)
    assert sorted((r.app_id, r.week, r.best_rank, r.previous_rank, r.movement) for r in rows) == [
        ("a.back", first, 8, None, "new"), ("a.back", third, 8, None, "back"), ("a.down", first, 1, None, "new"), ("a.down", second, 2, 1, "down"),
        ("a.new", first, 7, None, "new"), ("a.same", first, 9, None, "new"), ("a.same", second, 9, 9, "same"),
        ("a.up", first, 5, None, "new"), ("a.up", second, 3, 5, "up")]


def app(k, genre, installs, **more):
    return {"app_id": f"com.app.n{k}", "title": f"App {k}", "genre": genre, "developer": f"Dev {k}", "min_installs": installs, "score": 4.0, **more}


def test_a_new_listing_is_stored_whole(spark):
    payload = {
        "title": "T", "description": "d", "summary": "s", "installs": "500,000+", "minInstalls": 500_000, "maxInstalls": 600_000, "score": 4.5, "ratings": 9,
        "reviews": 2, "histogram": [1, 2, 0, 0, 6], "price": 1.5, "free": False, "currency": "EUR", "sale": True, "originalPrice": 3, "developer": "D",
        "developerId": "D1", "developerEmail": "d@example.test", "developerWebsite": "https://example.test", "genre": "Tools", "genreId": "TOOLS",
        "categories": [{"name": 'A, "b": c', "id": "A"}, None, {"name": "Ü", "id": None}], "screenshots": ["https://a.test/1,2:3.png", None], "contentRating": "Everyone",
        "adSupported": True, "containsAds": False, "inAppPurchases": True, "size": "4M", "androidVersion": "9", "updated": 5, "version": "1", "recentChanges": "none"}
    wrong = {"minInstalls": 500_000, "summary": 1, "categories": "A", "screenshots": [1], "size": None, "originalPrice": "3"}
    at = dt.datetime(2026, 1, 1)
    raw = spark.createDataFrame([("com.a", "us", json.dumps(payload), at, 1, None), ("com.b", "us", json.dumps(wrong), at, 2, None)],
                                "app_id string, country string, payload string, fetched_at timestamp, seq long, error string")
    found = ingest.upsert_listings(spark.createDataFrame([], STORE_LISTINGS), ingest.listing_batch(raw, ingest.admit_by_installs(raw)))
    one, other = (r.asDict() for r in found.orderBy("app_id").collect())
    camel = {"min_installs": "minInstalls", "max_installs": "maxInstalls", "original_price": "originalPrice", "developer_id": "developerId",
             "developer_email": "developerEmail", "developer_website": "developerWebsite", "genre_id": "genreId", "content_rating": "contentRating",
             "ad_supported": "adSupported", "contains_ads": "containsAds", "in_app_purchases": "inAppPurchases", "android_version": "androidVersion", "recent_changes": "recentChanges"}
    want = {c: payload.get(camel.get(c, c)) for c in one} | {"app_id": "com.a", "scraped_at": at}
    assert one == want | {c: json.dumps(payload[c], ensure_ascii=False) for c in ("histogram", "categories", "screenshots")}
    assert {c: v for c, v in other.items() if v is not None} == {"app_id": "com.b", "min_installs": 500_000, "sale": False, "contains_ads": False, "scraped_at": at}
