"""The whole report job: conform both catalogs once, compute every mart, store each one.

The conformed catalogs, the distinct signals and the developer portfolios are
stored before the marts run. Every mart reads just the columns it needs from
these tables instead of parsing the landed tables again, and no catalog has to
fit into memory.
Each mart is written as its own stored table under one shared version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.plans import (
    catalog, freshness, geo, inputs, insights, market, monetization, publishers, ratings,
)
from storelens.session import new_version, store
from storelens.sources.conform import ARCHIVE, SNAPSHOT

# Report and dashboard marts, in the order they are written.
MARTS = {
    "headline_stats": market.headline_stats,
    "genre_stats": market.genre_stats,
    "major_share_by_genre": market.major_share_by_genre,
    "major_share_total": market.major_share_total,
    "opportunity_matrix": market.opportunity_matrix,
    "category_supply_demand": market.category_supply_demand,
    "category_share_shift": market.category_share_shift,
    "business_model_shift": market.business_model_shift,
    "category_quadrants": market.category_quadrants,
    "category_overview": market.category_overview,
    "top_apps": market.top_apps,
    "catalog_kpis": market.catalog_kpis,
    "catalog_points": catalog.catalog_points,
    "rating_histogram": ratings.rating_histogram,
    "rating_distribution_shift": ratings.rating_distribution_shift,
    "best_worst_categories": ratings.best_worst_categories,
    "content_rating_mix": ratings.content_rating_mix,
    "install_bands": ratings.install_bands,
    "rating_bands": ratings.rating_bands,
    "paid_price_histogram": ratings.paid_price_histogram,
    "monetization_mix": monetization.monetization_mix,
    "developer_gini": publishers.developer_gini,
    "lorenz_curve": publishers.lorenz_curve,
    "top_percent_share": publishers.top_percent_share,
    "portfolio_size_profile": publishers.portfolio_size_profile,
    "top_developers": publishers.top_developers,
    "release_cohorts": freshness.release_cohorts,
    "update_recency": freshness.update_recency,
    "score_by_country": geo.score_by_country,
    "country_summary": geo.country_summary,
    "country_kpis": geo.country_kpis,
    "regional_demand": geo.regional_demand,
    "chart_visibility": geo.chart_visibility,
    "keyword_competition": geo.keyword_competition,
    "keyword_discovery": geo.keyword_discovery,
    "signal_frequencies": geo.signal_frequencies,
    "signal_kpis": geo.signal_kpis,
    "log_correlations": insights.log_correlations,
    "opportunity_score": market.opportunity_score,
    # Dashboard panels.
    "null_profile": ratings.null_profile,
    "rating_summary": ratings.rating_summary,
    "score_histogram": ratings.score_histogram,
    "log_review_histogram": ratings.log_review_histogram,
    "review_percentiles": ratings.review_percentiles,
    "install_distribution": ratings.install_distribution,
    "box_stats": ratings.box_stats,
    "score_density": ratings.score_density,
    "star_mix_by_tier": ratings.star_mix_by_tier,
    "category_avg_rating": ratings.category_avg_rating,
    "paid_price_stats": ratings.paid_price_stats,
    "category_efficiency": market.category_efficiency,
    "free_vs_paid": monetization.free_vs_paid,
    "segment_quartiles": monetization.segment_quartiles,
    "monetization_performance": monetization.monetization_performance,
    "monetization_by_tier": monetization.monetization_by_tier,
    "iap_price_stats": monetization.iap_price_stats,
    "price_sweet_spot": monetization.price_sweet_spot,
    "install_correlation_ranking": insights.install_correlation_ranking,
    "screenshot_trend": insights.screenshot_trend,
    "installs_by_age": insights.installs_by_age,
    "success_profile": insights.success_profile,
    "prolific_developers": publishers.prolific_developers,
    "developer_type_comparison": publishers.developer_type_comparison,
    "portfolio_quality_correlation": publishers.portfolio_quality_correlation,
    "portfolio_size_histogram": publishers.portfolio_size_histogram,
    "publisher_landscape": publishers.publisher_landscape,
    "freshness_tiers": freshness.freshness_tiers,
    "country_genre_lift": geo.country_genre_lift,
    "keyword_quality": geo.keyword_quality,
    "content_rating_segments": geo.content_rating_segments,
}


def _stored_inputs(spark: SparkSession, data_dir: str, version: str) -> dict[str, DataFrame]:
    """Both conformed catalogs and the distinct signals, each written once."""
    made = {"archive": inputs.archive(spark, data_dir), "snapshot": inputs.snapshot(spark, data_dir),
            "signals": inputs.signals(spark, data_dir)}
    kept = {name: store(df, f"report_inputs/{name}", version) for name, df in made.items()}
    # As a constant, the source lets a mart of one catalog skip the files of the other.
    return kept | {name: kept[name].withColumn("snapshot", F.lit(name)) for name in (ARCHIVE, SNAPSHOT)}


def report_marts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report mart as a stored table; return one row per mart (name, rows, path)."""
    version = new_version()
    written = []
    with inputs.ready(data_dir, **_stored_inputs(spark, data_dir, version)):
        portfolios = store(publishers.portfolios(spark, data_dir), "report_inputs/portfolios", version)
        with inputs.ready(data_dir, portfolios=portfolios):
            for name, job in MARTS.items():
                stored = store(job(spark, data_dir), f"report/{name}", version)
                written.append((name, stored.count(), stored.inputFiles()[0].rsplit("/", 1)[0]
                                if stored.inputFiles() else ""))
    return spark.createDataFrame(written, "mart string, row_count bigint, path string").withColumn(
        "version", F.lit(version))
