"""Jobs whose results no plain SQL states: checked by brute force, tolerance or round trip."""

import math
import tempfile

import numpy as np
import pandas as pd
import pytest

from storelens.plans import ratings
from tests.compare import norm


EXACT_CSV = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false"}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_score_density_matches_brute_force(spark, folder):
    got = ratings.score_density(spark, folder).toPandas()
    snap = pd.read_parquet(f"{folder}/store_listings.parquet", columns=["genre", "score"])
    sizes = snap[snap.genre.notna()].groupby("genre").size().reset_index(name="n")
    top = sizes.sort_values(["n", "genre"], ascending=[False, True]).head(8).genre
    expected = []
    for g in top:
        x = snap[(snap.genre == g) & snap.score.notna()].score.to_numpy()
        s = x.std(ddof=1) if len(x) > 1 else 0.0
        if len(x) < 2 or s == 0:
            continue
        h = s * len(x) ** (-0.2)
        grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        expected += [(g, j + 1, grid[j], dens[j]) for j in range(200)]
    want = pd.DataFrame(expected, columns=["genre", "point", "grid_x", "density"])
    merged = want.merge(got, on=["genre", "point"], suffixes=("_w", "_g"))
    assert len(merged) == len(want) == len(got)
    assert np.allclose(merged.grid_x_w, merged.grid_x_g, rtol=1e-9, atol=1e-9)
    assert np.allclose(merged.density_w, merged.density_g, rtol=1e-7, atol=1e-12)


def test_review_quantiles_within_rank_tolerance(spark, folder):
    got = ratings.review_quantiles_approx(spark, folder).toPandas().set_index("genre")
    raw = pd.read_parquet(f"{folder}/archive_listings.parquet", columns=["genre", "reviews"])
    raw = raw[raw.genre.notna() & raw.reviews.notna()]
    for g, vals in raw.groupby("genre").reviews:
        v = np.sort(vals.to_numpy())
        n = len(v)
        assert got.loc[g, "n"] == n
        for q in (25, 50, 75, 90):
            target = math.ceil(q / 100 * n)
            reported = got.loc[g, f"q{q}"]
            ranks = np.nonzero(v == reported)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - target)) <= 0.01 * n + 1e-9, (g, q)


def test_distinct_counts_within_five_percent(spark, folder):
    got = ratings.developer_count_approx(spark, folder).toPandas().set_index("genre")
    raw = pd.read_parquet(f"{folder}/archive_listings.parquet", columns=["genre", "developer_id", "app_id"])
    raw = raw[raw.genre.notna()]
    for g, part in raw.groupby("genre"):
        assert got.loc[g, "n_rows"] == len(part)
        for col, exact in (("n_developers", part.developer_id.nunique()), ("n_apps", part.app_id.nunique())):
            assert abs(got.loc[g, col] - exact) <= 0.05 * exact, (g, col)


def test_null_profile_matches_pandas(spark, folder):
    got = {r.column_name: (r.pct_missing, r.band) for r in ratings.null_profile(spark, folder).collect()}
    raw = pd.read_parquet(f"{folder}/archive_listings.parquet")
    assert set(got) == set(raw.columns)
    for c in raw.columns:
        pct = 100.0 * raw[c].isna().sum() / len(raw)
        assert got[c][0] == pytest.approx(pct)
        band = "0" if pct == 0 else "<10" if pct < 10 else "<50" if pct < 50 else ">=50"
        assert got[c][1] == band


def test_appended_country_rows_get_new_unique_ids(spark, folder):
    from storelens.plans import collection
    out = collection.country_stats_append(spark, folder)
    stored = spark.read.parquet(f"{folder}/country_stats.parquet")
    ids = [r.id for r in out.select("id").collect()]
    assert len(ids) == len(set(ids))
    kept = out.join(stored.select("id", "app_id", "country", "scrape_date"), ["id", "app_id", "country", "scrape_date"])
    assert kept.count() == stored.count()


def test_archive_export_round_trip(spark, folder):
    from pyspark.sql import functions as F

    from storelens.sources.exports import ARCHIVE_EXPORT_COLUMNS, read_archive_export

    landed = spark.read.parquet(f"{folder}/archive_listings.parquet")
    export = landed.select(*[F.col(dst).alias(src) for src, dst in ARCHIVE_EXPORT_COLUMNS.items()])
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive_csv"
    export.write.options(**EXACT_CSV).csv(path)
    back = read_archive_export(spark, path)
    assert back.columns == landed.columns
    # An empty text field cannot be told from a missing one in CSV; both read as NULL.
    expected = [norm(tuple(None if v == "" else v for v in row)) for row in landed.collect()]
    assert sorted((norm(tuple(r)) for r in back.collect()), key=repr) == sorted(expected, key=repr)


def test_snapshot_export_round_trip(spark, folder):
    from storelens.sources.exports import read_snapshot_export

    landed = spark.read.parquet(f"{folder}/store_listings.parquet")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/apps_csv"
    landed.write.options(**EXACT_CSV, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
    back = read_snapshot_export(spark, path, "store_listings")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, landed.collect()), key=repr)
