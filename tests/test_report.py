"""The whole report job writes every mart once, under one version, with the job's own rows."""

from storelens.operators import publishers
from storelens.plans import inputs, report


def test_report_writes_every_mart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    summary = {r.mart: r for r in report.report_marts_publish(spark, folder).collect()}
    assert set(summary) == set(report.MARTS)
    assert len({r.version for r in summary.values()}) == 1
    assert len({r.path for r in summary.values()}) == len(summary)
    for name in ("genre_stats", "lorenz_curve", "keyword_competition", "top_developers"):
        stored = spark.read.parquet(summary[name].path)
        direct = report.MARTS[name](spark, folder)
        assert summary[name].row_count == stored.count()
        assert sorted(stored.select(*direct.columns).collect()) == sorted(direct.collect())


def test_marts_share_one_conformed_catalog_and_one_portfolio_table(spark, data_root, monkeypatch):
    made = []

    def counted(module, name):
        whole = getattr(module, name)
        monkeypatch.setattr(module, name, lambda *args: made.append(name) or whole(*args))

    for module, name in ((inputs, "archive_catalog"), (inputs, "snapshot_catalog"), (publishers, "developer_portfolio")):
        counted(module, name)
    marts = ("category_overview", "developer_gini", "top_percent_share")
    monkeypatch.setattr(report, "MARTS", {name: report.MARTS[name] for name in marts})
    assert report.report_marts_publish(spark, f"{data_root}/sf0.01").count() == len(marts)
    assert sorted(made) == ["archive_catalog", "developer_portfolio", "snapshot_catalog"]
