"""Chances of success on archives whose rule is made up for the test."""

import math
import random

import pytest

from storelens.plans.insights import success_model
from tests.small import write_tables

RULES = {
    "one value": lambda a: a["screenshot_count"] > 9,
    "two values, neither of which tells anything alone": lambda a: (a["free"] == 1) != (a["genre"] in ("g0", "g2", "g4", "g6")),
    "two numbers": lambda a: a["price"] > 3 and a["released_year"] > 2015,
    "nothing": lambda a: random.Random(a["app_id"]).random() < 0.2,
}


def archive(rule, apps=10_000):
    rng = random.Random(5)
    for k in range(apps):
        app = {
            "app_id": f"com.a.n{k}", "developer_id": None if k % 50 == 0 else "hot" if k % 10 == 0 else str(rng.randrange(3000)), "genre": rng.choice([None] + [f"g{n}" for n in range(8)]),
            "price": rng.choice([0.0, 0.99, 1.99, 2.99, 3.49, 4.99, 9.99, 24.99]), "free": rng.choice([0, 1]), "contains_ads": rng.choice([0, 1, None]),
            "offers_iap": rng.choice([0, 1]), "screenshot_count": rng.randrange(25), "released_year": rng.randrange(2010, 2023)}
        yield app | {"min_installs": "1000000" if rule(app) else "5000"}


@pytest.mark.parametrize("name", RULES)
def test_chances_follow_what_decides(spark, name):
    data = write_tables(spark, {"archive_listings": [*archive(RULES[name]), {"app_id": "com.a.n1", "min_installs": "5"}, {"app_id": "com.unknown"}]})
    rows = success_model(spark, data).collect()
    assert len(rows) == len({r.app_id for r in rows}) == 10_000 and all(0 <= r.chance <= 1 for r in rows)
    hits = sum(r.reached for r in rows)
    if name == "nothing":
        share = hits / len(rows)
        loss = -sum(math.log(r.chance if r.reached else 1 - r.chance) for r in rows) / len(rows)
        assert loss <= -1.02 * (share * math.log(share) + (1 - share) * math.log(1 - share))
    else:
        right, below, chances = 0, 0, {}
        for r in rows:
            chances.setdefault(r.chance, [0, 0])[r.reached] += 1
        for _, (missed, reached) in sorted(chances.items()):
            right, below = right + reached * below, below + missed
        assert right >= 0.9 * hits * (len(rows) - hits)


def test_a_developer_does_not_teach_about_its_own_apps(spark):
    apps = [{"app_id": f"com.b.n{k}", "developer_id": "one", "genre": "g", "min_installs": "1000000" if k % 2 else "0"} for k in range(40)]
    assert {r.chance for r in success_model(spark, write_tables(spark, {"archive_listings": apps})).collect()} == {0.5}
    assert success_model(spark, write_tables(spark, {"archive_listings": []})).collect() == []
