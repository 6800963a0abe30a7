"""Greedy cover: the order of step-by-step choice, in few passes however the groups overlap."""

import random

from storelens.operators import coverage


def ordered(spark, sets, **options):
    rows = [(g, m) for g, members in sets.items() for m in sorted(members)]
    found = coverage.greedy_cover(spark.createDataFrame(rows, "g string, m string"), "g", "m", **options).collect()
    return sorted(map(tuple, found), key=lambda row: (-row[1], row[0]))


def step_by_step(sets):
    covered, want = set(), []
    while gains := {g: len(m - covered) for g, m in sets.items() if m - covered}:
        best = min(gains, key=lambda g: (-gains[g], g))
        want.append((best, gains[best]))
        covered |= sets[best]
    return want


def test_a_chain_of_overlapping_groups_takes_few_passes(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(coverage, "cut_lineage", lambda df, cut=coverage.cut_lineage: writes.append(1) or cut(df))
    # Each group shares a member with the next, so none is sure before the one ahead of it is taken.
    sets = {f"g{k:02}": {f"{k}-{i}" for i in range(130 - 3 * k)} | {f"link{k}", f"link{k + 1}"} for k in range(40)}
    assert ordered(spark, sets) == step_by_step(sets)
    assert len(writes) < 10


def test_groups_outside_a_pass_are_taken_in_their_turn(spark):
    rng = random.Random(5)
    sets = {f"g{k:02}": {f"m{min(rng.randrange(400), rng.randrange(400))}" for _ in range(rng.randrange(1, 60))} for k in range(60)}
    assert ordered(spark, sets, most=1) == step_by_step(sets)
