"""Forecasts and label propagation on small hand-built tables, against direct Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from starlens.operators import graph, models


def _ts(y, m, d=1, h=0):
    return dt.datetime(y, m, d, h)


@pytest.fixture(scope="module")
def facts(spark):
    rows = []
    # "a/steady": 3, 5, 7, 9 stars in four consecutive months (a clean line).
    for month, n in zip(range(1, 5), (3, 5, 7, 9)):
        rows += [(_ts(2023, month, 2 + i % 20), f"u{i}", "a/steady") for i in range(n)]
    # "b/gappy": stars in Jan and Apr only; the quiet months count as 0.
    rows += [(_ts(2023, 1, 5), "x", "b/gappy"), (_ts(2023, 1, 6), "y", "b/gappy"), (_ts(2023, 4, 9), "x", "b/gappy")]
    # "c/single": one month only, so no slope; the forecast is the mean.
    rows += [(_ts(2023, 3, 3), "z", "c/single")] * 2
    # "d/falling": the fitted line drops below zero and is clipped.
    rows += [(_ts(2022, 11, 1), f"v{i}", "d/falling") for i in range(10)]
    rows += [(_ts(2022, 12, 1), "v0", "d/falling")]
    # Rows without a repository or time are ignored.
    rows += [(_ts(2023, 2, 2), "q", None), (None, "q", "a/steady")]
    return spark.createDataFrame(rows, "starred_at timestamp, login string, starred_repo string")


def _expected(facts_rows, horizon):
    per_repo = {}
    # Every repository's history runs to the end of the global calendar, which
    # rows without a repository also extend.
    last = max((t.year, t.month) for t, _, _ in facts_rows if t is not None)
    for t, _, repo in facts_rows:
        if repo is None or t is None:
            continue
        key = (t.year, t.month)
        per_repo.setdefault(repo, Counter())[key] += 1
    out = {}
    for repo, counts in per_repo.items():
        first = min(counts)
        months = []
        y, m = first
        while (y, m) <= last:
            months.append((y, m))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        xs = np.array([(y - 2000) * 12 + (m - 1) for y, m in months], dtype=float)
        ys = np.array([counts.get(k, 0) for k in months], dtype=float)
        for step in range(1, horizon + 1):
            if len(xs) > 1:
                slope, intercept = np.polyfit(xs, ys, 1)
                value = intercept + slope * (xs[-1] + step)
            else:
                value = ys.mean()
            y, m = months[-1]
            total = y * 12 + (m - 1) + step
            out[(repo, dt.date(total // 12, total % 12 + 1, 1))] = (max(value, 0.0), len(xs))
    return out


def test_forecast_matches_least_squares(spark, facts):
    got = {
        (r["starred_repo"], r["date_month"]): (r["forecast_stars"], r["history_months"])
        for r in models.forecast_monthly(facts, horizon=3).collect()
    }
    want = _expected(facts.collect(), 3)
    assert got.keys() == want.keys()
    for key, (value, n) in want.items():
        assert got[key][1] == n
        assert got[key][0] == pytest.approx(value, abs=1e-6)


def test_forecast_uses_the_whole_history(spark):
    rows = [(_ts(2015 + m // 12, 1 + m % 12, 1), f"u{k}", "a/grown") for m in range(60) for k in range(m // 10 + 1)]
    facts = spark.createDataFrame(rows, "starred_at timestamp, login string, starred_repo string")
    got = models.forecast_monthly(facts, horizon=1).first()
    (value, months), = _expected(facts.collect(), 1).values()
    assert (got["history_months"], months) == (60, 60)
    assert got["forecast_stars"] == pytest.approx(value, abs=1e-6)


def _propagate(edges):
    items = sorted({i for _, i in edges})
    item_label = {i: i for i in items}
    users_of, items_of = {}, {}
    for u, i in edges:
        items_of.setdefault(u, set()).add(i)
        users_of.setdefault(i, set()).add(u)

    def vote(labels, own):
        counts = Counter(labels)
        return min(counts, key=lambda label: (-counts[label], label != own, label))

    user_label = {}
    while True:
        user_label = {u: vote([item_label[i] for i in its], user_label.get(u)) for u, its in items_of.items()}
        new_items = {i: vote([user_label[u] for u in us], item_label[i]) for i, us in users_of.items()}
        changed = new_items != item_label
        item_label = new_items
        if not changed:
            break
    return user_label, item_label


def test_label_propagation_matches_python(spark):
    edges = [
        # Two tight groups joined by one user who stars in both.
        ("ann", "g/one"), ("ann", "g/two"), ("bob", "g/one"), ("bob", "g/two"), ("cat", "g/two"),
        ("dan", "h/one"), ("dan", "h/two"), ("eve", "h/one"), ("eve", "h/two"), ("fay", "h/two"),
        ("bridge", "g/one"), ("bridge", "h/one"),
        # A user with a single repository of its own.
        ("solo", "z/alone"),
    ]
    df = spark.createDataFrame(edges, "user string, item string")
    users, items = graph.bipartite_label_propagation(df)
    got_users = {r["node"]: r["community"] for r in users.collect()}
    got_items = {r["node"]: r["community"] for r in items.collect()}
    want_users, want_items = _propagate(edges)
    assert got_users == want_users
    assert got_items == want_items
    assert got_items["z/alone"] == "z/alone"
    assert got_users["ann"] == got_users["bob"] == got_users["cat"]
    assert got_users["dan"] == got_users["eve"] == got_users["fay"]


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).selectExpr("id as src", "id + 1 as dst")
    others = spark.createDataFrame([(900, 901), (901, 900), (950, 950)], "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in graph.connected_components(chain.unionByName(others)).collect()}
    assert got == {**{i: 0 for i in range(301)}, 900: 900, 901: 900}


def test_components_without_edges(spark):
    assert graph.connected_components(spark.createDataFrame([], "src string, dst string")).collect() == []
