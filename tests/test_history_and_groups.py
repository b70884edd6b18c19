"""Lockstep accounts, core numbers, growth phases, daily audience summaries and late profiles."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random
from collections import defaultdict
from statistics import median

import pytest

from starlens.operators import audience, graph, phases
from starlens.operators.events import enriched_summary, enrich_with_profiles
from starlens.plans.audience import run_add_daily_audiences, stored_period_audience
from starlens.sources.profiles import first_profiles
from starlens.streaming.late_profiles import read_late_profiles, run_stream_late_profiles

FACTS = "starred_at timestamp, login string, starred_repo string, ingested_at timestamp"
START = dt.datetime(2024, 1, 1)


def _facts(spark, rows):
    return spark.createDataFrame([(START + dt.timedelta(minutes=m), u, r, START) for m, u, r in rows], FACTS)


def _lockstep(rows, minutes, min_repos):
    times = defaultdict(list)
    for m, u, r in rows:
        if u and r:
            times[u, r].append(m)
    users = {u for u, _ in times}
    repos = {r for _, r in times}
    links = defaultdict(set)
    for a, b in itertools.combinations(sorted(users), 2):
        met = sum(any(abs(x - y) <= minutes for x in times.get((a, r), []) for y in times.get((b, r), [])) for r in repos)
        if met >= min_repos:
            links[a].add(b)
            links[b].add(a)
    out = set()
    for u in links:
        group, todo = {u}, [u]
        while todo:
            new = links[todo.pop()] - group
            group |= new
            todo += new
        out.add((u, min(group), len(group), len(links[u])))
    return out


def _cores(edges):
    near = defaultdict(set)
    for u, i in edges:
        near["u", u].add(("i", i))
        near["i", i].add(("u", u))
    left, core, k = {x: set(n) for x, n in near.items()}, {}, 0
    while left:
        node = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[node]))
        core[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    return {(*x, len(near[x]), k) for x, k in core.items()}


def test_core_numbers_match_peeling(spark):
    rng = random.Random(3)
    edges = {(f"n{int(30 * rng.random() ** 2)}", f"n{int(12 * rng.random() ** 2)}") for _ in range(150)} | {("x", "y")}
    edges |= {(f"chain{k}", f"chain{k + d}") for k in range(12) for d in (0, 1)}
    users, items = graph.core_numbers(spark.createDataFrame(sorted(edges), "user string, item string"))
    got = {("u", *r) for r in users.collect()} | {("i", *r) for r in items.collect()}
    assert got == _cores(edges)


def _best_cut(levels, min_months, penalty):
    """All cuts compared: by cost, then fewer phases, then earlier starts."""
    n = len(levels)
    found = []
    for count in range(0, n // min_months):
        for inner in itertools.combinations(range(1, n), count):
            edges = [0, *inner, n]
            if count and min(b - a for a, b in zip(edges, edges[1:])) < min_months:
                continue
            parts = [levels[a:b] for a, b in zip(edges, edges[1:])]
            cost = sum(sum(abs(x - median(p)) for x in p) + penalty for p in parts)
            found.append((round(cost, 7), count, edges[:-1]))
    return min(found)[2] if found else [0]


def test_phases_match_all_cuts():
    rng = random.Random(6)
    for _ in range(150):
        series = [rng.choice([0, 1, 5, 40]) if rng.random() < 0.5 else 3 for _ in range(rng.randint(1, 11))]
        levels = [math.log1p(x) for x in series]
        assert phases.cut_phases(levels, 2, 0.7) == _best_cut(levels, 2, 0.7)


def test_planted_change_of_pace_is_found(spark):
    def month(k):
        return dt.datetime(2020 + k // 12, k % 12 + 1, 3)

    rows = [(month(k), "u", "o/fast", START) for k in range(24) for _ in range(2 if k < 12 else 60)]
    rows += [(month(k), "u", "o/steady", START) for k in range(24) for _ in range(4)] + [(month(3), "u", None, START)]
    got = phases.growth_phases(spark.createDataFrame(rows, FACTS)).orderBy("starred_repo", "phase").collect()
    assert [(r[0], r[1], r[2], r[3], r[4], r[5]) for r in got] == [
        ("o/fast", 1, dt.date(2020, 1, 1), dt.date(2020, 12, 1), 24, 2.0),
        ("o/fast", 2, dt.date(2021, 1, 1), dt.date(2021, 12, 1), 720, 60.0),
        ("o/steady", 1, dt.date(2020, 1, 1), dt.date(2021, 12, 1), 96, 4.0),
    ]


def test_daily_audiences_take_late_and_repeated_loads(spark, tmp_path):
    store = str(tmp_path / "daily")
    early = [(1440 * d, f"u{k}", "o/a") for d in range(10) for k in range(d, d + 5)]
    late = [(1440 * 2, "late", "o/a"), (1440 * 7, "late", "o/a"), (1440 * 7, "u0", "o/b"), (0, None, "o/a"), (0, "", "o/a")]
    for rows in (early, late, late):
        run_add_daily_audiences(_facts(spark, rows), store)
    got = {tuple(r) for r in stored_period_audience(spark, store, "2024-01-06", "2024-01-08").collect()}
    period = {u for m, u, r in early + late if r == "o/a" and u and 5 <= m // 1440 <= 7}
    before = {u for m, u, r in early + late if r == "o/a" and m // 1440 < 5}
    assert got == {("o/a", len(period), len(period - before)), ("o/b", 1, 1)}


def test_period_estimates_stay_within_three_percent(spark):
    rows = spark.range(400_000).selectExpr(
        "timestamp'2024-01-01' + make_interval(0, 0, 0, CAST(id % 60 AS INT)) AS starred_at",
        "CAST(pmod(xxhash64(id), 150000) AS STRING) AS login",
        "'o/a' AS starred_repo",
    ).persist()
    got = audience.period_audiences(audience.daily_audiences(rows), "2024-02-01", "2024-02-20").first()
    users = rows.groupBy("login").agg({"starred_at": "min"}).toDF("login", "first")
    period = rows.where("starred_at >= '2024-02-01' AND starred_at < '2024-02-21'").select("login").distinct()
    allowed = 0.03 * rows.where("starred_at < '2024-02-21'").select("login").distinct().count()
    assert abs(got["stargazers_estimate"] - period.count()) <= allowed
    assert abs(got["new_estimate"] - period.join(users.where("first >= '2024-02-01'"), "login").count()) <= allowed
    rows.unpersist()


@pytest.mark.parametrize("first", ["events", "responses"])
def test_profiles_reach_events_in_any_order(spark, tmp_path, first):
    from starlens.schemas import STAR_EVENT

    def event(login, repo):
        return json.dumps({"starred_repo": repo, "starred_at": "2024-01-01T00:00:00Z", "user": login and {"login": login}})

    def response(login, attempt, name, status=200):
        return (login, attempt, status, json.dumps({"login": login, "id": 1, "name": name}))

    # Made-up accounts: b's later attempt arrives first, c has no usable response.
    batches = {
        "events": [[("a", "o/1"), ("b", "o/1"), ("b", "o/1"), (None, "o/2")], [("a", "o/2"), ("b", "o/3"), ("c", "o/1")]],
        "responses": [[response("b", 2, "late"), response("c", 1, "x", 403)], [response("b", 1, "early"), response("a", 1, "A"), response("a", 1, "A")]],
    }
    paths = {name: str(tmp_path / name) for name in batches}

    def land(name, rows):
        if name == "events":
            frame = spark.read.schema(STAR_EVENT).json(spark.sparkContext.parallelize([event(*r) for r in rows]))
        else:
            frame = spark.createDataFrame(rows, "login string, attempt int, status int, body string")
        frame.coalesce(1).write.mode("append").parquet(paths[name])

    order = [first, *(n for n in batches if n != first)]
    land("events", [])
    land("responses", [])
    for name in order:
        for rows in batches[name]:
            land(name, rows)
            for query in run_stream_late_profiles(spark, paths["events"], paths["responses"], str(tmp_path / "out")):
                query.awaitTermination()
    events = spark.read.parquet(paths["events"])
    want = enriched_summary(enrich_with_profiles(events, first_profiles(spark.read.parquet(paths["responses"]))))
    got = enriched_summary(read_late_profiles(spark, str(tmp_path / "out"), events.schema))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert got.where("login = 'b' AND name = 'early'").count() == 3
