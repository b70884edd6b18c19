"""Erasure of deleted accounts, crawled additions to the facts, association rules and pair counts, on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from starlens.operators import accounts as ac
from starlens.operators import activity, audience, cooccurrence, models
from starlens.operators.activity import star_sessions
from starlens.plans import accounts, growth, refresh
from tests.oracle import normalise, spark_rows

# Made-up baskets for the test: login -> starred repositories.
BASKETS = {
    "u1": "abc", "u2": "abd", "u3": "ab", "u4": "acd", "u5": "bcd", "u6": "abcd", "u7": "e", "u8": "ae", "u9": "abc", "u10": "d",
}


def _facts(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(at, u, r) for u, repos in BASKETS.items() for r in repos]
    rows += rows[:4] + [(at, None, "a"), (at, "", "b"), (at, "u7", None), (at, "u11", None)]
    return spark.createDataFrame(rows, "starred_at timestamp, login string, starred_repo string")


def test_association_rules_match_enumeration(spark):
    sets = [set(b) for b in BASKETS.values()]

    def holding(items):
        return sum(set(items) <= s for s in sets)

    want = {}
    for size in (1, 2, 3, 4):
        for left in itertools.combinations("abcde", size):
            for right in set("abcde") - set(left):
                users = holding({*left, right})
                if users >= 0.2 * len(sets) and users / holding(left) >= 0.5:
                    confidence = users / holding(left)
                    want[left, right] = (users, round(confidence, 9), round(confidence * len(sets) / holding(right), 9))
    rules = models.association_rules(_facts(spark), min_support=0.2, min_confidence=0.5).collect()
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["users"], round(r["confidence"], 9), round(r["lift"], 9)) for r in rules}
    assert len(rules) == len(got)
    assert got == want


def test_pair_counts_over_several_groups_and_blocks(spark):
    pairs = _facts(spark).where("login != '' AND starred_repo IS NOT NULL").select("login", "starred_repo").distinct()
    want = {
        (a, b): n
        for a, b in itertools.combinations("abcde", 2)
        if (n := sum({a, b} <= set(s) for s in BASKETS.values()))
    }
    got = cooccurrence.shared_users(pairs, users_per_block=3, items_per_group=2).collect()
    assert {(r["item_a"], r["item_b"]): r["n"] for r in got} == want
    assert len(got) == len(want)


def test_erased_pages_keep_their_items(spark):
    # Made-up responses for the test.
    page = [{"starred_at": "2024-01-01T00:00:00Z", "user": {"login": "gone", "id": 1}}, {"starred_at": None, "user": {"login": "here", "id": 2}}, 7]
    other = json.dumps(page[1:])
    rows = [(1, json.dumps(page)), (1, json.dumps(page)), (2, other), (3, "[{"), (4, None)]
    pages = spark.createDataFrame(rows, "page int, body string")
    deleted = spark.createDataFrame([("gone",)], "login string")
    got = sorted(((r["page"], r["body"]) for r in ac.erase_from_star_pages(pages, deleted).collect()), key=str)
    assert [p for p, _ in got] == [1, 1, 2, 3, 4]
    erased = [{"starred_at": "2024-01-01T00:00:00Z", "user": None}, *page[1:]]
    assert [json.loads(b) for _, b in got[:2]] == [erased, erased]
    # A body that was cut short may hold anyone's data.
    assert [b for _, b in got[2:]] == [other, "", None]


def test_erasure_leaves_no_deleted_login_and_changes_nothing_twice(spark, sf001, tmp_path):
    once = str(tmp_path / "once")
    accounts.run_erase_deleted_accounts(spark, sf001, once)
    deleted = ac.deleted_logins(spark.read.parquet(f"{sf001}/profile_responses.parquet"), spark.read.parquet(f"{sf001}/starred_pages.parquet"))
    gone = {r[0] for r in deleted.collect()}
    assert gone
    assert normalise(spark_rows(growth.monthly_star_counts(spark, once))) == normalise(spark_rows(growth.monthly_star_counts(spark, sf001)))
    for name, login in [("star_facts", "login"), ("star_events", "user.login"), ("starred_pages", "login"), ("profile_responses", "login")]:
        assert not gone & {r[0] for r in spark.read.parquet(f"{once}/{name}.parquet").select(login).distinct().collect()}
    pages = spark.read.parquet(f"{once}/star_pages.parquet")
    assert pages.count() == spark.read.parquet(f"{sf001}/star_pages.parquet").count()
    again = ac.erase_from_facts(spark.read.parquet(f"{once}/star_facts.parquet"), deleted)
    assert normalise(spark_rows(again)) == normalise(spark_rows(spark.read.parquet(f"{once}/star_facts.parquet")))


def test_refresh_appends_new_stars_once(spark, sf001, tmp_path):
    facts = str(tmp_path / "facts")
    spark.read.parquet(f"{sf001}/star_facts.parquet").write.parquet(facts)
    want = normalise(spark_rows(refresh.refresh_growth_curves(spark, sf001)))
    sizes = []
    for run in ("first", "second"):
        out = str(tmp_path / run)
        refresh.run_refresh_growth_curves(spark, f"{sf001}/star_pages.parquet", facts, out)
        sizes.append(spark.read.parquet(facts).count())
        assert normalise(spark_rows(spark.read.parquet(f"{out}/growth"))) == want
    assert sizes[0] == sizes[1]


def test_enriched_stargazers_are_written_with_the_whole_user(spark, sf001, tmp_path):
    refresh.run_build_enriched_stargazers(spark, sf001, str(tmp_path / "out"))
    stars = spark.read.parquet(str(tmp_path / "out" / "stargazers"))
    assert len(stars.schema["user"].dataType.fields) == 32
    want = refresh.build_enriched_stargazers(spark, sf001)
    assert stars.count() == want.count()
    assert stars.where("enriched").count() == want.where(F.col("enriched")).count()


def test_rules_include_the_support_limit(spark):
    """0.07 * 100 is a little over 7 in floating point."""
    rows = [(f"u{k}", item) for k in range(100) for item in (["a", "b"] if k < 7 else ["c"])]
    facts = spark.createDataFrame(rows, "login string, starred_repo string")
    got = {(*r["antecedent"], r["consequent"], r["users"]) for r in models.association_rules(facts, 0.07, 0.5).collect()}
    assert got == {("a", "b", 7), ("b", "a", 7)}


def _watched_pages(spark, crawls):
    """Made-up saved listings: per crawl, repository -> [(login, month and day as a number or None)]."""
    rows = []
    for crawl, listings in enumerate(crawls):
        for repo, stars in listings.items():
            items = [{"starred_at": d and f"2024-{d // 100:02d}-{d % 100:02d}T00:00:00Z", "user": {"login": u}} for u, d in stars]
            rows.append((crawl, "o", repo, 1, 200, dt.datetime(2024, 6, 1), json.dumps(items)))
    rows.append((0, "o", "a", 2, 200, dt.datetime(2024, 6, 1), "[{"))
    return spark.createDataFrame(rows, "crawl_id bigint, owner string, repo string, page int, status int, fetched_at timestamp, body string")


def test_ecosystem_report_ties_and_repeated_crawls(spark, tmp_path):
    crawl = {
        "a": [("u1", 201), ("u2", 105), ("u3", None), ("", 101)],
        "b": [("u1", 301)],
        "c": [("u2", 301), ("u4", 301)],
        "unwatched": [("u3", 101)],
    }
    watched = spark.createDataFrame([("o/a",), ("o/a",), ("o/b",), ("o/c",), ("o/none",), ("broken",)], "starred_repo string")
    # Made-up contacts.
    mails = [("u1", "u1@example.org"), ("u2", ""), ("u4", None), ("u9", "u9@example.org")]
    answers = [(u, 1, 200, dt.datetime(2024, 6, 1), json.dumps({"login": u, "email": m})) for u, m in mails]
    responses = spark.createDataFrame(answers, "login string, attempt int, status int, fetched_at timestamp, body string")
    results = []
    for n in (1, 2):
        folder = str(tmp_path / f"crawled-{n}")
        watched.write.parquet(f"{folder}/watchlist.parquet")
        responses.write.parquet(f"{folder}/profile_responses.parquet")
        _watched_pages(spark, [crawl] * n).write.parquet(f"{folder}/star_pages.parquet")
        refresh.run_ecosystem_report(spark, folder, f"{folder}/out")
        report = spark.read.parquet(f"{folder}/out/report")
        results.append({r[0]: tuple(r[1:]) for r in report.collect()})
        assert [r[0] for r in spark.read.parquet(f"{folder}/out/invalid_entries").collect()] == ["broken"]
        assert spark.read.parquet(f"{folder}/out/quarantine").count() == 1
    assert results[0] == results[1] == {
        "o/a": (3, dt.datetime(2024, 1, 5), dt.date(2024, 1, 1), "o/b", 1, 1, 1),
        "o/b": (1, dt.datetime(2024, 3, 1), dt.date(2024, 3, 1), "o/a", 1, 0, 1),
        "o/c": (2, dt.datetime(2024, 3, 1), dt.date(2024, 3, 1), "o/a", 1, 1, 0),
        "o/none": (0, None, None, None, 0, 0, 0),
    }


def test_sessions_across_midnights_count_an_item_once(spark):
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1, 20)
    rows = [(u, f"r{rng.randrange(12)}" if rng.random() < 0.9 else None, start + dt.timedelta(minutes=m))
            for u in ("a", "b") for m in itertools.accumulate(rng.choice((5, 20, 30, 31)) for _ in range(300))]
    want = []
    for user in ("a", "b"):
        session = []
        for _, repo, at in [r for r in rows if r[0] == user]:
            if session and at - session[-1][1] > dt.timedelta(minutes=30):
                want.append((user, session))
                session = []
            session.append((repo, at))
        want.append((user, session))
    want = [(u, s[0][1], s[-1][1], len(s), len({r for r, _ in s} - {None})) for u, s in want]
    facts = spark.createDataFrame(rows, "login string, starred_repo string, starred_at timestamp")
    assert sorted(map(tuple, star_sessions(facts).collect())) == want


def test_sessions_of_rows_without_time_or_item(spark):
    at = dt.datetime(2024, 1, 1, 23, 50)
    later = at + dt.timedelta(minutes=20)
    rows = [("a", "r", None), ("a", "s", None), ("a", None, None), ("a", None, at), ("a", "r", at), ("a", "r", at), ("a", "r", later),
            ("b", None, later), (None, "r", at), ("", "r", at)]
    facts = spark.createDataFrame(rows, "login string, starred_repo string, starred_at timestamp")
    assert sorted(map(tuple, star_sessions(facts).collect()), key=str) == [
        ("a", None, None, 3, 2),
        ("a", at, later, 4, 1),
        ("b", later, later, 1, 0),
    ]


def test_sessions_shuffle_the_rows_once(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(f"u{k % 50}", f"r{k % 7}", start + dt.timedelta(minutes=97 * k)) for k in range(2000)]
    sessions = star_sessions(spark.createDataFrame(rows, "login string, starred_repo string, starred_at timestamp"))
    assert len(sessions.collect()) == len(rows)
    plan = sessions._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Scan ExistingRDD") == 1


def test_sessions_of_large_tables_take_more_tasks(spark, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    rows = [(f"u{k % 7}", f"r{k % 5}", start + dt.timedelta(minutes=k * k % 9000)) for k in range(600)]
    facts = spark.createDataFrame(rows, "login string, starred_repo string, starred_at timestamp")
    want = sorted(map(tuple, star_sessions(facts).collect()))
    monkeypatch.setattr(activity, "TASK_ROWS", 5)
    sessions = star_sessions(facts)
    assert "hashpartitioning(login, bucket, 120)" in re.sub(r"#\d+L?", "", sessions._jdf.queryExecution().toString())
    assert sorted(map(tuple, sessions.collect())) == want


def test_rapid_starring_shuffles_the_rows_once(spark):
    start = dt.datetime(2024, 1, 1, 3, 50)
    rows = [("bot", f"r{k // 2}", start + dt.timedelta(minutes=k)) for k in range(60)] + [("bot", None, start), ("bot", "r9", None)]
    rows += [("fast", f"r{k}", start + dt.timedelta(minutes=2.5 * k)) for k in range(5)]
    users = activity.rapid_starring(spark.createDataFrame(rows, "login string, starred_repo string, starred_at timestamp"))
    assert sorted(map(tuple, users.collect())) == [("bot", start, 6), ("fast", start, 5)]
    plan = users._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Scan ExistingRDD") == 1


@pytest.mark.parametrize("items_per_group", [3, 512])
def test_best_missing_items_over_several_groups_and_blocks(spark, items_per_group):
    rng = random.Random(5)
    items = [f"r{i:02}" for i in range(14)]
    held = {f"u{u}": set(rng.sample(items, rng.randint(1, 9))) for u in range(40)}
    weights = {(a, b): rng.randint(1, 8) / 8 for a in items for b in items if a != b and rng.random() < 0.5}
    want = set()
    for user, own in held.items():
        scores = {b: sum(weights.get((a, b), 0) for a in own) for b in items if b not in own}
        best = sorted((-score, b) for b, score in scores.items() if score)[:4]
        want |= {(user, rank, b, -score) for rank, (score, b) in enumerate(best, 1)}
    pairs = spark.createDataFrame([(u, i) for u, own in held.items() for i in own], "user string, item string")
    similar = spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "src string, dst string, weight double")
    got = cooccurrence.best_missing_items(pairs, similar, 4, users_per_block=7, items_per_group=items_per_group)
    assert sorted(map(tuple, got.select("user", "rank", "item", "score").collect())) == sorted(want)


def test_totals_by_level_never_copy_the_rows_of_users(spark):
    plan = audience.totals_by_level(_facts(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
    assert plan.index("Generate") < plan.index("Window")


def test_rules_are_mined_from_numbered_items(spark, monkeypatch):
    mined = []

    class Recorded(models.FPGrowth):
        def fit(self, baskets):
            mined.append(baskets.schema["items"].dataType.simpleString())
            return super().fit(baskets)

    monkeypatch.setattr(models, "FPGrowth", Recorded)
    rules = models.association_rules(_facts(spark), 0.2, 0.5)
    assert mined == ["array<int>"]
    assert {r["consequent"] for r in rules.collect()} <= set("abcde")


def test_rules_compute_baskets_and_frequent_sets_once(spark, monkeypatch):
    plans, mined = [], []

    class Recorded(models.FPGrowth):
        def fit(self, baskets):
            plans.append(baskets._jdf.queryExecution().executedPlan().toString())
            mined.extend(len(r["items"]) for r in baskets.collect())
            return super().fit(baskets)

    monkeypatch.setattr(models, "FPGrowth", Recorded)
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    rules = models.association_rules(_facts(spark), 0.2, 0.5)
    assert "Exchange hashpartitioning" not in plans[0]
    # "e" is frequent, but forms no frequent pair. Its users still count.
    assert sorted(mined) == sorted(len(set(b) - {"e"}) for b in BASKETS.values())
    assert "aggregateByKey" not in rules._jdf.queryExecution().toRdd().toDebugString()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_rules_without_rows_or_frequent_pairs(spark):
    schema = "login string, starred_repo string"
    for rows in ([], [("u1", None), (None, "a")], [("u1", "a"), ("u2", "b")]):
        assert models.association_rules(spark.createDataFrame(rows, schema), 0.05, 0.5).collect() == []
