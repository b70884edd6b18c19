"""Properties of the growth curves and cohorts on generated fact tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from starlens.operators import audience as a
from starlens.operators import events as ev
from starlens.operators import growth as g

REPOS = st.sampled_from(["a/x", "b/y", "c/z", None])
LOGINS = st.sampled_from(["u1", "u2", "u3", "u4", "", None])
ROW = st.tuples(st.integers(0, 14), st.integers(1, 28), REPOS, LOGINS)


def _facts(spark, rows):
    data = []
    for offset, day, repo, login in rows:
        y, m = divmod(2022 * 12 + 10 + offset, 12)
        data.append((dt.datetime(y, m + 1, day, 12), login, repo))
    return spark.createDataFrame(data, "starred_at timestamp, login string, starred_repo string")


def _months(rows):
    offsets = [o for o, _, _, _ in rows]
    return max(offsets) - min(offsets) + 1


@settings(max_examples=12, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_running_totals_nest_and_fill_the_canvas(spark, rows):
    facts = _facts(spark, rows)
    dense = {(r[0], r[1]): r[2] for r in g.cumulative_stars(facts, fill="all").collect()}
    forward = {(r[0], r[1]): r[2] for r in g.cumulative_stars(facts, fill="forward").collect()}
    sparse = {(r[0], r[1]): r[2] for r in g.cumulative_stars(facts, fill="none").collect()}

    repos = {repo for _, _, repo, _ in rows if repo is not None}
    assert len(dense) == _months(rows) * len(repos)
    assert forward == {k: v for k, v in dense.items() if v is not None}
    assert all(forward[k] == v for k, v in sparse.items())
    for repo in repos:
        series = [dense[k] for k in sorted(k for k in dense if k[1] == repo)]
        filled = [v for v in series if v is not None]
        assert filled == sorted(filled)
        assert series.index(filled[0]) == len(series) - len(filled)
        assert filled[-1] == sum(1 for _, _, r, _ in rows if r == repo)


@settings(max_examples=12, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_cohort_sizes_add_up_to_the_users(spark, rows):
    facts = _facts(spark, rows)
    out = a.cohort_retention(facts).collect()
    users = {login for _, _, _, login in rows if login}
    sizes = {r["cohort_month"]: r["cohort_size"] for r in out}
    assert sum(sizes.values()) == len(users)
    assert {r["cohort_month"] for r in out if r["months_since"] == 0} == set(sizes)
    for r in out:
        assert 0 < r["active_users"] <= r["cohort_size"]
        assert r["months_since"] >= 0
        if r["months_since"] == 0:
            assert r["active_users"] == r["cohort_size"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(["x/a", "y/b", "z/c"]), max_size=4)), min_size=1, max_size=12))
def test_flatten_emits_the_sum_of_array_sizes(spark, arrays):
    events = spark.createDataFrame(
        [(i, "acme/db", arr) for i, arr in enumerate(arrays)], "id int, starred_repo string, other_starred_repos array<string>"
    )
    assert ev.flatten_other_repos(events).count() == sum(len(arr) for arr in arrays if arr)


BURST = st.tuples(
    st.sampled_from(["u1", "u2", ""]),
    st.sampled_from(["r1", "r2", "r3", "r4", "r5", "r6", None]),
    # Seconds within about 40 minutes, on a coarse grid so that exact
    # window edges (t + 600) occur often.
    st.integers(0, 2400).map(lambda s: s - s % 50),
)


def _rapid_brute(rows, min_repos=5, span=600):
    out = {}
    for login in {r[0] for r in rows if r[0]}:
        mine = [(sec, repo) for lg, repo, sec in rows if lg == login]
        for t in sorted({sec for sec, _ in mine}):
            repos = {repo for sec, repo in mine if t <= sec <= t + span and repo is not None}
            if len(repos) >= min_repos:
                out[login] = (t, len(repos))
                break
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(BURST, min_size=1, max_size=60))
def test_rapid_starring_matches_brute_force(spark, rows):
    from starlens.operators import activity

    base = dt.datetime(2023, 3, 1, 11, 55)
    df = spark.createDataFrame(
        [(base + dt.timedelta(seconds=sec), login, repo) for login, repo, sec in rows],
        "starred_at timestamp, login string, starred_repo string",
    )
    got = {
        r["login"]: (int((r["window_start"] - base).total_seconds()), r["repos"])
        for r in activity.rapid_starring(df).collect()
    }
    assert got == _rapid_brute(rows)
