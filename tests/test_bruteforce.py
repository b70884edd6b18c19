"""Jobs without an SQL statement, checked against direct Python computations at sf0.01."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np
import pytest

from starlens.plans import audience, profiles, quality
from starlens.schemas import USER_FIELD_NAMES


@pytest.fixture(scope="module")
def facts_pdf(spark, sf001):
    return spark.read.parquet(f"{sf001}/star_facts.parquet").toPandas()


@pytest.fixture(scope="module")
def responses(spark, sf001):
    return [r.asDict() for r in spark.read.parquet(f"{sf001}/profile_responses.parquet").collect()]


def _loads(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def test_validate_profile_responses(spark, sf001, responses):
    want = set()
    for r in responses:
        if r["status"] != 200:
            continue
        v = _loads(r["body"])
        if v is None:
            reason = "invalid_json"
        elif not isinstance(v, dict):
            reason = "not_object"
        elif not isinstance(v.get("login"), str):
            reason = "missing_login"
        elif not isinstance(v.get("id"), int) or isinstance(v.get("id"), bool):
            reason = "missing_id"
        elif v["login"] == r["login"]:
            continue
        elif v["login"].casefold() == r["login"].casefold():
            reason = "login_case_mismatch"
        else:
            reason = "login_mismatch"
        want.add((r["login"], r["attempt"], reason))
    got = {tuple(x) for x in profiles.validate_profile_responses(spark, sf001).collect()}
    assert got == want


def test_profile_versions(spark, sf001, responses):
    from datetime import timezone

    by_login = defaultdict(list)
    for r in responses:
        v = _loads(r["body"]) if r["status"] == 200 else None
        if isinstance(v, dict):
            by_login[r["login"]].append((r["fetched_at"], r["attempt"], v))
    want = set()
    for login, rows in by_login.items():
        rows.sort(key=lambda t: (t[0], t[1]))
        versions = []
        prev = None
        for fetched, _, v in rows:
            fields = tuple(json.dumps(v.get(f), sort_keys=True) for f in USER_FIELD_NAMES)
            if fields != prev:
                versions.append((fetched, v))
            prev = fields
        for i, (fetched, v) in enumerate(versions):
            valid_to = versions[i + 1][0] if i + 1 < len(versions) else None
            want.add((login, i + 1, fetched, valid_to, valid_to is None, v.get("name"), v.get("email")))
    got = {
        (r.login, r.version, r.valid_from, r.valid_to, r.is_current, r.name, r.email)
        for r in profiles.profile_versions(spark, sf001).collect()
    }
    def naive(x):
        if getattr(x, "tzinfo", None) is not None:
            return x.astimezone(timezone.utc).replace(tzinfo=None)
        return x

    def norm(rows):
        return {tuple(naive(x) for x in t) for t in rows}

    assert norm(got) == norm(want)


def test_repo_name_case_conflicts(spark, sf001, facts_pdf):
    counts = facts_pdf.dropna(subset=["starred_repo"]).groupby("starred_repo").size()
    folded = defaultdict(set)
    for name in counts.index:
        folded[name.casefold()].add(name)
    want = {(f, n, int(counts[n])) for f, names in folded.items() if len(names) > 1 for n in names}
    got = {tuple(r) for r in quality.repo_name_case_conflicts(spark, sf001).collect()}
    assert got == want and len(want) > 0


def test_ingestion_lag_quantiles_rank_error(spark, sf001, facts_pdf):
    df = facts_pdf.dropna(subset=["starred_repo"])
    lag = (df["ingested_at"] - df["starred_at"]).dt.total_seconds()
    groups = dict(tuple(lag.groupby(df["starred_repo"])))
    for r in quality.ingestion_lag_quantiles(spark, sf001).collect():
        values = np.sort(groups[r.starred_repo].to_numpy())
        n = len(values)
        for q, got in ((0.5, r.lag_p50), (0.9, r.lag_p90), (0.99, r.lag_p99)):
            lo = np.searchsorted(values, got, "left") + 1
            hi = np.searchsorted(values, got, "right")
            assert hi >= lo, "value must be one of the lags"
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1


def test_approx_distinct_stargazers_monthly_within_5pct(spark, sf001, facts_pdf):
    df = facts_pdf.dropna(subset=["starred_repo"]).copy()
    df["m"] = df["starred_at"].dt.to_period("M").dt.start_time.dt.date
    ok = df["login"].notna() & (df["login"] != "")
    exact = df[ok].groupby(["m", "starred_repo"])["login"].nunique()
    keys = df.groupby(["m", "starred_repo"]).size()
    got = {(r.date_month, r.starred_repo): r.stargazers_estimate for r in audience.approx_distinct_stargazers_monthly(spark, sf001).collect()}
    assert set(got) == set(keys.index)
    for k in keys.index:
        e = int(exact.get(k, 0))
        assert abs(got[k] - e) <= 0.05 * e if e else got[k] == 0


def _audience_sets(facts_pdf):
    ok = facts_pdf["login"].notna() & (facts_pdf["login"] != "") & facts_pdf["starred_repo"].notna()
    sets = defaultdict(set)
    for login, repo in facts_pdf.loc[ok, ["login", "starred_repo"]].itertuples(index=False):
        sets[repo].add(login)
    return sets
