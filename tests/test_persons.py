"""Accounts of one person: planted duplicates among made-up profiles."""

from __future__ import annotations

import random
from collections import defaultdict

from starlens.operators.persons import persons

PROFILE = "login string, profile struct<name:string,email:string,blog:string,twitter_username:string>"


def _precision_and_recall(rows, truth):
    groups = defaultdict(list)
    for r in rows:
        groups[r["person"]].append(r["login"])
    found = {(a, b) for g in groups.values() for a in g for b in g if a < b}
    return len(found & truth) / len(found), len(found & truth) / len(truth)


def test_planted_accounts_are_grouped(spark):
    rng = random.Random(2)
    parts = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(4, 9))).capitalize() for _ in range(400)]
    rows, truth = [], set()
    for k in range(300):
        first, last = rng.sample(parts, 2)
        # Half of all accounts link to the page of one company.
        page = "https://big.example/" if k % 2 else f"person{k}.example"
        rows.append((f"u{k:03}", (f"{first} {last}", f"P{k}@mail.example", page, None)))
        if k % 10 == 0:
            at = rng.randrange(1, len(last))
            rows.append((f"v{k:03}", (f"{last[:at]}{last[at + 1:]}, {first}", None, f"http://www.person{k}.example/", "")))
            rows.append((f"w{k:03}", (f"{first.upper()} {last}", f" p{k}@MAIL.example", "", None)))
            truth |= {(f"u{k:03}", f"v{k:03}"), (f"u{k:03}", f"w{k:03}"), (f"v{k:03}", f"w{k:03}")}
    rows += [("none", (None, None, None, None)), ("null", None)]
    got = persons(spark.createDataFrame(rows, PROFILE)).collect()
    assert len(got) == len(rows)
    precision, recall = _precision_and_recall(got, truth)
    assert precision >= 0.95 and recall >= 0.9
    assert {(r["login"], r["accounts"]) for r in got} >= {("none", 1), ("null", 1), ("u000", 3)}


def test_no_profiles(spark):
    assert persons(spark.createDataFrame([], PROFILE)).collect() == []
