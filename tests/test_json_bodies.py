"""Saved bodies that are, or are not, one valid JSON document. All bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from starlens.functions import is_empty_json_array, is_json_array, is_json_object
from starlens.operators.audience import exclusive_stargazers
from starlens.sources.pages import ingest_star_pages, page_audit, quarantined_pages
from starlens.sources.profiles import validation_failures

STAR = '{"starred_at": "2024-01-02T03:04:05Z", "user": {"login": "ann", "id": 7}}'

BODIES = [
    # body, array, empty array, object
    (f"[{STAR}]", True, False, False),
    (f"[1, {STAR}]", True, False, False),
    ("[]", True, True, False),
    ("[" + " " * 200 + "]", True, True, False),
    ("\n[ \t]\r\n", True, True, False),
    ("[1] [2]", False, False, False),
    ("['a']", False, False, False),
    ('["a\nb"]', False, False, False),
    ('[1],"x":[2]', False, False, False),
    ("[1, 2", False, False, False),
    ('{"login": "a", "login": "b"}', False, False, True),
    ("{'login': 'a'}", False, False, False),
    ('{"a": 1} {"b": 2}', False, False, False),
    ("", False, False, False),
    (None, False, False, False),
]


def test_body_kinds(spark):
    df = spark.createDataFrame([(i, b[0]) for i, b in enumerate(BODIES)], "i int, body string")
    rows = df.select("i", is_json_array("body"), is_empty_json_array("body"), is_json_object("body")).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == {i: b[1:] for i, b in enumerate(BODIES)}


def test_pages_keep_every_element(spark):
    at = dt.datetime(2024, 2, 1)
    pages = [(f"[1, {STAR}, null]", 1), (f"[{STAR}] [{STAR}]", 2), ("[" + " " * 99 + "]", 3), (f"[{STAR}]", 4)]
    df = spark.createDataFrame(
        [(1, "o", "r", page, 200, at, body) for body, page in pages],
        "crawl_id bigint, owner string, repo string, page int, status int, fetched_at timestamp, body string",
    )
    items = sorted((r["page"], r["item_index"], r["login"]) for r in ingest_star_pages(df).collect())
    assert items == [(1, 0, None), (1, 1, "ann"), (1, 2, None)]
    audit = page_audit(df).first()
    assert (audit["stop_page"], audit["items_kept"], audit["quarantined_pages"]) == (3, 3, 1)
    assert [r["page"] for r in quarantined_pages(df).collect()] == [2]


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        ('{"login": "ann", "id": 1}', None),
        ('{"login": "ann", "id": 1, "id": 1}', None),
        ('{"login": "ann", "id": 1} {}', "invalid_json"),
        ("[1]", "not_object"),
        ('{"login": 5, "id": 1}', "missing_login"),
        ('{"login": "ann", "id": 1.0}', "missing_id"),
        ('{"login": "ann", "id": "1"}', "missing_id"),
        ('{"login": "ANN", "id": 1}', "login_case_mismatch"),
        ('{"login": "bob", "id": 1}', "login_mismatch"),
    ],
)
def test_validation_reasons(spark, body, reason):
    df = spark.createDataFrame([("ann", 1, 200, body)], "login string, attempt int, status int, body string")
    assert [r["reason"] for r in validation_failures(df).collect()] == ([reason] if reason else [])


def test_watched_repository_without_usable_logins(spark):
    facts = spark.createDataFrame([("o/a", "ann"), ("o/b", None), ("o/b", "")], "starred_repo string, login string")
    watchlist = spark.createDataFrame([("o/a",), ("o/b",), ("o/c",)], "starred_repo string")
    got = {r["starred_repo"]: (r["stargazers"], r["exclusive"]) for r in exclusive_stargazers(facts, watchlist).collect()}
    assert got == {"o/a": (1, 1), "o/b": (0, 0)}
