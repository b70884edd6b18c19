"""Explicit schemas for star events, saved API responses and profiles.

Readers apply these instead of inferring, so a malformed record becomes NULL
fields rather than a different table shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 account fields of a user profile, in the order the event records
# carry them (name, type).
USER_FIELDS: list[tuple[str, T.DataType]] = [
    ("login", T.StringType()),
    ("avatar_url", T.StringType()),
    ("bio", T.StringType()),
    ("blog", T.StringType()),
    ("company", T.StringType()),
    ("created_at", T.TimestampType()),
    ("email", T.StringType()),
    ("events_url", T.StringType()),
    ("followers", T.LongType()),
    ("followers_url", T.StringType()),
    ("following", T.LongType()),
    ("following_url", T.StringType()),
    ("gists_url", T.StringType()),
    ("gravatar_id", T.StringType()),
    ("hireable", T.BooleanType()),
    ("html_url", T.StringType()),
    ("id", T.LongType()),
    ("location", T.StringType()),
    ("name", T.StringType()),
    ("node_id", T.StringType()),
    ("organizations_url", T.StringType()),
    ("public_gists", T.LongType()),
    ("public_repos", T.LongType()),
    ("received_events_url", T.StringType()),
    ("repos_url", T.StringType()),
    ("site_admin", T.BooleanType()),
    ("starred_url", T.StringType()),
    ("subscriptions_url", T.StringType()),
    ("twitter_username", T.StringType()),
    ("type", T.StringType()),
    ("updated_at", T.TimestampType()),
    ("url", T.StringType()),
]

USER_FIELD_NAMES = [name for name, _ in USER_FIELDS]

USER = T.StructType([T.StructField(n, t, True) for n, t in USER_FIELDS])

# One crawled star: when, who, which repository; other_starred_repos is
# present once a user's starred list has been attached.
STAR_EVENT = T.StructType(
    [
        T.StructField("starred_at", T.TimestampType(), True),
        T.StructField("user", USER, True),
        T.StructField("starred_repo", T.StringType(), True),
        T.StructField("other_starred_repos", T.ArrayType(T.StringType(), True), True),
    ]
)

# Element of a "who starred owner/repo" response page.
STARGAZER_ITEM = T.StructType(
    [
        T.StructField("starred_at", T.TimestampType(), True),
        T.StructField("user", USER, True),
    ]
)
STARGAZER_PAGE = T.ArrayType(STARGAZER_ITEM, True)

# Element of a "what did user X star" response page.
STARRED_ITEM = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("full_name", T.StringType(), True),
        T.StructField("private", T.BooleanType(), True),
    ]
)
STARRED_PAGE = T.ArrayType(STARRED_ITEM, True)

# Columns of a contact-list row, in export order.
CONTACT_COLUMNS = [
    "starred_at",
    "email",
    "name",
    "login",
    "id",
    "twitter_username",
    "blog",
    "location",
]

CONTACT = T.StructType(
    [
        T.StructField("starred_at", T.TimestampType(), True),
        T.StructField("email", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("login", T.StringType(), True),
        T.StructField("id", T.LongType(), True),
        T.StructField("twitter_username", T.StringType(), True),
        T.StructField("blog", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
    ]
)
