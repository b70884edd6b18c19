"""The user-profile dimension built from saved profile responses.

A requested login has a profile when at least one of its responses has status
200 and a body that is a JSON object; the profile is the body of the smallest
such attempt. Logins are compared exactly: a login requested in another
letter case is a different key.

Only one body per login is parsed: the choice of attempt (``min_by``) is a
partial aggregate over (login, attempt, body) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions import case_fold, is_json, is_json_object
from starlens.schemas import USER

PROFILE_COLUMNS = [
    "login",
    "profile_login",
    "id",
    "name",
    "email",
    "company",
    "blog",
    "location",
    "bio",
    "twitter_username",
    "hireable",
    "followers",
    "following",
    "public_repos",
    "public_gists",
    "created_at",
    "updated_at",
    "type",
]

JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


def parse_profile(body: str | Column) -> Column:
    """The 32 profile fields of a JSON body as the ``USER`` struct (unknown keys ignored)."""
    return F.from_json(body, USER, JSON_TIMES)


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses that can serve as a profile: status 200 with a JSON-object body."""
    return responses.where((F.col("status") == 200) & is_json_object("body"))


def first_profiles(responses: DataFrame) -> DataFrame:
    """(login, profile): the profile of each requested login, from its first usable attempt."""
    return (
        usable_responses(responses)
        .groupBy("login")
        .agg(F.min_by("body", "attempt").alias("body"))
        .select("login", parse_profile("body").alias("profile"))
    )


def profile_table(profiles: DataFrame) -> DataFrame:
    """Flat profile columns: login (as requested), profile_login (from the body), the rest."""
    cols = [F.col("login")] + [
        F.col(f"profile.{c}").alias("profile_login" if c == "login" else c)
        for c in (["login"] + [c for c in PROFILE_COLUMNS if c not in ("login", "profile_login")])
    ]
    return profiles.select(*cols)


def fetch_audit(responses: DataFrame) -> DataFrame:
    """Per requested login: attempts, first 200 attempt, last status and the outcome."""
    def any_status(code: int) -> Column:
        return F.max((F.col("status") == code).cast("int")) == 1

    return responses.groupBy("login").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.min(F.when(F.col("status") == 200, F.col("attempt"))).cast("int").alias("first_ok_attempt"),
        F.max_by("status", "attempt").cast("int").alias("last_status"),
        F.when(any_status(200), "ok").when(any_status(404), "not_found").otherwise("gave_up").alias("outcome"),
    )


def validation_failures(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is unusable, with the first failing reason.

    Checks, in order: invalid_json, not_object, missing_login (absent, null or
    not a string), missing_id (absent or not an integer), login_case_mismatch
    (equal to the requested login only under Unicode case folding),
    login_mismatch.
    """
    fields = F.from_json("body", "login variant, id variant")
    checked = responses.where(F.col("status") == 200).select(
        "login",
        "attempt",
        "body",
        is_json("body").alias("valid"),
        is_json_object("body").alias("is_object"),
        (F.schema_of_variant(fields["login"]) == "STRING").alias("has_login"),
        F.from_json("body", "id bigint")["id"].isNotNull().alias("has_id"),
        F.try_variant_get(fields["login"], "$", "string").alias("body_login"),
    )
    folded_equal = case_fold(F.col("body_login")) == case_fold(F.col("login"))
    reason = (
        F.when(~F.col("valid"), "invalid_json")
        .when(~F.col("is_object"), "not_object")
        .when(~F.coalesce("has_login", F.lit(False)), "missing_login")
        .when(~F.coalesce("has_id", F.lit(False)), "missing_id")
        .when(F.col("body_login") == F.col("login"), None)
        .when(folded_equal, "login_case_mismatch")
        .otherwise("login_mismatch")
    )
    return (
        checked.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("login", "attempt", "reason", "body")
    )


def profile_versions(responses: DataFrame) -> DataFrame:
    """History of each login's profile: a new version whenever the 32 fields change.

    Ordered by fetched_at then attempt; per login the rows are few (one per
    fetch), so the window partitions stay small.
    """
    rows = usable_responses(responses).select(
        "login", "attempt", "fetched_at", parse_profile("body").alias("p")
    )
    w = Window.partitionBy("login").orderBy("fetched_at", "attempt")
    prev = F.lag("p").over(w)
    changed = F.when(prev.isNull(), 1).when(prev.eqNullSafe(F.col("p")), 0).otherwise(1)
    marked = rows.withColumn("changed", changed).withColumn(
        "version", F.sum("changed").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    versions = marked.groupBy("login", "version").agg(
        F.min_by(F.struct("fetched_at", "p"), F.struct("fetched_at", "attempt")).alias("first")
    )
    wv = Window.partitionBy("login").orderBy("version")
    return versions.select(
        "login",
        "version",
        F.col("first.fetched_at").alias("valid_from"),
        F.lead(F.col("first.fetched_at")).over(wv).alias("valid_to"),
        F.col("first.p.name").alias("name"),
        F.col("first.p.email").alias("email"),
        F.col("first.p.updated_at").alias("updated_at"),
    ).withColumn("is_current", F.col("valid_to").isNull()).select(
        "login", "version", "valid_from", "valid_to", "is_current", "name", "email", "updated_at"
    )


def latest_profiles(responses: DataFrame) -> DataFrame:
    """(login, fetched_at, attempt, profile): the latest usable response per login.

    Latest by fetched_at, ties broken by the larger attempt.
    """
    order = F.struct("fetched_at", "attempt")
    return (
        usable_responses(responses)
        .groupBy("login")
        .agg(F.max_by(F.struct("fetched_at", "attempt", "body"), order).alias("r"))
        .select("login", "r.fetched_at", "r.attempt", parse_profile("r.body").alias("profile"))
    )


def merge_profiles(current: DataFrame | None, responses: DataFrame) -> DataFrame:
    """Merge a batch of responses into a profile table keyed by login.

    ``current`` has the columns this function returns (or is None for an
    empty table). New logins are inserted; a login already present is
    replaced when the batch holds a later usable response. Applying the same
    batch twice gives the same table.
    """
    incoming = latest_profiles(responses)
    if current is None:
        merged = incoming
    else:
        both = current.select("login", "fetched_at", "attempt", "profile").unionByName(incoming)
        merged = (
            both.groupBy("login")
            .agg(F.max_by(F.struct("fetched_at", "attempt", "profile"), F.struct("fetched_at", "attempt")).alias("r"))
            .select("login", "r.fetched_at", "r.attempt", "r.profile")
        )
    return merged


def upserted_profile_columns(table: DataFrame) -> DataFrame:
    return table.select(
        "login",
        F.col("profile.login").alias("profile_login"),
        F.col("profile.id").alias("id"),
        F.col("profile.name").alias("name"),
        F.col("profile.email").alias("email"),
        F.col("profile.updated_at").alias("updated_at"),
        "fetched_at",
    )

