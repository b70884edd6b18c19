"""Accounts that seem to belong to one person, by a shared contact and similar names.

Two accounts are linked when they share an e-mail address, a web page or a
handle and their names are nearly equal. A contact may be shared by a whole
company, so its accounts are first divided by how the parts of their names
sound. Within such a block they are sorted by name and each is compared with
the next few only, so no block lists all its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.graph import connected_components
from starlens.session import cut_lineage

#: How many following names each name of a block is compared with.
NEIGHBOURS = 5


def plain_name(name: Column) -> Column:
    """The parts of a name, lower-cased without marks, accents or digits, in alphabetical order."""
    bare = F.regexp_replace(F.lower(F.translate(name, "àáâãäåèéêëìíîïòóôõöùúûüçñ", "aaaaaaeeeeiiiiooooouuuucn")), r"[^\p{L}]+", " ")
    return F.array_join(F.array_sort(F.filter(F.split(bare, " "), lambda part: part != "")), " ")


def contacts_of(profile: str) -> Column:
    """The contacts of a profile that tell its owner, each with its kind; empty ones are left out."""
    page = F.regexp_replace(F.lower(F.trim(F.col(f"{profile}.blog"))), r"^(https?://)?(www\.)?|/+$", "")
    values = {
        "email": F.lower(F.trim(F.col(f"{profile}.email"))),
        "page": page,
        "handle": F.regexp_replace(F.lower(F.trim(F.col(f"{profile}.twitter_username"))), "^@", ""),
    }
    found = [F.when(value != "", F.concat(F.lit(f"{kind}:"), value)) for kind, value in values.items()]
    return F.array_compact(F.array(*found))


def same_person_links(profiles: DataFrame, similarity: float = 0.8, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(a, b) of logins with a common contact whose names differ in at most 1 - ``similarity`` of their letters."""
    name = plain_name(F.coalesce("profile.name", F.lit("")))
    accounts = profiles.select("login", name.alias("name"), F.explode(contacts_of("profile")).alias("contact"))
    sounds = F.explode(F.array_distinct(F.transform(F.split("name", " "), F.soundex)))
    blocks = accounts.select("login", "name", "contact", sounds.alias("sound"))
    order = Window.partitionBy("contact", "sound").orderBy("name", "login")
    following = F.array(*[F.lead(F.struct("login", "name"), k).over(order) for k in range(1, neighbours + 1)])
    ordered = blocks.select("login", "name", F.array_compact(following).alias("others"))
    pairs = ordered.select("login", "name", F.explode("others").alias("other"))
    longest = F.greatest(F.length("name"), F.length("other.name"))
    alike = F.levenshtein("name", "other.name") <= (1 - similarity) * longest
    near = pairs.where(alike & (F.col("login") != F.col("other.login"))).select(F.col("login").alias("a"), F.col("other.login").alias("b"))
    return near.distinct()


def persons(profiles: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(login, person, accounts) of each login in ``profiles`` (login, profile).

    ``person`` is the smallest login of those taken for one person, and
    ``accounts`` their number; a login alone stands for itself.
    """
    links = cut_lineage(same_person_links(profiles, similarity))
    found = connected_components(links.toDF("src", "dst")).toDF("login", "person")
    named = profiles.select("login").join(found, "login", "left").select("login", F.coalesce("person", "login").alias("person"))
    sizes = named.groupBy("person").agg(F.count(F.lit(1)).alias("accounts"))
    return named.join(sizes, "person").select("login", "person", "accounts")
