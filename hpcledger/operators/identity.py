"""Resolve numeric ids to names, build user labels, and expand group aliases to projects.

The user and group directories grow with the site, so no join here forces a broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hpcledger.errors import require_choice
from hpcledger.operators.keyed import join_lookup

FULL_LABEL = "user+name"
SHORT_LABEL = "user"
LABEL_STYLES = (FULL_LABEL, SHORT_LABEL)


@dataclass(frozen=True)
class Directory:
    """The site's login accounts (username, uid, gid, fullname) and groups (group_name, gid, aliases)."""

    users: DataFrame
    groups: DataFrame

    def owner_names(self) -> DataFrame:
        """Return one ``name`` per ``uid``, taking the lexicographically smallest if several share an id."""
        return self.users.groupBy("uid").agg(F.min("username").alias("name"))

    def group_names(self) -> DataFrame:
        """Return one ``name`` per ``gid``, taking the lexicographically smallest if several share an id."""
        return self.groups.groupBy("gid").agg(F.min("group_name").alias("name"))


def resolve_ids(
    df: DataFrame, name_lookup: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Add the name for each row's id. Unmatched ids fall back to the id as a decimal string."""
    joined = join_lookup(
        df, name_lookup.withColumnRenamed("name", name_column), [id_column], "left"
    )
    return joined.withColumn(
        name_column, F.coalesce(name_column, F.col(id_column).cast("string"))
    )


def with_fullname(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the ``fullname`` for each ``username``, falling back to the username if it is unknown."""
    joined = join_lookup(df, users.select("username", "fullname"), ["username"], "left")
    return joined.withColumn("fullname", F.coalesce("fullname", "username"))


def with_label(df: DataFrame, users: DataFrame, style: str = FULL_LABEL) -> DataFrame:
    """Add the chart label as ``name``: 'Full Name (username)', or just the username in the short style."""
    if require_choice("label style", style, LABEL_STYLES) == SHORT_LABEL:
        return df.withColumn("name", F.col("username"))
    label = F.concat("fullname", F.lit(" ("), "username", F.lit(")"))
    return with_fullname(df, users).withColumn("name", label).drop("fullname")


def look_up_users(users: DataFrame, usernames: DataFrame) -> DataFrame:
    """Return the records in ``users`` whose ``username`` appears in ``usernames``."""
    return users.join(usernames.select("username").distinct(), "username", "left_semi")


def get_group_members(groups: DataFrame) -> DataFrame:
    """Return one row per ``group_alias`` and member ``project``."""
    aliases = F.explode(F.array_distinct("aliases")).alias("group_alias")
    return groups.select(aliases, F.col("group_name").alias("project")).dropna()


def expand_projects(groups: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Resolve ``terms`` to ``project`` codes. Aliases expand to their members; other terms pass through unchanged."""
    terms_array = F.lit(list(terms)).cast("array<string>")
    requested = groups.sparkSession.range(1, numPartitions=1).select(
        F.explode(terms_array).alias("group_alias")
    )
    members = get_group_members(groups).filter(
        F.array_contains(terms_array, F.col("group_alias"))
    )
    joined = requested.join(members, "group_alias", "left")
    return joined.select(F.coalesce("project", "group_alias").alias("project"))
