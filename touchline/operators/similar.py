"""Pairs of names that are probably one team, found without comparing every name with every other.

* Spelling: two texts at most two edits apart have a common remainder once each has lost at most
  two letters, so names are joined on these remainders, and the distance is then worked out.
* Players: two names share at least half of one's scorers only if they share one of that name's
  rarest, so only those are looked up among the scorers of all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.expressions import decade_of
from touchline.session import checkpoint_root

PAIR = ["name", "other_name"]


def _without_one(texts: Column) -> Column:
    """All texts of an array, and each with any one letter left out."""
    cut = lambda t: F.transform(F.sequence(F.lit(1), F.length(t)), lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))
    return F.array_distinct(F.flatten(F.transform(texts, lambda t: F.when(t == "", F.array(t)).otherwise(F.concat(F.array(t), cut(t))))))


def _ordered(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("name"), F.greatest(a, b).alias("other_name")).distinct()


def close_spellings(names: DataFrame) -> DataFrame:
    """Pairs of different names whose lower-cased forms are at most two edits apart."""
    remainders = names.select("name", F.explode(_without_one(_without_one(F.array(F.lower("name"))))).alias("remainder"))
    pairs = remainders.join(remainders.withColumnRenamed("name", "other"), "remainder")
    return _ordered(pairs, "name", "other").where(F.levenshtein(F.lower("name"), F.lower("other_name")) <= 2)


def shared_members(members: DataFrame, least: int = 3) -> DataFrame:
    """Pairs of names that share ``least`` members or more, and at least half of those of one of the two.

    ``members``: distinct rows of ``name`` and ``member``.
    """
    held = members.groupBy("member").agg(F.count(F.lit(1)).alias("names"))
    rarest, all_of = Window.partitionBy("name").orderBy("names", "member"), Window.partitionBy("name")
    placed = members.join(held, "member").select("name", "member", F.row_number().over(rarest).alias("place"), F.count(F.lit(1)).over(all_of).alias("size"))
    needed = F.greatest(F.lit(least), F.ceil(F.col("size") / 2))
    probes = placed.where(F.col("place") <= F.col("size") - needed + 1).select("name", "member")
    likely = _ordered(probes.join(members.withColumnRenamed("name", "other"), "member"), "name", "other")
    sizes = members.groupBy("name").agg(F.count(F.lit(1)).alias("size"))
    counted = count_shared(likely, members).join(sizes, "name").join(sizes.toDF("other_name", "other_size"), "other_name")
    return counted.where((F.col("shared") >= least) & (2 * F.col("shared") >= F.least("size", "other_size"))).select(*PAIR)


def count_shared(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Each pair of names with ``shared``, the number of members that both have."""
    common = pairs.join(members, "name").join(members.withColumnRenamed("name", "other_name"), ["other_name", "member"])
    return pairs.join(common.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("shared")), PAIR, "left").fillna(0, ["shared"])


def split_teams(matches: DataFrame, goals: DataFrame, former_names: DataFrame) -> DataFrame:
    """Pairs of team names that may be one team: spelled alike, or with the same scorers in the same decades.

    Teams that met in some match are two. ``distance`` counts edits between the lower-cased names,
    ``shared`` the scorers (by decade) that both have, and ``known_rename`` tells whether the
    rename history links the two.
    """
    checkpoint_root(matches.sparkSession)
    fixtures = matches.select("home_team", "away_team").distinct().checkpoint()
    names = fixtures.select(F.explode(F.array("home_team", "away_team")).alias("name")).where("trim(name) <> ''").distinct()
    scorers = goals.where("scorer IS NOT NULL AND NOT coalesce(own_goal, false)").select(F.col("team").alias("name"), F.struct("scorer", decade_of("year").alias("decade")).alias("member"))
    members = scorers.distinct().join(names, "name", "left_semi").checkpoint()
    pairs = close_spellings(names).union(shared_members(members)).distinct()
    apart = pairs.join(_ordered(fixtures, "home_team", "away_team"), PAIR, "left_anti")
    renames = _ordered(former_names, "former", "current").withColumn("known_rename", F.lit(True))
    found = count_shared(apart.checkpoint(), members).join(renames, PAIR, "left")
    return found.select(*PAIR, F.levenshtein(F.lower("name"), F.lower("other_name")).alias("distance"), "shared", F.coalesce("known_rename", F.lit(False)).alias("known_rename"))
