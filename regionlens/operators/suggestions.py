"""Lookup rows that unmapped UK places were probably meant to match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regionlens.functions.geography import NOT_SET
from regionlens.sources.lookup import prepare_region_map


def _name(city: str) -> Column:
    """A city name without case and outer spaces."""
    return F.trim(F.lower(city))


def _shortened(name: Column, most: int) -> Column:
    """The name and all that is left of it after taking out up to ``most`` characters."""
    found = last = F.array(name)
    for _ in range(most):
        cut = lambda text: F.transform(
            F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>")),
            lambda at: F.concat(F.substr(text, F.lit(1), at - 1), F.substr(text, at + 1)),
        )
        last = F.array_distinct(F.flatten(F.transform(last, cut)))
        found = F.array_union(found, last)
    return found


def lookup_suggestions(unmapped: DataFrame, region_map: DataFrame, limit: int = 2) -> DataFrame:
    """For each unmapped place, the lookup rows whose city is nearest in spelling.

    ``distance`` counts characters to insert, delete or replace, without case
    and outer spaces; places farther than ``limit`` from every city are absent,
    and ties give several rows.  Names that are ``limit`` apart at most become
    equal when up to ``limit`` characters are taken out of each, so only pairs
    that share such a remainder are compared.
    """
    lookup, _ = prepare_region_map(region_map)
    places = unmapped.where(F.col("city") != NOT_SET).select("region", "city", "sessions", "revenue", _name("city").alias("name"))
    cities = lookup.select(
        F.col("region").alias("lookup_region"), F.col("city").alias("lookup_city"), "tv_region", _name("city").alias("lookup_name")
    )
    rest = lambda frame, name: frame.withColumn("rest", F.explode(_shortened(F.col(name), limit)))
    # Names are matched first, so that a name of many places is compared once.
    names = rest(places.select("name").distinct(), "name").join(rest(cities.select("lookup_name").distinct(), "lookup_name"), "rest")
    distance = F.levenshtein("name", "lookup_name").alias("distance")
    near = names.select("name", "lookup_name").distinct().select("name", "lookup_name", distance).where(F.col("distance") <= limit)
    least = near.withColumn("least", F.min("distance").over(Window.partitionBy("name"))).where("distance = least")
    return places.join(least, "name").join(cities, "lookup_name").select(
        "region", "city", "sessions", "revenue", "lookup_region", "lookup_city", "tv_region", "distance"
    )
