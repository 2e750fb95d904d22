"""Fuzzy joins on names using deletion neighborhoods (the symmetric delete algorithm).

Two names within ``k`` edits become equal after deleting at most ``k`` characters from each. Both sides generate their
deletion variants, an equi-join on the variants finds every close pair, and the Levenshtein distance filters out false
positives. The same holds for fixed-length prefixes, which bounds the number of variants of a long name without
missing any pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.operators.groups import join_dimension_table, lookup_join
from postvigil.operators.places import is_generic
from postvigil.operators.sizing import broadcast_if_small, spread
from postvigil.sources.scratch import Scratch

MAX_EDIT_DISTANCE = 2

# Deletion variants are generated from this many leading characters of a name.
KEY_PREFIX_LENGTH = 20


def fuzzy_join_names(
    queries: DataFrame, known: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Pair each distinct ``name`` in ``queries`` with every ``known_name`` within ``max_edits``, adding ``distance``.

    Both inputs have a ``name`` column. An edit inserts, deletes or replaces one code point. Null names never match.
    """
    if max_edits < 0:
        raise ValueError(f"The number of edits must not be negative, as {max_edits} is")
    with Scratch(queries.sparkSession) as scratch:

        def explode_variants(names: DataFrame) -> DataFrame:
            distinct_names = spread(
                scratch.store(names.select("name").distinct()), "name"
            )
            variants = distinct_names.withColumn(
                "remains", F.explode(_deletion_variants(F.col("name"), max_edits))
            )
            return variants.withColumn("remains", F.xxhash64("remains"))

        index = scratch.store(
            explode_variants(known).withColumnRenamed("name", "known_name")
        )
        candidates = (
            lookup_join(explode_variants(queries), index, ["remains"], ["name"])
            .drop("remains")
            .dropna()
            .distinct()
        )
        matches = candidates.withColumn(
            "distance", F.levenshtein("name", "known_name", max_edits)
        ).filter("distance >= 0")
        return scratch.keep(scratch.store(matches))


def find_unknown_names(
    mentions: DataFrame, responses: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Return each ``location`` without stored coordinates that posts mention or the geocoder failed to find."""
    not_found = responses.filter(F.col("status") == "not_found")
    names = mentions.select("location").union(not_found.select("location")).distinct()
    return names.join(broadcast_if_small(geocodes), "location", "left_anti")


def fuzzy_match_places(
    unknown: DataFrame,
    geocodes: DataFrame,
    generic_words: Sequence[str],
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Match each ``unknown`` location to all known places within ``max_edits``, ignoring case, ranked by distance."""
    queries, known = (
        names.filter(~is_generic(generic_words)).withColumn("name", F.lower("location"))
        for names in (unknown, geocodes)
    )
    with Scratch(unknown.sparkSession) as scratch:
        queries = scratch.store(queries)
        pairs = scratch.keep(
            scratch.store(
                queries.join(fuzzy_join_names(queries, known, max_edits), "name")
            )
        )
    known_places = known.withColumnsRenamed(
        {"name": "known_name", "location": "known_location"}
    )
    rank = F.row_number().over(
        Window.partitionBy("location").orderBy("distance", "known_location")
    )
    return join_dimension_table(
        pairs, known_places, "known_name", "inner", ["location"]
    ).select(
        "location",
        "known_location",
        "distance",
        rank.alias("rank"),
        "latitude",
        "longitude",
        "full_address",
    )


def _deletion_variants(name: Column, max_deletions: int) -> Column:
    """Return the distinct strings formed by deleting up to ``max_deletions`` characters from the prefix of ``name``."""

    def delete_one_char(text: Column) -> Column:
        # The position past the end yields the unchanged string.
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))

    variants = F.array(F.left(name, F.lit(KEY_PREFIX_LENGTH)))
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))
    return variants
