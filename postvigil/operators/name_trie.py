"""Match names of any number of words in text, using a trie stored as a table.

The trie has one row per name prefix. Each word that begins a name starts a candidate match, and all candidates are
extended together by joining to the table. Since every prefix of a trie entry is also in the trie, the deepest
matching node can be found by binary search: try strides of 8, 4, 2 and 1 words, and accept each that matches a node.
The number of joins is logarithmic in the length of the longest name, and no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions.columns import let
from postvigil.functions.text import words
from postvigil.operators.groups import join_dimension_table
from postvigil.sources.scratch import Scratch


class NameTrie:
    """A word-level trie over ``names``, a table with one row per ``name`` (words separated by single spaces)."""

    def __init__(self, names: DataFrame):
        with Scratch(names.sparkSession) as scratch:
            self.names, metrics = scratch.store_and_measure(
                names, longest=F.max(word_count("name"))
            )
            self._nodes = scratch.store(_nodes(self.names))
            self._longest = metrics["longest"] or 1
            scratch.keep(self.names)
            scratch.keep(self._nodes)

    def find(self, texts: DataFrame, ignore_case: bool = False) -> DataFrame:
        """Return one row per name matched in ``text``.

        Each row has the other input columns, ``pos``, the number of ``words``, and the columns of ``names``.
        Matches fully contained in a longer match are dropped; partially overlapping matches are kept. With
        ``ignore_case``, each word of the text is lower-cased first. ``row_id`` must uniquely identify each text.
        """
        passthrough_columns = texts.drop("text").columns
        candidates = self._walk(
            texts.select(*passthrough_columns, words("text").alias("all_words")),
            ignore_case,
        )
        matches = candidates.filter(F.col("words") > 0).select(
            *passthrough_columns,
            "pos",
            "words",
            F.expr("substring_index(prefix, ' ', words)").alias("name"),
        )
        end_pos = F.col("pos") + F.col("words")
        preceding = (
            Window.partitionBy("row_id")
            .orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        outermost = matches.withColumn(
            "inside", F.max(end_pos).over(preceding) >= end_pos
        ).filter("inside IS NOT TRUE")
        enriched = join_dimension_table(
            outermost, self.names, "name", "inner", ["row_id", "pos"]
        )
        return enriched.select(
            *passthrough_columns, "pos", "words", *self.names.columns
        )

    def _walk(self, posts: DataFrame, ignore_case: bool) -> DataFrame:
        """Find the longest trie ``prefix`` at each start ``pos``, and the length in ``words`` of its longest name."""

        def normalize_case(text: Column) -> Column:
            return F.lower(text) if ignore_case else text

        tokens = posts.select("*", F.posexplode_outer("all_words").alias("pos", "word"))
        tokens = tokens.withColumn("prefix", normalize_case(F.col("word")))
        candidates = join_dimension_table(
            tokens, self._nodes, "prefix", "inner", ["row_id", "pos"]
        )
        lookahead = F.slice("all_words", F.col("pos") + 1, F.col("reach"))
        candidates = candidates.withColumn("ahead", lookahead).drop("all_words", "word")
        node_columns = self._nodes.columns
        next_nodes = self._nodes.toDF(*(f"next_{name}" for name in node_columns))
        for stride in reversed(
            [1 << bit for bit in range((self._longest - 1).bit_length())]
        ):
            depth = F.col("depth") + stride
            can_advance = depth <= F.least("reach", F.size("ahead"))
            next_prefix = F.when(
                can_advance,
                normalize_case(F.array_join(F.slice("ahead", 1, depth), " ")),
            )
            joined = join_dimension_table(
                candidates.withColumn("next_prefix", next_prefix),
                next_nodes,
                "next_prefix",
                "left",
                ["row_id", "pos"],
            )
            updates = {
                name: F.nvl2("next_depth", f"next_{name}", name)
                for name in node_columns
            }
            candidates = joined.withColumns(updates).drop(*next_nodes.columns)
        return candidates


def word_count(name: Column | str) -> Column:
    """Return the number of words in a name."""
    return F.array_size(F.split(name, " "))


def normalize_names(names: DataFrame) -> DataFrame:
    """Normalize each ``name`` to lower-cased words and deduplicate. ``listed_as`` is the spelling that sorts first."""
    return names.groupBy(_normalize_text(F.col("name")).alias("name")).agg(
        F.min("name").alias("listed_as")
    )


def build_address_prefixes(geocodes: DataFrame) -> DataFrame:
    """Build the lower-cased prefixes of each address (first two parts, first three and so on), excluding postcodes.

    Each prefix ``name`` has the number of distinct ``addresses`` it matches and the ``full_address`` that sorts first.
    """

    def build_prefixes(parts: Column) -> Column:
        prefixes = F.transform(
            parts, lambda _, index: F.array_join(F.slice(parts, 1, index + 1), " ")
        )
        return F.slice(prefixes, 2, F.size(parts))

    parts_with_letters = F.filter(
        F.split("full_address", ","), lambda part: part.rlike(r"\p{L}")
    )
    parts = F.transform(parts_with_letters, _normalize_text)
    exploded = (
        geocodes.select("full_address")
        .distinct()
        .withColumn("name", F.explode(let(parts, build_prefixes)))
    )
    return exploded.groupBy("name").agg(
        F.count("*").cast("int").alias("addresses"),
        F.min("full_address").alias("full_address"),
    )


def _normalize_text(text: Column) -> Column:
    return F.lower(F.array_join(words(text), " "))


def _nodes(names: DataFrame) -> DataFrame:
    """Build the trie's node table, with one row per ``prefix`` and its ``depth``.

    ``reach`` is the word count of the longest name at or below the node; ``words`` is that of the longest name at
    or above it.
    """
    paths = names.select("name", word_count("name").alias("reach"))
    paths = paths.withColumn("depth", F.explode(F.sequence(F.lit(1), "reach")))
    paths = paths.withColumn("prefix", F.expr("substring_index(name, ' ', depth)"))
    terminal_nodes = names.select(
        F.col("name").alias("prefix"), word_count("name").alias("words")
    )
    joined = join_dimension_table(paths, terminal_nodes, "prefix", "left", ["name"])
    filled = joined.withColumn(
        "words", F.max("words").over(Window.partitionBy("name").orderBy("depth"))
    )
    return filled.groupBy("prefix", "depth").agg(
        F.max("reach").alias("reach"), F.max("words").alias("words")
    )
