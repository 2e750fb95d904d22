"""The post archive and the base views shared by most queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from postvigil.functions.engagement import heat_units
from postvigil.functions.terms import contains_any
from postvigil.functions.text import full_text
from postvigil.operators.groups import get_latest_per_key
from postvigil.operators.places import find_mentions, join_geocodes
from postvigil.operators.risk import get_latest_labels, classify_risk_level, score_posts
from postvigil.operators.sizing import spread
from postvigil.operators.tfidf import Vocabulary
from postvigil.sources.tables import TableReader


class Archive(TableReader):
    """Table reader with views over the stored posts, or over supplied ``posts`` such as a stream or loaded file.

    Every view includes ``row_id`` and the requested ``columns``, which may be expressions over post columns.
    Request only the columns you need to minimize shuffle size.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, posts: DataFrame | None = None
    ):
        super().__init__(spark, data_dir)
        self.posts = spread(self.read("posts"), "row_id") if posts is None else posts

    @cached_property
    def high_risk(self) -> Column:
        """Whether a post contains a crisis term. Unlike the other two risk levels, this needs no sentiment score."""
        return contains_any(full_text(), self.watch_terms.high).alias("high_risk")

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The TF-IDF vocabulary fitted on these posts."""
        return Vocabulary.fit(self.texts(), self.stop_words.weighting)

    def texts(self, *columns: Column | str) -> DataFrame:
        """Return one row per post with its full ``text``."""
        return self.posts.select("row_id", *columns, full_text().alias("text"))

    def flagged(self, *columns: Column | str) -> DataFrame:
        """Return one row per post with its ``high_risk`` flag."""
        return self.posts.select("row_id", *columns, self.high_risk)

    def labelled(self) -> DataFrame:
        """Return one row per manually labelled post with its ``text``, ``label`` and ``fold``."""
        return self.texts().join(get_latest_labels(self.read("post_reviews")), "row_id")

    def levels(self, *columns: Column | str) -> DataFrame:
        """Return one row per post with its ``risk_level``."""
        return classify_risk_level(self.texts(*columns), self.watch_terms, self.lexicon)

    def rated(self, *columns: Column | str) -> DataFrame:
        """Return one row per post with its term matches, sentiment and ``risk_level``."""
        return score_posts(self.texts(*columns), self.watch_terms, self.lexicon)

    def mentions(self, *columns: Column | str) -> DataFrame:
        """Return one row per place mention."""
        return find_mentions(self.texts(*columns), self.read("gazetteer"))

    def points(self, *columns: Column | str) -> DataFrame:
        """Return one row per geocoded mention with its coordinates and the post's ``heat_units``."""
        mentions = self.mentions(heat_units().alias("heat_units"), *columns)
        return join_geocodes(mentions, self.read("geocodes"), self.watch_terms.generic)


def deduplicate_posts(df: DataFrame) -> DataFrame:
    """Keep the last ingested row per ``post_id``, since overlapping collection runs produce duplicates."""
    return get_latest_per_key(df, ["post_id"], ["row_id"])
