"""Place name extraction and geocoding."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import concat_ordered
from postvigil.functions.sphere import distance_km
from postvigil.functions.text import words
from postvigil.operators.groups import join_dimension_table, get_top_n
from postvigil.operators.name_trie import NameTrie, word_count
from postvigil.operators.sizing import broadcast_if_small

# Gazetteer entity types that count as places: countries, regions and towns (GPE), and other locations (LOC).
PLACE_KINDS = ("GPE", "LOC")

# Names of up to this many words are matched with n-gram joins. Longer names require a trie.
MAX_SHORT_NAME_WORDS = 3

# Number of places in the chart and on the map, and the marker popup template (name, mention count).
TOP_PLACES, MARKED_PLACES = 5, 10
POPUP_TEMPLATE = "<strong>%s</strong><br>Mentions: %s"


class _Span(NamedTuple):
    """An n-gram of ``length`` words that starts ``back`` words before the current word."""

    back: int
    length: int

    def __str__(self) -> str:
        return f"{self.back}_{self.length}"

    def text(self, context: Column) -> Column:
        """Return the space-separated n-gram, or null if the span extends past either end of the text."""
        first, *rest = (
            word_at(offset - self.back, context) for offset in range(self.length)
        )
        return F.concat(
            first, *(part for word in rest for part in (F.lit(" "), word))
        ).alias(f"text_{self}")

    def is_name(self) -> Column:
        """Return whether the n-gram matches a gazetteer entry."""
        return F.col(f"kind_{self}").isNotNull()

    def entry(self) -> Column:
        """Return the matching gazetteer entry, or null if there is none."""
        fields = f"text_{self} AS location, kind_{self} AS kind, {self.back} AS back, {self.length} AS length"
        return F.when(self.is_name(), F.expr(f"struct({fields})"))


# All spans that contain the current word, longest first.
_SPANS = [
    _Span(back, length)
    for length in range(MAX_SHORT_NAME_WORDS, 0, -1)
    for back in range(length)
]


def explode_words(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``word``, with its ``pos`` and context words (see :func:`word_at`)."""
    rows = texts.withColumn("words", words("text")).drop("text")
    rows = rows.select("*", F.posexplode_outer("words").alias("pos", "word"))
    context = [
        F.get("words", F.col("pos") + offset)
        for offset in range(1 - MAX_SHORT_NAME_WORDS, MAX_SHORT_NAME_WORDS)
    ]
    return (
        rows.withColumn("around", F.array(*context))
        .drop("words")
        .filter(F.col("word").isNotNull())
    )


def word_at(offset: int, context: Column | str = "around") -> Column:
    """Return the word at ``offset`` from the current :func:`explode_words` row, or null if out of bounds."""
    return F.get(context, offset + MAX_SHORT_NAME_WORDS - 1)


def with_covering_names(
    word_rows: DataFrame, gazetteer: DataFrame, only: Column | bool = True
) -> DataFrame:
    """Add gazetteer matches for the n-grams covering each :func:`explode_words` row where ``only`` is true.

    One equi-join per span finds the longer names that contain a word without a window over the post.
    This avoids a shuffle and also works on streaming DataFrames.
    """
    entries = gazetteer.select("alias", "kind")
    # Build the n-grams in a lambda to force a whole-stage codegen boundary. Fused with all the joins,
    # the generated loop over every word of every post would be too large for the JVM to compile.
    ngrams = F.transform(
        F.array("around"),
        lambda context: F.struct(*(span.text(context) for span in _SPANS)),
    )
    rows = word_rows.select("*", F.inline_outer(F.when(F.lit(only), ngrams)))
    for span in _SPANS:
        names = entries.toDF(f"text_{span}", f"kind_{span}")
        rows = join_dimension_table(
            rows, names, f"text_{span}", "left", word_rows.columns
        )
    return rows


def longest_covering_name() -> Column:
    """Return the longest entry containing the word of a :func:`with_covering_names` row, or null."""
    return F.coalesce(*(span.entry() for span in _SPANS))


def find_mentions(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return one row per place mention, replacing ``text`` with ``pos``, ``location`` and ``kind``.

    Matches nested in a longer name of any kind are dropped; partially overlapping matches are both kept.
    Names may have any number of words. If none exceeds ``MAX_SHORT_NAME_WORDS``, no shuffle is needed
    and ``texts`` may be a streaming DataFrame.
    """
    if gazetteer.filter(word_count("alias") > MAX_SHORT_NAME_WORDS).isEmpty():
        return _find_short_names(texts, gazetteer)
    matches = NameTrie(gazetteer.select(F.col("alias").alias("name"), "kind")).find(
        texts
    )
    return (
        matches.filter(F.col("kind").isin(*PLACE_KINDS))
        .drop("words")
        .withColumnRenamed("name", "location")
    )


def _find_short_names(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    places = gazetteer.filter(F.col("kind").isin(*PLACE_KINDS))
    first_words = places.select(F.substring_index("alias", " ", 1).alias("word"))
    word_rows = explode_words(texts)
    candidates = with_covering_names(
        join_dimension_table(
            word_rows, first_words, "word", "left_semi", word_rows.columns
        ),
        gazetteer,
    )

    longest_match = F.coalesce(*(span.entry() for span in _SPANS if span.back == 0))
    # Number of words, from the current one onwards, covered by a match that starts earlier.
    overlap = F.greatest(
        F.lit(0),
        *(
            F.when(span.is_name(), span.length - span.back)
            for span in _SPANS
            if span.back
        ),
    )
    passthrough_cols = [column for column in texts.columns if column != "text"]
    return (
        candidates.withColumn("own", longest_match)
        .filter(F.col("own.kind").isin(*PLACE_KINDS) & (F.col("own.length") > overlap))
        .select(*passthrough_cols, "pos", "own.location", "own.kind")
    )


def is_generic(generic_words: Sequence[str]) -> Column:
    """Return whether ``location`` is a generic word that must not be geocoded."""
    return F.lower("location").isin(*generic_words)


def join_geocodes(
    df: DataFrame, geocodes: DataFrame, generic_words: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join coordinates and address on ``location``, ignoring geocodes for generic words."""
    return join_dimension_table(
        df, geocodes.filter(~is_generic(generic_words)), "location", how, df.columns
    )


def collect_locations_per_post(
    posts: DataFrame, mentions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add each post's ``locations`` in text order, its mention count and any ``extra_aggs``."""
    per_post = mentions.groupBy("row_id").agg(
        concat_ordered("location", "pos").alias("locations"),
        F.count("*").cast("int").alias("mentions"),
        *extra_aggs,
    )
    return posts.join(per_post, "row_id", "left").fillna(
        {"locations": "", "mentions": 0}
    )


def count_mentions(mentions: DataFrame) -> DataFrame:
    """Count ``mentions`` per ``location`` and record the position of its ``first_mention``."""
    return mentions.groupBy("location").agg(
        F.count("*").alias("mentions"),
        F.min(F.struct("row_id", "pos")).alias("first_mention"),
    )


def get_most_mentioned(counts: DataFrame, limit: int = TOP_PLACES) -> DataFrame:
    """Return the top ``limit`` places from :func:`count_mentions`, breaking ties by first mention."""
    ranked = get_top_n(counts, [F.desc("mentions"), "first_mention"], limit)
    return ranked.select("rank", "location", "mentions")


def build_markers(
    counts: DataFrame, geocodes: DataFrame, generic_words: Sequence[str]
) -> DataFrame:
    """Build map markers for the most mentioned places. Those without coordinates are dropped, not replaced."""
    return join_geocodes(
        get_most_mentioned(counts, MARKED_PLACES), geocodes, generic_words
    ).select(
        "rank",
        "location",
        "mentions",
        "latitude",
        "longitude",
        F.format_string(POPUP_TEMPLATE, "location", "mentions").alias("popup"),
    )


def location_report(
    counts: DataFrame, geocodes: DataFrame, generic_words: Sequence[str]
) -> DataFrame:
    """Return the geocoded places in descending order of mention count."""
    geocoded = join_geocodes(
        counts.select("location", "mentions"), geocodes, generic_words
    )
    return geocoded.orderBy(F.desc("mentions"), "location")


def get_geocoding_status(
    mentions: DataFrame, geocodes: DataFrame, generic_words: Sequence[str]
) -> DataFrame:
    """Return each mentioned location's counts and status: ``generic``, ``found`` or ``not_found``."""
    counts = mentions.groupBy("location").agg(
        F.count("*").alias("mentions"), F.count_distinct("row_id").alias("posts")
    )
    status = F.when(is_generic(generic_words), "generic").when(
        F.isnull("latitude"), "not_found"
    )
    return join_geocodes(counts, geocodes, generic_words, "left").select(
        *counts.columns,
        status.otherwise("found").alias("status"),
        "latitude",
        "longitude",
        "full_address",
    )


def get_geocoding_backlog(
    counts: DataFrame,
    geocodes: DataFrame,
    responses: DataFrame,
    generic_words: Sequence[str],
) -> DataFrame:
    """Return the unresolved locations from :func:`count_mentions` with their failed geocoding attempts.

    A location is resolved once it has coordinates, stored or from a response, or a ``not_found`` response.
    """
    has_coordinates = (
        F.col("answer.latitude").isNotNull() & F.col("answer.longitude").isNotNull()
    )
    is_resolved = ((F.col("status") == "ok") & has_coordinates) | (
        F.col("status") == "not_found"
    )
    attempts = responses.groupBy("location").agg(
        F.bool_or(is_resolved).alias("settled"),
        F.count_distinct("response_id").alias("failed_attempts"),
        F.max("answered_at").alias("last_attempt_at"),
    )
    return (
        counts.filter(~is_generic(generic_words))
        .join(broadcast_if_small(geocodes), "location", "left_anti")
        .join(attempts, "location", "left")
        .fillna({"settled": False, "failed_attempts": 0})
        .filter(~F.col("settled"))
        .select("location", "mentions", "failed_attempts", "last_attempt_at")
    )


def compute_run_counters(
    posts: DataFrame,
    mentions: DataFrame,
    geocodes: DataFrame,
    generic_words: Sequence[str],
) -> DataFrame:
    """Return one row of funnel counts for a mapping run, from posts loaded to points mapped."""
    geocoded_location = F.when(F.col("latitude").isNotNull(), F.col("location"))
    counters = join_geocodes(mentions, geocodes, generic_words, "left").agg(
        F.count_distinct("row_id").alias("posts_with_location"),
        F.count("*").alias("mentions"),
        F.count_distinct("location").alias("unique_locations"),
        F.count_distinct(geocoded_location).alias("geocoded_locations"),
        F.count(geocoded_location).alias("points"),
    )
    return counters.select(posts.agg(F.count("*")).scalar().alias("posts_loaded"), "*")


def merge_spellings(points: DataFrame) -> DataFrame:
    """Aggregate to one row per coordinate pair, labelled with its most frequent spelling."""
    coord_cols = ["latitude", "longitude"]
    spelling_cols = ["location", "full_address"]
    counts = points.groupingSets(
        [coord_cols, coord_cols + spelling_cols], *coord_cols, *spelling_cols
    ).agg(F.count("*").alias("mentions"), F.count_distinct("row_id").alias("posts"))
    sort_key = F.when(
        F.col("location").isNotNull(), F.struct(-F.col("mentions"), *spelling_cols)
    )
    merged = counts.groupBy(*coord_cols).agg(
        F.min(sort_key).alias("best"),
        F.count("location").cast("int").alias("spellings"),
        # max() selects the subtotal for the coordinate pair, since no single spelling can exceed it.
        F.max("mentions").alias("mentions"),
        F.max("posts").alias("posts"),
    )
    return merged.select(
        *coord_cols,
        "best.location",
        "best.full_address",
        "spellings",
        "mentions",
        "posts",
    )


def collect_places_per_post(points: DataFrame) -> DataFrame:
    """Collect the distinct ``places`` and their coordinates for each ``row_id``."""
    return points.groupBy("row_id").agg(
        F.collect_set(F.struct("location", "latitude", "longitude")).alias("places")
    )


def flag_coordinate_outliers(
    points: DataFrame, threshold_km: float = 1000, min_posts: int = 3
) -> DataFrame:
    """Flag locations that are usually more than ``threshold_km`` from every other place in the same post.

    The proximity check runs on each post's array of places and short-circuits on the first nearby one.
    """
    cooccurrences = (
        collect_places_per_post(points)
        .filter(F.size("places") > 1)
        .select("places", F.inline("places"))
    )

    def is_nearby(other: Column) -> Column:
        distance = distance_km(
            F.col("latitude"), F.col("longitude"), other.latitude, other.longitude
        )
        return (other.location != F.col("location")) & (distance <= threshold_km)

    shared_posts = F.col("shared_posts")
    far_posts = F.col("far_posts")
    return (
        cooccurrences.groupBy("location")
        .agg(
            F.count("*").alias("shared_posts"),
            F.count_if(~F.exists("places", is_nearby)).alias("far_posts"),
        )
        .withColumn(
            "suspect", (shared_posts >= min_posts) & (2 * far_posts > shared_posts)
        )
    )
