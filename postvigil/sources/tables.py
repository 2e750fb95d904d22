"""Read the input tables for all queries and jobs from a directory of ``<name>.parquet`` tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, fields
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postvigil import wordlists
from postvigil.operators.sizing import collect_small, create_literal_df
from postvigil.sources.folders import exists, escape_glob
from postvigil.sources.schemas import TABLE_SCHEMAS
from postvigil.wordlists import StopWords, WatchTerms, WordList


class TableReader:
    """Reads tables with their declared schemas. A table may be a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the table. Declared columns that are missing from the files are read as null."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def read_optional(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist."""
        return (
            self.read(name)
            if self.has(name)
            else create_literal_df(self.spark, [], TABLE_SCHEMAS[name].toDDL())
        )

    def read_complete(self, name: str) -> DataFrame:
        """Read the table, raising ``ValueError`` if a declared column is missing from its files."""
        actual_columns = self.spark.read.parquet(self.path(name)).columns
        missing = [
            column
            for column in TABLE_SCHEMAS[name].names
            if column not in actual_columns
        ]
        if missing:
            raise ValueError(
                f"{self.path(name)} lacks the columns {', '.join(missing)}"
            )
        return self.read(name)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up new files as they arrive."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts a single file when it is matched by a glob pattern.
        return reader.parquet(f"{escape_glob(self.folder)}/{{{name}.parquet}}")

    def requested(self, communities: Sequence[str] | None = None) -> DataFrame:
        """Return ``ord`` and ``subreddit`` for ``communities``, falling back to the table and then the defaults."""
        if communities is None and self.has("requested_subreddits"):
            return self.read("requested_subreddits")
        names = wordlists.DEFAULT_COMMUNITIES if communities is None else communities
        return create_literal_df(
            self.spark, enumerate(names), "ord long, subreddit string"
        )

    @cached_property
    def lexicon(self) -> DataFrame:
        """The sentiment lexicon from its table, falling back to the text file ``sentiment_lexicon.txt``.

        The file follows the format of published lexicons: the first two tab-separated fields of each line are a
        token and its valence. The default boosters and negators are added to the file's entries.
        """
        if self.has("sentiment_lexicon"):
            return self.read("sentiment_lexicon")
        modifiers = [
            *(
                (token, "booster", wordlists.BOOSTER_INCREMENT)
                for token in wordlists.INTENSIFIERS
            ),
            *(
                (token, "booster", -wordlists.BOOSTER_INCREMENT)
                for token in wordlists.DAMPENERS
            ),
            *((token, "negator", 0.0) for token in wordlists.NEGATORS),
        ]
        valences = (
            self.spark.read.csv(
                f"{self.folder}/sentiment_lexicon.txt",
                "token string, weight double",
                "\t",
                quote="",
            )
            .groupBy(F.lower("token").alias("token"))
            .agg(F.lit("valence").alias("kind"), F.avg("weight").alias("weight"))
            .filter(
                F.col("weight").isNotNull()
                & ~F.col("token").isin([token for token, _, _ in modifiers])
            )
        )
        return valences.union(
            create_literal_df(
                self.spark, modifiers, "token string, kind string, weight double"
            )
        )

    @cached_property
    def sentiment_phrases(self) -> DataFrame:
        """The idioms and dampener phrases from their table, falling back to the published defaults."""
        if self.has("sentiment_phrases"):
            return self.read("sentiment_phrases")
        idioms = [
            (phrase, "idiom", weight) for phrase, weight in wordlists.IDIOMS.items()
        ]
        dampeners = [
            (phrase, "damper", -wordlists.BOOSTER_INCREMENT)
            for phrase in wordlists.DAMPENER_PHRASES
        ]
        return create_literal_df(
            self.spark, idioms + dampeners, "phrase string, kind string, weight double"
        )

    @cached_property
    def watch_terms(self) -> WatchTerms:
        """The watch term lists from their table, falling back to the defaults."""
        if not self.has("watch_terms"):
            return wordlists.DEFAULT_WATCH_TERMS
        rows = sorted(collect_small(self.read("watch_terms"), "watch_terms"))
        return WatchTerms(
            **{
                field.name: _get_word_list(rows, field.name, "term")
                for field in fields(WatchTerms)
            }
        )

    @cached_property
    def watch_lists(self) -> DataFrame:
        """The lists of :attr:`watch_terms` as a DataFrame of ``list_name`` and ``term``, with no size limit."""
        if self.has("watch_terms"):
            return self.read("watch_terms").select("list_name", "term")
        entries = [
            (name, term)
            for name, terms in asdict(wordlists.DEFAULT_WATCH_TERMS).items()
            for term in terms
        ]
        return create_literal_df(self.spark, entries, "list_name string, term string")

    @cached_property
    def stop_words(self) -> StopWords:
        """The stop words from their table, falling back to Spark's English stop words."""
        if not self.has("stop_words"):
            english = tuple(StopWordsRemover.loadDefaultStopWords("english"))
            cleaning = tuple(
                word for word in english if word not in wordlists.STOP_WORD_EXCEPTIONS
            )
            return StopWords(
                cleaning=cleaning + wordlists.CONTRACTION_FRAGMENTS, weighting=english
            )
        rows = sorted(collect_small(self.read("stop_words"), "stop_words"))
        return StopWords(
            **{
                field.name: _get_word_list(rows, field.name, "word")
                for field in fields(StopWords)
            }
        )


def _get_word_list(rows: Iterable[Row], list_name: str, column: str) -> WordList:
    return tuple(
        dict.fromkeys(row[column] for row in rows if row.list_name == list_name)
    )
