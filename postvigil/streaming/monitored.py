"""Collection, classification and mapping in a single streaming query, with counters for every batch.

The counters are observed metrics, collected while a batch is written, so they need no extra scan. They are stored
by batch ID after the batch's posts and points, which keeps them exact across restarts. A query listener could not
guarantee that: it is only notified after a batch commits, and not at all if the job stops at that point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from postvigil.functions.engagement import heat_units
from postvigil.functions.labels import LEVEL_COLUMNS
from postvigil.functions.terms import contains_any
from postvigil.functions.text import cleaned_content, full_text
from postvigil.operators import heat, listings, places, screening
from postvigil.operators.groups import sum_per_key
from postvigil.operators.risk import score_posts
from postvigil.operators.sizing import broadcast_if_small, create_literal_df, spread
from postvigil.plans.archive import Archive
from postvigil.sources.schemas import COLLECTED_POSTS_SCHEMA
from postvigil.sources.scratch import Scratch
from postvigil.streaming.runner import StreamRun

COUNTERS = (
    "records",
    "requested",
    "collected",
    *LEVEL_COLUMNS.values(),
    "located",
    "mentions",
    "points",
)

_COLLECTED_SCHEMA = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in COLLECTED_POSTS_SCHEMA
)
_ENRICHMENT_SCHEMA = (
    "compound double, sentiment string, risk_level string, locations string"
)
_POSTS_SCHEMA = f"fetch_id long, {_COLLECTED_SCHEMA}, {_ENRICHMENT_SCHEMA}, batch long"
_POINTS_SCHEMA = "fetch_id long, pos int, location string, latitude double, longitude double, weight double, batch long"
_COUNTERS_SCHEMA = "batch long, counter string, total long"


def stream_monitored_run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Collect, classify and map incoming listing records, and return the run's cumulative counters.

    Appends each relevant fetch once to ``posts``, and its map points to ``points``. For every batch, the ``counters``
    table holds the number of input records, how many were requested, collected, at each risk level and located, and
    how many mentions and points they produced. It can be read while the stream is running.
    """
    run = StreamRun(spark, data_dir, "monitored", **options)
    tables = MonitoredTables(run)
    run.for_each_batch(run.source("submissions"), tables.take_in)
    return tables.totals()


class MonitoredTables:
    """The ``posts``, ``points`` and ``counters`` output tables of a monitored run."""

    def __init__(self, run: StreamRun):
        self._spark, self._lookups = run.spark, run.tables
        self.posts = run.table("posts", _POSTS_SCHEMA, sort_by="fetch_id")
        self.points = run.table("points", _POINTS_SCHEMA)
        self.counters = run.table(
            "counters", f"{_COUNTERS_SCHEMA}, finished_at timestamp"
        )

    def take_in(self, records: DataFrame, batch_id: int) -> None:
        """Process a batch and write its outputs. A partially written batch is completed on replay and counted once."""
        if self.counters.holds(batch_id):
            return
        counts = {}
        with Scratch(self._spark) as scratch:
            fetches = self._new_fetches(
                self._screen(records, scratch, counts), batch_id, scratch
            )
            posts, points = self._enrich(fetches, scratch, counts)
            for table, df in ((self.posts, posts), (self.points, points)):
                df = df.withColumnRenamed("row_id", "fetch_id").withColumn(
                    "batch", F.lit(batch_id).cast("long")
                )
                table.merge(batch_id, df)
        totals = create_literal_df(
            self._spark,
            [(batch_id, name, counts[name]) for name in COUNTERS],
            _COUNTERS_SCHEMA,
        )
        self.counters.merge(
            batch_id, totals.withColumn("finished_at", F.current_timestamp())
        )

    def totals(self) -> DataFrame:
        """Return each ``counter`` with its ``total`` over all completed batches."""
        zeros = create_literal_df(
            self._spark, [(name, 0) for name in COUNTERS], "counter string, total long"
        )
        return sum_per_key(
            zeros.union(self.counters.read().select("counter", "total")), ["counter"]
        )

    def _screen(self, records: DataFrame, scratch: Scratch, counts: dict) -> DataFrame:
        """Return the relevant records from the requested communities as posts. This is the only scan of the input."""
        observation = Observation()
        flagged = screening.with_requested_flag(records, self._lookups.requested())
        observed = flagged.observe(
            observation,
            F.count("*").alias("records"),
            F.count_if("requested").alias("requested"),
        )
        relevant = observed.filter(
            F.col("requested")
            & contains_any(
                listings.submission_text(), self._lookups.watch_terms.keyword
            )
        )
        materialized = scratch.store(
            relevant.select("fetch_id", *listings.post_columns())
        )
        counts.update(observation.get)
        return materialized

    def _new_fetches(
        self, fetches: DataFrame, batch_id: int, scratch: Scratch
    ) -> DataFrame:
        """Deduplicate fetches within the batch and against earlier ones. Reads only stored IDs in the batch's range."""
        min_id, max_id = fetches.agg(F.min("fetch_id"), F.max("fetch_id")).first()
        prior_posts = self.posts.read().filter(
            F.col("fetch_id").between(F.lit(min_id), F.lit(max_id))
            & (F.col("batch") < batch_id)
        )
        existing_ids = prior_posts.select("fetch_id").join(
            broadcast_if_small(fetches.select("fetch_id")), "fetch_id", "left_semi"
        )
        new_fetches = listings.deduplicate_fetches(fetches).join(
            existing_ids, "fetch_id", "left_anti"
        )
        return spread(
            scratch.store(new_fetches.withColumnRenamed("fetch_id", "row_id")), "row_id"
        )

    def _enrich(
        self, posts: DataFrame, scratch: Scratch, counts: dict
    ) -> tuple[DataFrame, DataFrame]:
        """Return the posts enriched with cleaned text, risk and locations, along with their map points."""
        lookups = self._lookups
        terms = self._lookups.watch_terms
        mentions = Archive(self._spark, lookups.folder, posts).mentions(
            heat_units().alias("heat_units")
        )
        mentions, mention_counts = scratch.store_and_measure(
            places.join_geocodes(
                mentions, lookups.read("geocodes"), terms.generic, "left"
            ),
            mentions=F.count("*"),
            points=F.count("latitude"),
        )
        cleaned = posts.withColumn(
            "cleaned_content", cleaned_content(full_text(), lookups.stop_words.cleaning)
        )
        scored = score_posts(
            cleaned.withColumn("text", full_text()), terms, lookups.lexicon
        )
        columns = [*cleaned.columns, "compound", "sentiment", "risk_level", "locations"]
        posts, post_counts = scratch.store_and_measure(
            places.collect_locations_per_post(scored, mentions).select(*columns),
            collected=F.count("*"),
            located=F.count_if(F.col("locations") != ""),
            **{
                name: F.count_if(F.col("risk_level") == level)
                for level, name in LEVEL_COLUMNS.items()
            },
        )
        counts.update(mention_counts | post_counts)
        return posts, heat.build_weighted_points(mentions.dropna(subset="latitude"))
