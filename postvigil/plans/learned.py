"""Queries that train a model on the archive and apply it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postvigil.learning import forecast, neighbors, place_names, risk_model, topics
from postvigil.operators.risk import get_latest_labels
from postvigil.operators.sizing import spread
from postvigil.plans.archive import Archive
from postvigil.sources.files import write_files, write_table
from postvigil.sources.folders import make_run_path
from postvigil.sources.scratch import Scratch
from postvigil.sources.tables import TableReader


def learned_risk_classifier(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a risk classifier on manual labels and score every post, to detect crises with no watchlist term.

    Trains on the ``train`` fold only. Writes the ``model``, ``scores.parquet`` with the saved model's
    predictions, and ``evaluation.csv`` with precision and recall per risk level on the ``test`` fold.
    """
    archive = Archive(spark, data_dir)
    run_dir = output_dir or make_run_path(spark, "risk_model")
    labels = get_latest_labels(archive.read("post_reviews"))
    risk_model.train(archive.labelled().filter(F.col("fold") == "train")).save(
        f"{run_dir}/model"
    )
    predictions = risk_model.predict(
        PipelineModel.load(f"{run_dir}/model"), archive.texts()
    )
    scores = write_table(
        labels.join(predictions, "row_id", "right"), f"{run_dir}/scores.parquet"
    )
    write_files(
        risk_model.evaluate(scores.filter(F.col("fold") == "test")),
        f"{run_dir}/evaluation.csv",
    )
    return scores


def post_topics(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit ten topics and assign each post its dominant topic. Writes topic terms and weights to ``topics.csv``."""
    archive = Archive(spark, data_dir)
    result = topics.discover_topics(archive.texts("subreddit"), archive.vocabulary)
    write_files(
        result.terms, f"{output_dir or make_run_path(spark, 'topics')}/topics.csv"
    )
    return result.posts


def statistical_place_recognition(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Extract place names with a context-based NER model, including names missing from the gazetteer.

    Trains on the ``train`` fold of ``marked_posts``, falling back to the archive's gazetteer matches if it is empty.
    Writes the ``model``, ``places.parquet`` with the saved model's predictions for the archive and the ``test`` fold,
    and ``evaluation.csv`` with precision, recall and F1 on that fold.
    """
    archive = Archive(spark, data_dir)
    run_dir = output_dir or make_run_path(spark, "place_model")
    gazetteer = archive.read("gazetteer")
    annotated = spread(
        archive.read_optional("marked_posts").withColumnRenamed("marked_id", "row_id"),
        "row_id",
    )
    train_df = annotated.filter(F.col("fold") == "train").dropna()
    test_df = annotated.filter(F.col("fold") == "test")
    if train_df.isEmpty():
        place_names.train_on_matches(archive.texts(), gazetteer).save(
            f"{run_dir}/model"
        )
    else:
        place_names.train_on_annotations(train_df, gazetteer).save(f"{run_dir}/model")

    def with_composite_key(source: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.struct(F.lit(source).alias("source"), "row_id").alias("row_id"), "text"
        )

    texts = with_composite_key("posts", archive.texts()).union(
        with_composite_key("marked_posts", test_df)
    )
    entities = place_names.recognise_places(
        PipelineModel.load(f"{run_dir}/model"), texts, gazetteer
    )
    predictions = write_table(
        entities.select("row_id.*", *entities.columns[1:]), f"{run_dir}/places.parquet"
    )
    metrics = place_names.evaluate(
        predictions.filter(F.col("source") == "marked_posts"),
        test_df.dropna(subset="places"),
    )
    write_files(metrics, f"{run_dir}/evaluation.csv")
    return predictions


def place_name_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score unknown capitalised words by how closely their context resembles that of known places."""
    archive = Archive(spark, data_dir)
    tagged_words = place_names.tag_words(archive.texts(), archive.read("gazetteer"))
    return place_names.gazetteer_candidates(tagged_words, archive.read("geocodes"))


def risk_term_neighbors(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_occurrences: int = neighbors.MIN_OCCURRENCES,
) -> DataFrame:
    """Suggest slang and variants by finding the ten most similar unlisted words for each watchlist term.

    Trains on the archive and, if present, ``informal_posts``. Writes ``reported_slang.csv`` with the recall of
    the suggestions against the moderators' ``slang_reports``, which are used for evaluation only.
    """
    archive = Archive(spark, data_dir)
    run_dir = output_dir or make_run_path(spark, "neighbors")
    terms = archive.watch_terms
    seed_terms = terms.keyword + terms.high + terms.moderate
    excluded_words = archive.stop_words.weighting + terms.generic
    texts = archive.texts().union(
        spread(archive.read_optional("informal_posts"), "informal_id")
    )
    with Scratch(spark) as scratch:
        result = neighbors.find_similar_words(
            texts, seed_terms, excluded_words, min_occurrences=min_occurrences
        )
        recall = neighbors.evaluate_recall(
            result, archive.read_optional("slang_reports")
        )
        write_files(recall, f"{run_dir}/reported_slang.csv")
        return scratch.keep(result.neighbors)


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a two-week forecast of each subreddit's daily post volume on the archive's last two weeks."""
    return forecast.backtest(TableReader(spark, data_dir).read("posts"))
