"""Named entity recognition (NER) for place names, trained on annotated posts or the archive's gazetteer matches.

Both sources give each word a BIO tag: it begins a place name, continues one, or is outside any, as are the names
of people and organisations and ordinary capitalised words. The model uses suffix, word shape and context
features, so it generalises to names that are missing from the gazetteer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions.columns import concat_ordered
from postvigil.functions.text import WORD_CHARACTER
from postvigil.operators.groups import join_dimension_table
from postvigil.operators.places import (
    PLACE_KINDS,
    explode_words,
    longest_covering_name,
    with_covering_names,
    word_at,
)
from postvigil.operators.sizing import (
    broadcast_if_small,
    create_literal_df,
    materialize,
)

OUTSIDE, BEGINS, CONTINUES = TAGS = range(3)
FEATURES, ITERATIONS, PENALTY = 1 << 15, 20, 1e-4


def is_capitalised(word: Column) -> Column:
    """Return whether ``word`` starts with an upper-case letter."""
    code_point = F.ascii(word)
    return code_point.between(ord("A"), ord("Z")) | (
        (code_point > 127) & word.rlike(r"^\p{Lu}")
    )


def tag_words(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Train on, and then score, every word that is capitalised or occurs in a gazetteer name.

    Returns ``row_id``, ``pos``, ``word``, ``listed`` (part of a gazetteer match) and ``chances`` (tag probabilities).
    """
    labelled_words = materialize(_label_with_gazetteer(texts, gazetteer))
    return _with_probabilities(_train(labelled_words, "clues"), labelled_words)


def train_on_matches(texts: DataFrame, gazetteer: DataFrame) -> PipelineModel:
    """Train a recogniser using the gazetteer matches in ``texts`` as labels (distant supervision)."""
    return _train(_label_with_gazetteer(texts, gazetteer), "clues")


def train_on_annotations(
    annotated_posts: DataFrame, gazetteer: DataFrame
) -> PipelineModel:
    """Train a recogniser on the manually labelled ``places`` spans in ``annotated_posts``.

    Gazetteer matches are used as a feature rather than as labels, so the model also learns when a gazetteer name
    refers to a person or is a common word.
    """
    pos = F.col("pos")
    tag = (
        F.when(F.exists("places", lambda span: span["pos"] == pos), BEGINS)
        .when(
            F.exists(
                "places", lambda span: (pos - span["pos"]).between(1, span["words"] - 1)
            ),
            CONTINUES,
        )
        .otherwise(OUTSIDE)
    )
    return _train(
        _candidate_words(annotated_posts, gazetteer, tag.alias("label")),
        "clues_and_listing",
    )


def recognise_places(
    model: PipelineModel, texts: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return ``row_id``, ``pos`` and ``words`` for each span whose words all have a place probability above 0.5.

    ``location`` is the span's words joined by spaces, ``confidence`` is their minimum probability, and ``listed``
    flags an exact match with a gazetteer place. Spans never overlap, and each text is scored independently.
    """
    probs = F.col("chances")
    post_window = Window.partitionBy("row_id").orderBy("pos")
    continues_span = (probs[CONTINUES] > probs[BEGINS]) & F.lag("pos").over(
        post_window
    ).eqNullSafe(F.col("pos") - 1)
    spans = (
        _with_probabilities(model, _candidate_words(texts, gazetteer))
        .filter(probs[OUTSIDE] < 0.5)
        .withColumn("opens", ~continues_span)
        .withColumn("mention", F.count_if("opens").over(post_window))
        .groupBy("row_id", "mention")
        .agg(
            F.min("pos").alias("pos"),
            F.count("*").cast("int").alias("words"),
            concat_ordered("word", "pos", " ").alias("location"),
            F.min(1 - probs[OUTSIDE]).alias("confidence"),
        )
        .drop("mention")
    )
    places = gazetteer.filter(F.col("kind").isin(*PLACE_KINDS)).select(
        F.col("alias").alias("location"), "kind"
    )
    joined = join_dimension_table(spans, places, "location", "left", ["row_id", "pos"])
    return joined.select(*spans.columns, F.col("kind").isNotNull().alias("listed"))


def evaluate(predictions: DataFrame, annotated_posts: DataFrame) -> DataFrame:
    """Return one row of exact-match span precision, recall and F1 against the ``places`` in ``annotated_posts``."""
    span_keys = ["row_id", "pos", "words"]
    gold = (
        annotated_posts.select("row_id", F.inline("places"))
        .dropna()
        .distinct()
        .withColumn("marked", F.lit(True))
    )
    predicted = predictions.join(annotated_posts, "row_id", "left_semi").select(
        *span_keys, F.lit(True).alias("recognised")
    )
    true_positives = F.col("right")
    predicted_col = F.col("recognised")
    gold_col = F.col("marked")
    counts = predicted.join(gold, span_keys, "full").agg(
        F.count_if(predicted_col & gold_col).alias("right"),
        F.count(predicted_col).alias("recognised"),
        F.count(gold_col).alias("marked"),
    )
    return counts.withColumns(
        {
            "precision": F.try_divide(true_positives, predicted_col),
            "recall": F.try_divide(true_positives, gold_col),
            "f1": F.try_divide(2 * true_positives, predicted_col + gold_col),
        }
    )


def gazetteer_candidates(
    tagged_words: DataFrame, geocodes: DataFrame, min_occurrences: int = 2
) -> DataFrame:
    """Score each capitalised word outside any gazetteer match by its mean probability of being a place.

    ``geocoded`` indicates whether the word is in ``geocodes``. It is a sanity check and does not affect the score.
    """
    scores = (
        tagged_words.filter(~F.col("listed") & is_capitalised(F.col("word")))
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            F.avg(1 - F.col("chances")[OUTSIDE]).alias("score"),
        )
        .filter(F.col("occurrences") >= min_occurrences)
    )
    joined = scores.join(
        broadcast_if_small(geocodes), F.col("word") == F.col("location"), "left"
    )
    return joined.select(
        "word", "occurrences", F.col("location").isNotNull().alias("geocoded"), "score"
    )


def _label_with_gazetteer(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    match = longest_covering_name()
    tag = F.when(
        match["kind"].isin(*PLACE_KINDS),
        F.when(match["back"] == 0, BEGINS).otherwise(CONTINUES),
    )
    return _candidate_words(
        texts, gazetteer, tag.otherwise(OUTSIDE).alias("label")
    ).drop("clues_and_listing")


def _candidate_words(
    texts: DataFrame, gazetteer: DataFrame, *extra_cols: Column
) -> DataFrame:
    gazetteer_words = gazetteer.select(
        F.explode(F.split("alias", " ")).alias("word"), F.lit(True).alias("name_word")
    )
    is_gazetteer_word = F.col("name_word").isNotNull()
    tokens = (
        explode_words(texts.withColumn("gaps", F.split("text", f"{WORD_CHARACTER}+")))
        .withColumns(
            {
                "gap_before": F.get("gaps", "pos"),
                "gap_after": F.get("gaps", F.col("pos") + 1),
            }
        )
        .drop("gaps")
    )
    flagged_tokens = join_dimension_table(
        tokens, gazetteer_words.distinct(), "word", "left", ["row_id", "pos"]
    )
    candidates = flagged_tokens.filter(
        is_capitalised(F.col("word")) | is_gazetteer_word
    )
    match = longest_covering_name()
    features = _hashed_features()
    all_features = F.array_append(
        features, F.hash(F.lit("listed"), match["kind"], match["back"])
    ).alias("clues_and_listing")
    return with_covering_names(candidates, gazetteer, only=is_gazetteer_word).select(
        "row_id",
        "pos",
        "word",
        match.isNotNull().alias("listed"),
        features.alias("clues"),
        all_features,
        *extra_cols,
    )


def _with_probabilities(model: PipelineModel, words: DataFrame) -> DataFrame:
    """Compute the probabilities of ``model.transform`` in Arrow batches, without building three vectors per word."""
    hashing_tf, classifier = model.stages
    weights = classifier.coefficientMatrix.toArray()
    intercepts = classifier.interceptVector.toArray()

    def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in filter(len, batches):
            indices = batch.flatten().to_numpy().reshape(len(batch), -1).T
            logits = weights.take(indices, axis=1).sum(axis=1) + intercepts[:, None]
            exp_logits = np.exp(logits - logits.max(axis=0))
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(TAGS)
            yield pa.ListArray.from_arrays(
                offsets, (exp_logits / exp_logits.sum(axis=0)).T.ravel()
            )

    input_col = hashing_tf.getInputCol()
    num_buckets = hashing_tf.getNumFeatures()
    features_per_word = len(_feature_values()) + (input_col == "clues_and_listing")
    # For numeric input, F.hash produces the same hash as HashingTF.
    feature_indices = F.array(
        *(
            F.pmod(F.hash(F.col(input_col)[i]), F.lit(num_buckets))
            for i in range(features_per_word)
        )
    )
    # Mark the UDF as nondeterministic so that the optimizer doesn't evaluate it again for a filter on its result.
    probs = F.arrow_udf(predict_probabilities, "array<double>").asNondeterministic()(
        feature_indices
    )
    return words.select("row_id", "pos", "word", "listed", probs.alias("chances"))


def _train(examples: DataFrame, input_col: str) -> PipelineModel:
    """Fit a logistic regression of ``label`` on ``input_col``. Examples are deduplicated and weighted by count."""
    # Add one featureless example per tag so that the model is still defined when a tag is absent from the archive.
    priors = create_literal_df(
        examples.sparkSession,
        [(tag, []) for tag in TAGS],
        "label int, clues array<int>",
    )
    weighted = materialize(
        examples.select("label", input_col)
        .union(priors)
        .groupBy("label", input_col)
        .count()
    )
    return Pipeline(
        stages=[
            HashingTF(inputCol=input_col, outputCol="features", numFeatures=FEATURES),
            LogisticRegression(
                weightCol="count",
                maxIter=ITERATIONS,
                regParam=PENALTY,
                standardization=False,
            ),
        ]
    ).fit(weighted)


def _hashed_features() -> Column:
    return F.array(
        *(F.hash(F.lit(name), *values) for name, values in _feature_values().items())
    )


def _feature_values() -> dict[str, list[Column]]:
    """Return a word's feature expressions: its suffix, context words, word shapes and adjacent separators."""

    def context_word(offset: int) -> Column:
        return F.lower(word_at(offset))

    def word_shape(offset: int) -> Column:
        word = word_at(offset)
        capitalised_shape = (
            F.when(F.length(word) == 1, "X")
            .when(word == F.upper(word), "XX")
            .otherwise("Xx")
        )
        return (
            F.when(word.isNull(), "-")
            .when(is_capitalised(word), capitalised_shape)
            .otherwise("x")
        )

    def separator_type(side: str) -> Column:
        return F.when(F.col(f"gap_{side}") == " ", "space").otherwise("break")

    return {
        "before": [context_word(-1), separator_type("before")],
        "after": [separator_type("after"), context_word(1)],
        "two before": [context_word(-2), word_shape(-1), separator_type("before")],
        "ending": [F.substring("word", -3, 3)],
        "left": [
            word_shape(-2),
            word_shape(-1),
            separator_type("before"),
            word_shape(0),
        ],
        "right": [
            separator_type("before"),
            word_shape(0),
            separator_type("after"),
            word_shape(1),
        ],
    }
