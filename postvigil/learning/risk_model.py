"""Risk level classifier trained on human labels.

The model is naive Bayes over binary bag-of-words features. It trains in a single counting pass and is robust
to small, noisy label sets. Its probabilities rank posts well, but are poorly calibrated and tend toward 0 and 1.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import index_of_max
from postvigil.functions.labels import RISK_LEVELS
from postvigil.functions.text import words
from postvigil.operators.risk import build_confusion_matrix
from postvigil.operators.sizing import cached, create_literal_df

# Feature hashing bounds the model size without dropping any word from the vocabulary.
NUM_FEATURES = 1 << 18
PROBABILITY_COLUMNS = ("p_high", "p_moderate", "p_low")


def train(labelled_df: DataFrame) -> PipelineModel:
    """Fit the model on the ``text`` and ``label`` columns."""
    levels = F.lit(list(RISK_LEVELS))
    # One placeholder example per level keeps the model defined when a level is missing from the labels.
    placeholder_df = create_literal_df(
        labelled_df.sparkSession,
        [("_", level) for level in RISK_LEVELS],
        "text string, label string",
    )
    training_df = _with_tokens(
        labelled_df.select("text", "label").union(placeholder_df)
    ).select("tokens", (F.array_position(levels, F.col("label")) - 1.0).alias("level"))
    vectorizer = CountVectorizer(
        inputCol="tokens",
        outputCol="features",
        binary=True,
        minDF=len(RISK_LEVELS),
        vocabSize=NUM_FEATURES,
    )
    with cached(training_df):
        return Pipeline(stages=[vectorizer, NaiveBayes(labelCol="level")]).fit(
            training_df
        )


def predict(model: PipelineModel, texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``predicted_level`` and the probability of each level."""
    passthrough_columns = [column for column in texts_df.columns if column != "text"]
    scored_df = model.transform(_with_tokens(texts_df)).withColumn(
        "chances", vector_to_array(F.col("probability"))
    )
    probabilities = F.col("chances")
    return scored_df.select(
        *passthrough_columns,
        F.lit(list(RISK_LEVELS))[index_of_max(probabilities)].alias("predicted_level"),
        *(
            probabilities[index].alias(name)
            for index, name in enumerate(PROBABILITY_COLUMNS)
        ),
    )


def evaluate(predictions_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per level from the ``label`` and ``predicted_level`` columns."""
    confusion_df = build_confusion_matrix(
        predictions_df.select("label", F.col("predicted_level").alias("risk_level"))
    )
    precision = F.col("share_of_level")
    recall = F.col("share_of_label")
    return confusion_df.filter(F.col("label") == F.col("risk_level")).select(
        "risk_level",
        F.col("posts").alias("correct"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    )


def _with_tokens(texts_df: DataFrame) -> DataFrame:
    tokens = F.transform(
        words(F.lower("text")),
        lambda word: F.pmod(F.hash(word), NUM_FEATURES).cast("string"),
    )
    return texts_df.withColumn("tokens", tokens)
