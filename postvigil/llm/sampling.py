"""Draw a bounded sample of labelled texts for training a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.operators.sizing import collect_small

MAX_LABELS = 1000


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_chars: int
) -> list[dict]:
    """Sample up to ``max_documents`` rows of ``labels`` with their full ``text``, up to ``max_chars`` in total.

    ``labels`` has ``doc_id`` and ``label``. Sampling is deterministic and stratified: each label is drawn equally
    often until it is exhausted, so rare labels are well represented. Null labels, empty texts and texts longer than
    a quarter of ``max_chars`` are excluded.
    """
    labels = labels.dropna(subset=["doc_id", "label"])
    label_counts = collect_small(
        labels.groupBy("label").count(), "The list of labels", MAX_LABELS
    )
    if not label_counts:
        return []
    label_count = F.create_map(
        *(F.lit(value) for row in label_counts for value in row)
    )[F.col("label")]
    candidates = labels.withColumn("turn", uniform("doc_id") * label_count).filter(
        F.col("turn") < max_documents
    )
    sampled_labels = (
        candidates.dropDuplicates(["doc_id", "label"])
        .orderBy("turn", "label")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    texts = texts.filter(F.length("text").between(1, max_chars // 4)).dropDuplicates(
        ["doc_id", "label", "text"]
    )
    cum_chars = F.sum(F.length("text")).over(Window.orderBy("turn", "label", "text"))
    sample = (
        texts.withColumn("so_far", cum_chars)
        .filter(F.col("so_far") <= max_chars)
        .drop("doc_id", "turn")
        .collect()
    )
    return [
        row.asDict(recursive=True)
        for row in sorted(sample, key=lambda row: row.so_far)[:max_documents]
    ]
