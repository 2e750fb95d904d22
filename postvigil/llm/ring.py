"""Pair each document with the next one without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions.columns import literal_array


def with_next(docs: DataFrame, **columns: Column) -> DataFrame:
    """Add each of ``columns``, along with ``next_<name>`` holding its value for the next document by ``doc_id``.

    The last document wraps around to the first, so a single document is paired with itself. Null ids sort first, and
    ties are broken by ``text``. Each value is computed once per document, after the shuffle.
    """
    window = Window.partitionBy("_range").orderBy("_guest", "doc_id", "text")
    lead_cols = {f"next_{name}": F.lead(name).over(window) for name in columns}
    paired_df = (
        _range_partition_with_overlap(docs).withColumns(columns).withColumns(lead_cols)
    )
    return paired_df.filter(~F.col("_guest")).drop("_range", "_guest")


def _range_partition_with_overlap(docs: DataFrame) -> DataFrame:
    """Partition documents into balanced id ranges, copying the first of each to the end of the previous range.

    Copies are flagged as ``_guest``. The quantiles are existing ids and the first is the minimum, so each range
    starts exactly at its quantile.
    """
    num_ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doc_id = F.coalesce("doc_id", F.lit(-(1 << 63)))
    fractions = literal_array((i / num_ranges for i in range(num_ranges)), "double")
    min_id, quantiles = docs.agg(
        F.min(doc_id), F.percentile_approx(doc_id, fractions, 10 * num_ranges)
    ).first()
    lower_bounds = sorted({min_id or 0, *(quantiles or [])})
    starts = literal_array(lower_bounds, "long")

    def bisect_step(index: Column, step: Column) -> Column:
        return F.when(F.get(starts, index + step) <= doc_id, index + step).otherwise(
            index
        )

    steps = literal_array(
        (1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))), "int"
    )
    ranged_df = docs.withColumn("_range", F.aggregate(steps, F.lit(0), bisect_step))
    overlap_flags = F.when(
        F.get(starts, F.col("_range")) == doc_id, F.lit([False, True])
    ).otherwise(F.lit([False]))
    range_id = F.pmod(F.col("_range") - F.col("_guest").cast("int"), len(lower_bounds))
    return (
        ranged_df.withColumn("_guest", F.explode(overlap_flags))
        .withColumn("_range", range_id)
        .repartition("_range")
    )
