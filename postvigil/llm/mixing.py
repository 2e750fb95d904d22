"""Resample a corpus to target proportions of source, language and topic by iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of labels. Raking scales the cells' token weights to each
dimension's targets in turn until all targets are met. Each document is then sampled with its cell's weight.
Fitting shuffles only the aggregated cells, so it is unaffected by skew, such as a source with a third of all documents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postvigil.functions.columns import column_named, zero_if_null
from postvigil.llm.sampling import uniform
from postvigil.operators.groups import lookup_join
from postvigil.sources.scratch import Scratch

# Per dimension, either a relative weight for each label, or an exponent applied to the labels' token counts.
# An exponent of 1 preserves the existing proportions, and 0 makes them uniform.
Targets = Mapping[str, Mapping[str | None, float] | float]

DEFAULT_TARGETS: Targets = {"source": 0.5, "lang": 0.7, "topic": 0.9}
TOKEN_SHARE = 0.5

_SWEEPS_PER_BATCH = 3


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zero_if_null(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def compute_mixture(
    docs: DataFrame,
    targets: Targets = DEFAULT_TARGETS,
    token_share: float = TOKEN_SHARE,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's raked ``weight`` and its number of ``copies`` in the mixture.

    In expectation, the copies contain ``token_share`` of all ``tokens`` (words by default) and meet the ``targets``.
    A weight up to 1 is the probability of sampling one copy. A label with too little text for its target gets weights
    above 1 and is upsampled. The random draw depends only on ``doc_id`` and ``seed``, so duplicate rows share it.

    Null is treated as a regular label, and null texts have no tokens. Labels missing from explicit target weights, and
    label combinations without tokens, get weight 0. See :func:`rake` for ``target_error``.
    """
    tokens = word_count(F.col("text")) if tokens is None else zero_if_null(tokens)
    labels = [
        column_named(dim).cast("string").alias(f"label{i}")
        for i, dim in enumerate(targets)
    ]
    cells = docs.groupBy(*labels).agg(F.sum(tokens).alias("tokens"))
    weights = rake(
        cells,
        {f"label{i}": target for i, target in enumerate(targets.values())},
        token_share,
    )
    weights = weights.select(
        F.to_json(F.struct(*cells.columns[:-1])).alias("cell"), "weight", "target_error"
    )

    keyed_df = docs.select(
        F.to_json(F.struct(*labels)).alias("cell"), "doc_id", F.struct("*").alias("row")
    )
    weighted_df = lookup_join(keyed_df, weights, ["cell"], ["doc_id"]).fillna(
        {"weight": 0.0, "target_error": 0.0}
    )
    copies = F.floor(F.col("weight") + uniform("doc_id", F.lit(seed))).cast("int")
    row = F.col("row").withField("weight", F.col("weight")).withField("copies", copies)
    return weighted_df.select(
        row.withField("target_error", F.col("target_error")).alias("row")
    ).select("row.*")


def rake(
    cells: DataFrame,
    targets: Targets,
    token_share: float = 1.0,
    tolerance: float = 1e-4,
    max_sweeps: int = 60,
) -> DataFrame:
    """Return the ``cells`` with positive ``tokens``, adding the ``weight`` that scales them to meet all ``targets``.

    Target labels absent from the cells are ignored. If the targets cannot all be met at once, raking stops when the
    weights converge or after ``max_sweeps``, with the last dimension's targets satisfied. A cell's ``target_error``
    is the largest relative error between any of its labels' totals and that label's target.
    """
    if not targets or token_share < 0:
        raise ValueError(
            "Raking needs at least one dimension, and a token share that is not negative"
        )
    windows = {dim: Window.partitionBy(dim) for dim in targets}
    label_tokens = {
        dim: F.sum("tokens").over(window) for dim, window in windows.items()
    }
    initial_df = cells.filter(F.col("tokens") > 0).withColumns(
        {
            **{
                f"target_{dim}": _target_weight(F.col(dim), label_tokens[dim], target)
                for dim, target in targets.items()
            },
            **{f"part_{dim}": F.col("tokens") / label_tokens[dim] for dim in targets},
            "weight": F.lit(1.0),
        }
    )
    with Scratch(cells.sparkSession) as scratch:
        sums = {
            f"sum_{dim}": F.sum(F.col(f"target_{dim}") * F.col(f"part_{dim}"))
            for dim in targets
        }
        current_df, totals = scratch.store_and_measure(
            initial_df, tokens=F.sum("tokens"), **sums
        )
        token_budget = token_share * (totals["tokens"] or 0)
        expected = {
            dim: F.col(f"target_{dim}") * (token_budget / (totals[f"sum_{dim}"] or 1))
            for dim in targets
        }
        actual = {
            dim: F.sum(F.col("weight") * F.col("tokens")).over(window)
            for dim, window in windows.items()
        }
        for _ in range(0, max_sweeps, _SWEEPS_PER_BATCH):
            updated_df = current_df
            for _ in range(_SWEEPS_PER_BATCH):
                updated_df = updated_df.withColumn("before", F.col("weight"))
                for dim in targets:
                    factor = zero_if_null(F.try_divide(expected[dim], actual[dim]))
                    updated_df = updated_df.withColumn(
                        "weight", F.col("weight") * factor
                    )
            token_delta = F.sum(
                F.abs(F.col("weight") - F.col("before")) * F.col("tokens")
            )
            updated_df, metrics = scratch.store_and_measure(
                updated_df, moved=token_delta
            )
            scratch.release(current_df)
            current_df = updated_df
            if (metrics["moved"] or 0) <= tolerance * token_budget:
                break
        error = F.greatest(
            F.lit(0.0),
            *(F.abs(F.try_divide(actual[dim], expected[dim]) - 1) for dim in targets),
        )
        return scratch.keep(
            scratch.store(
                current_df.select(*cells.columns, "weight", error.alias("target_error"))
            )
        )


def _target_weight(
    label: Column, tokens: Column, target: Mapping[str | None, float] | float
) -> Column:
    if not isinstance(target, Mapping):
        return F.pow(tokens, target)
    if any(weight < 0 for weight in target.values()):
        raise ValueError("Target weights must not be negative")
    return F.coalesce(
        *(
            F.when(label.eqNullSafe(name), float(weight))
            for name, weight in target.items()
        ),
        F.lit(0.0),
    )
