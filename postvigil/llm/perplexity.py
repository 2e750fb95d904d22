"""Score each text's likelihood under a hierarchical Pitman-Yor language model trained on the corpus itself.

The model's seating arrangements are drawn by Gibbs sampling, and token probabilities are averaged over the samples
after burn-in. Tokens stay in their blocks, and each block receives the model statistics for its words and bigrams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.llm.arrays import sizes_to_offsets
from postvigil.llm.feeds import Feed
from postvigil.llm.franchise import Franchise, init_franchise, pair_fields, word_fields
from postvigil.llm.parcels import Records, ShufflePass, group_by_bucket, plan_passes
from postvigil.llm.token_blocks import Block, TokenBlocks, build_token_blocks
from postvigil.operators.groups import sum_per_key
from postvigil.sources.scratch import Scratch

BURN_IN, SAMPLES, STRENGTH = 2, 3, 1.0

# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

_SCORING_PASSES = 3
_SUM_COLUMNS = "row_key long, ends long, n_tokens long, n_known long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    training: Column | bool = True,
    burn_in: int = BURN_IN,
    samples: int = SAMPLES,
    strength: float = STRENGTH,
    seed: int = 0,
) -> DataFrame:
    """Train on the rows where ``training`` is true, and add a ``likelihood`` struct to every row.

    Its fields are ``score``, the log10 probability of the full text; ``perplexity``; ``base_score``, the score under
    the unigram baseline; ``n_tokens``, of which ``n_known`` occur in training; and ``train_tokens``. Texts are split
    on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.

    A null or empty text has only the end-of-text token, and texts of any length are read in bounded batches. Duplicate
    rows each count in training and get the same score. Without training rows, every token has probability 1. The result
    depends on ``seed`` but not on partitioning.
    """
    if burn_in < 0 or samples < 1 or strength <= 0:
        raise ValueError(
            "burn_in must not be negative, and samples and strength must be positive"
        )
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    texts = docs.select(
        row_key, F.lit(training).eqNullSafe(True).alias("training"), "text"
    )
    with Scratch(docs.sparkSession) as scratch:
        blocks = build_token_blocks(texts, scratch)
        model, words, pairs = init_franchise(blocks, samples, strength, scratch)
        model, words, pairs = model.sample(
            words, pairs, burn_in + samples, seed, scratch
        )
        scorer = _Scorer(model, blocks.buckets)
        passes = plan_passes(blocks.buckets, _SCORING_PASSES)
        partial_sums = scratch.store(
            *(
                scorer.sums(blocks, words, pairs, shuffle_pass)
                for shuffle_pass in passes
            )
        )
        sums = sum_per_key(scratch.keep(partial_sums), ["row_key"])

    # Duplicate rows share a key and each add one end-of-text token, so dividing by "ends" gives per-row values.
    likelihood = F.struct(
        *(
            (F.col(name) / F.col("ends")).cast("long").alias(name)
            for name in ("n_tokens", "n_known")
        ),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        *(
            (F.col(name) / F.col("ends")).alias(name)
            for name in ("base_score", "score")
        ),
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
    # Compute the join key before the join so that the text is shuffled only if the caller selects it.
    keyed_df = (
        docs.drop("likelihood").alias("docs").select("*", row_key.alias("likelihood"))
    )
    sums = sums.select("row_key", likelihood.alias("record")).alias("sums")
    scored_df = keyed_df.join(sums, F.col("likelihood") == F.col("sums.row_key"))
    return scored_df.select("docs.*", F.col("sums.record").alias("likelihood"))


class _Scorer:
    """Scores token blocks using a model's retained Gibbs samples."""

    def __init__(self, model: Franchise, blocks: int):
        self.model = model
        self.words = Feed(blocks, **word_fields(model.samples))
        self.pairs = Feed(blocks, **pair_fields(model.samples))

    def sums(
        self,
        blocks: TokenBlocks,
        words: DataFrame,
        pairs: DataFrame,
        shuffle_pass: ShufflePass,
    ) -> DataFrame:
        """Sum token counts and scores per ``row_key`` for the blocks in ``shuffle_pass``."""
        word_stats = self.words.publish(
            words, self.model.word_layout.unpack, shuffle_pass
        )
        pair_stats = self.pairs.publish(
            pairs, self.model.pair_layout.unpack, shuffle_pass
        )
        stats_df = word_stats.withColumn("of_pairs", F.lit(False)).union(
            pair_stats.withColumn("of_pairs", F.lit(True))
        )
        cogrouped = blocks.grouped(shuffle_pass).cogroup(
            group_by_bucket(stats_df, blocks.buckets)
        )
        scored_df = cogrouped.applyInArrow(
            lambda rows, stats: self._score(Block(rows), stats), _SUM_COLUMNS
        )
        return sum_per_key(scored_df, ["row_key"])

    def _score(self, block: Block, stats: pa.Table) -> pa.Table:
        model = self.model
        is_pair = stats["of_pairs"].to_numpy()
        words = self.words.read(stats.filter(~is_pair), block.n_words)
        pairs = self.pairs.read(stats.filter(is_pair), len(block.word))
        baseline = (words.count + BASELINE_SMOOTHING) / (
            model.tokens + BASELINE_SMOOTHING * (model.vocabulary + 1)
        )
        pair_metrics = {
            "n_known": np.sign(words.count)[block.word],
            "base_score": np.log10(baseline)[block.word],
            "score": np.log10(self._predict(block, words, pairs)),
        }
        texts = block.texts
        starts = sizes_to_offsets(block.texts.n_tokens)[:-1]
        sums = {
            name: np.add.reduceat(values[block.pair], starts)
            for name, values in pair_metrics.items()
        }
        return pa.table(
            dict(
                row_key=texts.row_key.view(np.int64),
                ends=texts.ends,
                n_tokens=texts.n_tokens,
                **sums,
            )
        )

    def _predict(self, block: Block, words: Records, pairs: Records) -> np.ndarray:
        """Return the probability of each bigram in the block, averaged over the samples.

        For bigrams omitted from the model, the block holds the full customer count.
        """
        model, probability_sum = self.model, 0
        customers = np.maximum(pairs.customers, block.customers)
        all_customers = words.count[block.context]
        for sample in range(model.samples):
            tables = np.maximum(pairs.tables[:, sample], customers > 0)
            all_tables = words.tables[block.context, sample]
            parent_probability = model.root_probability(words, sample)[block.word]
            probability_sum += model.restaurants.predict(
                customers, tables, all_customers, all_tables, parent_probability
            )
        return probability_sum / model.samples
