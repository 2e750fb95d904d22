"""A hierarchical Pitman-Yor bigram model, stored as a Chinese restaurant franchise in two DataFrames.

Each word has a restaurant, whose customers are the words that follow it. Every table in those restaurants is a
customer of their shared parent, the root, whose base distribution is uniform over the vocabulary plus one unknown
word. A Gibbs sweep resamples the seating of all dishes in the word restaurants in parallel, then that of the root.

Nothing is pruned, so the model grows with the corpus and stays distributed. Each DataFrame has one serialized payload
(``parcel``) per bucket:

* ``words`` holds every word in the training texts. ``count`` and ``tables`` are the customer and table counts of its
  own restaurant; ``root_customers`` and ``root_tables`` are its counts as a dish of the root.
* ``pairs`` holds ``customers`` and ``tables`` for each bigram. A bigram seen once occupies exactly one table in every
  seating, so it is stored only if a second corpus block needs to look it up.

Fields that depend on the seating are lists with one value per retained sweep, most recent last.

Both DataFrames identify a word by a compact id: the leading bits of its hash, plus its rank among the words with that
prefix. Ids are unique, compress to about three bytes, and are independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import zero_if_null
from postvigil.llm.arrays import RowGroups, hash_bucket, scramble
from postvigil.llm.feeds import RETURN_ADDRESS, Feed, pack_readers, return_address
from postvigil.llm.parcels import (
    PARCEL_COLUMNS,
    RecordLayout,
    Records,
    ShuffleRoute,
    ShufflePass,
    required_buckets,
    group_by_bucket,
    iter_rows,
    repartition_by_bucket,
    plan_passes,
)
from postvigil.llm.seating import PitmanYor
from postvigil.llm.token_blocks import VOCABULARY_LAYOUT, Block, TokenBlocks
from postvigil.sources.scratch import Scratch

_SEATING_FIELDS = ("tables", "root_customers", "root_tables")
_TABLE_COLUMNS = f"{PARCEL_COLUMNS}, readers binary"
_LEADING_BITS, _RANK_BITS = 24, 32

# Each bigram counting pass rereads all blocks.
_COUNTING_PASSES = 3


def init_franchise(
    blocks: TokenBlocks, n_samples: int, strength: float, scratch: Scratch
) -> tuple[Franchise, DataFrame, DataFrame]:
    """Build the initial franchise, ``words`` and ``pairs`` from the training texts, with one table per customer.

    The ``readers`` of both DataFrames are the blocks. The blocks' vocabularies are released.
    """
    n_shards = required_buckets(blocks.n_words)
    n_buckets = required_buckets(blocks.n_tokens)
    words, totals = _store_with_totals(
        _count_words(blocks, n_shards, n_samples), scratch
    )
    scratch.release(blocks.vocabularies)
    passes = plan_passes(n_buckets, _COUNTING_PASSES)
    pairs = scratch.store(
        *(
            _count_pairs(blocks, words, n_buckets, n_samples, shuffle_pass)
            for shuffle_pass in passes
        )
    )
    pair_totals = pairs.agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in ("once", "twice"))
    ).first()
    franchise = Franchise(
        shelves=n_shards,
        buckets=n_buckets,
        tokens=totals["tokens"],
        vocabulary=totals["vocabulary"],
        restaurants=PitmanYor.from_counts(
            pair_totals["once"], pair_totals["twice"], strength
        ),
        root=PitmanYor.from_counts(totals["once"], totals["twice"], strength),
        root_customers=[totals["tokens"]] * n_samples,
        root_tables=[totals["vocabulary"]] * n_samples,
    )
    return franchise, words, pairs


def word_fields(n_samples: int) -> dict[str, str]:
    """Return the names and dtypes of the per-word statistics."""
    return {"count": "i8", **dict.fromkeys(_SEATING_FIELDS, f"({n_samples},)i8")}


def pair_fields(n_samples: int) -> dict[str, str]:
    """Return the names and dtypes of the per-bigram statistics."""
    return {"customers": "i8", "tables": f"({n_samples},)i8"}


@dataclass(frozen=True)
class Franchise:
    """Global model parameters needed by every task, and the operations on the model's DataFrames.

    ``shelves`` is the number of shards in ``words``, and ``buckets`` the number of buckets in ``pairs``.
    """

    shelves: int
    buckets: int
    tokens: int
    vocabulary: int
    restaurants: PitmanYor
    root: PitmanYor
    root_customers: list[int]
    root_tables: list[int]

    @property
    def samples(self) -> int:
        """Number of retained seating samples."""
        return len(self.root_tables)

    @property
    def word_layout(self) -> RecordLayout:
        """Record layout of the ``words`` payloads."""
        return _word_layout(self.samples)

    @property
    def pair_layout(self) -> RecordLayout:
        """Record layout of the ``pairs`` payloads."""
        return _pair_layout(self.samples)

    def root_probability(self, words: Records, sample: int) -> np.ndarray:
        """Return the root's predictive probability for each record in ``words``."""
        counts = words.root_customers[:, sample], words.root_tables[:, sample]
        return self.root.predict(
            *counts,
            self.root_customers[sample],
            self.root_tables[sample],
            1 / (self.vocabulary + 1),
        )

    def sample(
        self,
        words: DataFrame,
        pairs: DataFrame,
        sweeps: int,
        seed: int,
        scratch: Scratch,
    ) -> tuple[Franchise, DataFrame, DataFrame]:
        """Run Gibbs sweeps and return the updated franchise, ``words`` and ``pairs``.

        The new DataFrames inherit ``readers`` from the inputs, which are released.
        """
        model, sampled_words = self._reseat_root(pairs, words, seed << 16, scratch)
        sampled_pairs = pairs.select("bucket", "parcel")
        for sweep in range(1, sweeps + 1):
            superseded = sampled_words, sampled_pairs
            sampled_pairs = scratch.store(
                model._reseat_pairs(sampled_pairs, sampled_words, seed << 16 | sweep)
            )
            model, sampled_words = model._reseat_root(
                sampled_pairs, sampled_words, seed << 16 | sweep, scratch
            )
            scratch.release(*superseded)
        words = _attach_readers(sampled_words, words, self.shelves, scratch)
        return (
            model,
            words,
            _attach_readers(sampled_pairs, pairs, self.buckets, scratch),
        )

    def _reseat_pairs(self, pairs: DataFrame, words: DataFrame, seed: int) -> DataFrame:
        """Resample every word restaurant's seating in ``pairs``, whose buckets are the readers of ``words``."""
        feed = Feed(
            self.buckets, tables="i8", root_customers="(1,)i8", root_tables="(1,)i8"
        )

        def unpack_latest_sample(payload: bytes) -> Records:
            stats = self.word_layout.unpack(payload)
            return Records(
                tables=stats.tables[:, -1],
                root_customers=stats.root_customers[:, -1:],
                root_tables=stats.root_tables[:, -1:],
            )

        def resample_bucket(rows: pa.Table, responses: pa.Table) -> pa.Table:
            stats = self.pair_layout.unpack(rows)
            word_ids, context, word = _vocabulary(stats)
            word_stats = feed.read(responses, len(word_ids))
            other_tables = word_stats.tables[context] - stats.tables[:, -1]
            parent_prob = self.root_probability(word_stats, -1)[word]
            new_tables = self.restaurants.reseat(
                stats.customers,
                other_tables,
                parent_prob,
                scramble(stats.context, stats.word, seed),
            )
            stats.tables = np.c_[stats.tables[:, 1:], new_tables]
            return _bucket_row(
                rows["bucket"][0], parcel=self.pair_layout.pack(**vars(stats))
            )

        responses = group_by_bucket(
            feed.publish(words, unpack_latest_sample), self.buckets
        )
        return (
            group_by_bucket(pairs, self.buckets)
            .cogroup(responses)
            .applyInArrow(resample_bucket, PARCEL_COLUMNS)
        )

    def _reseat_root(
        self, pairs: DataFrame, words: DataFrame, seed: int, scratch: Scratch
    ) -> tuple[Franchise, DataFrame]:
        """Resample the root's seating with the latest tables of ``pairs`` as customers, and store the new ``words``.

        A bucket that sends counts for a word is registered as its reader, so the next sweep needs no requests.
        """
        route = ShuffleRoute(
            self.shelves, word="i8", as_context="i8", as_dish="i8", **RETURN_ADDRESS
        )

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Emit the number of customers who joined an existing table, for each word as context and as dish."""
            for row in iter_rows(batches):
                stats = self.pair_layout.unpack(row["parcel"])
                (word_ids, *pair_indices), extra_customers = (
                    _vocabulary(stats),
                    stats.customers - stats.tables[:, -1],
                )
                as_context, as_dish = (
                    np.bincount(idx, extra_customers, len(word_ids))
                    for idx in pair_indices
                )
                address = return_address(row["bucket"], np.arange(len(word_ids)))
                shard_ids = _range_partition(word_ids >> _RANK_BITS, self.shelves)
                payloads = route.send(
                    shard_ids,
                    word=word_ids,
                    as_context=as_context,
                    as_dish=as_dish,
                    **address,
                )
                yield from payloads.to_batches()

        def resample_shard(rows: pa.Table, payloads: pa.Table) -> pa.Table:
            stats = self.word_layout.unpack(rows)
            partials = route.unpack(payloads)
            word_idx = np.searchsorted(stats.word, partials.word)
            tables, customers = (
                stats.count
                - np.bincount(word_idx, extra_customers, len(stats.word)).astype(
                    np.int64
                )
                for extra_customers in (partials.as_context, partials.as_dish)
            )
            other_tables = self.root_tables[-1] - stats.root_tables[:, -1]
            uniform = np.full(len(stats.word), 1 / (self.vocabulary + 1))
            new_tables = self.root.reseat(
                customers, other_tables, uniform, scramble(stats.word, seed)
            )
            for name, latest in zip(_SEATING_FIELDS, (tables, customers, new_tables)):
                setattr(stats, name, np.c_[getattr(stats, name)[:, 1:], latest])
            return _bucket_row(
                rows["bucket"][0],
                parcel=self.word_layout.pack(**vars(stats)),
                readers=pack_readers(
                    partials, word_idx, np.ones(len(stats.word), bool)
                ),
                root_customers=customers.sum(),
                root_tables=new_tables.sum(),
            )

        shuffled = route.delivered(
            pairs.select("bucket", "parcel").mapInArrow(
                emit_partial_counts, PARCEL_COLUMNS
            )
        )
        cogrouped = group_by_bucket(
            words.select("bucket", "parcel"), self.shelves
        ).cogroup(group_by_bucket(shuffled, self.shelves))
        schema = f"{_TABLE_COLUMNS}, root_customers long, root_tables long"
        resampled, totals = _store_with_totals(
            cogrouped.applyInArrow(resample_shard, schema), scratch
        )
        return (
            replace(
                self,
                **{
                    name: [*getattr(self, name)[1:], total]
                    for name, total in totals.items()
                },
            ),
            resampled,
        )


def _count_words(blocks: TokenBlocks, n_shards: int, n_samples: int) -> DataFrame:
    """Return each shard's sorted words, readers, token count, vocabulary size and number seen once and twice."""
    route = ShuffleRoute(n_shards, word="u8", count="i4", **RETURN_ADDRESS)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            vocab = VOCABULARY_LAYOUT.unpack(row["vocabulary"])
            address = return_address(row["bucket"], np.arange(len(vocab.word)))
            yield from route.send(
                _range_partition(_leading_bits(vocab.word), n_shards),
                **vars(vocab),
                **address,
            ).to_batches()

    def merge_counts(key: tuple, payloads: pa.Table) -> pa.Table:
        partials = route.unpack(payloads)
        word_idx, hashes = pd.factorize(partials.word, sort=True)
        totals = np.bincount(word_idx, partials.count).astype(np.int64)
        in_training = totals > 0
        counts = totals[in_training]
        seating = dict(
            zip(
                _SEATING_FIELDS,
                np.repeat([counts, counts, np.ones_like(counts)], n_samples, axis=1),
            )
        )
        return _bucket_row(
            key[0],
            parcel=_word_layout(n_samples).pack(
                word=_word_ids(hashes[in_training]), count=counts, **seating
            ),
            readers=pack_readers(partials, word_idx, in_training),
            tokens=counts.sum(),
            vocabulary=len(counts),
            once=(counts == 1).sum(),
            twice=(counts == 2).sum(),
        )

    shuffled = route.delivered(
        blocks.vocabularies.mapInArrow(emit_partial_counts, PARCEL_COLUMNS)
    )
    schema = f"{_TABLE_COLUMNS}, tokens long, vocabulary long, once long, twice long"
    return group_by_bucket(shuffled, n_shards).applyInArrow(merge_counts, schema)


def _count_pairs(
    blocks: TokenBlocks,
    words: DataFrame,
    n_buckets: int,
    n_samples: int,
    shuffle_pass: ShufflePass,
) -> DataFrame:
    """Return the bigrams, readers and number seen ``once`` and ``twice`` for each bucket in ``shuffle_pass``."""
    id_feed = Feed(blocks.buckets, word="i8")
    route = ShuffleRoute(
        n_buckets, context="i8", word="i8", customers="i4", **RETURN_ADDRESS
    )

    def emit_partial_counts(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(rows)
        word_ids = id_feed.read(responses, block.n_words).word
        # A word absent from the training texts has no id, and its bigrams have no customers in any block.
        pair_idx = np.flatnonzero(
            (word_ids > 0)[block.context] & (word_ids > 0)[block.word]
        )
        bucket_ids = hash_bucket(
            n_buckets, word_ids[block.context[pair_idx]], word_ids[block.word[pair_idx]]
        )
        selected = np.flatnonzero(shuffle_pass.has(bucket_ids))
        pair_idx = pair_idx[selected]
        pair_keys = {
            "context": word_ids[block.context[pair_idx]],
            "word": word_ids[block.word[pair_idx]],
        }
        address = return_address(block.bucket, pair_idx)
        return route.send(
            bucket_ids[selected],
            **pair_keys,
            customers=block.customers[pair_idx],
            **address,
        )

    def merge_counts(key: tuple, payloads: pa.Table) -> pa.Table:
        partials = route.unpack(payloads)
        groups = RowGroups(partials.context, partials.word)
        counts = groups.reduce(np.add, partials.customers.astype(np.int64))
        keep = (counts > 1) | (counts == 1) & (groups.sizes > 1)
        pair_keys = {
            "context": partials.context[groups.firsts[keep]],
            "word": partials.word[groups.firsts[keep]],
        }
        return _bucket_row(
            key[0],
            parcel=_pair_layout(n_samples).pack(
                **pair_keys,
                customers=counts[keep],
                tables=np.repeat(counts[keep], n_samples),
            ),
            readers=pack_readers(partials, groups.numbers(), keep),
            once=(counts == 1).sum(),
            twice=(counts == 2).sum(),
        )

    grouped_ids = group_by_bucket(
        id_feed.publish(words, _word_layout(n_samples).unpack), blocks.buckets
    )
    shuffled = route.delivered(
        blocks.grouped()
        .cogroup(grouped_ids)
        .applyInArrow(emit_partial_counts, PARCEL_COLUMNS)
    )
    return group_by_bucket(shuffled, n_buckets).applyInArrow(
        merge_counts, f"{_TABLE_COLUMNS}, once long, twice long"
    )


def _attach_readers(
    sampled_df: DataFrame, initial_df: DataFrame, n_buckets: int, scratch: Scratch
) -> DataFrame:
    readers = repartition_by_bucket(initial_df.select("bucket", "readers"), n_buckets)
    joined = scratch.store(
        repartition_by_bucket(sampled_df.select("bucket", "parcel"), n_buckets).join(
            readers.hint("merge"), "bucket"
        )
    )
    scratch.release(sampled_df, initial_df)
    return joined


def _word_layout(n_samples: int) -> RecordLayout:
    return RecordLayout(word="i8", **word_fields(n_samples))


def _pair_layout(n_samples: int) -> RecordLayout:
    return RecordLayout(context="i8", word="i8", **pair_fields(n_samples))


def _leading_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _LEADING_BITS)).view(np.int64)


def _word_ids(hashes: np.ndarray) -> np.ndarray:
    """Assign positive, ascending ids to a shard's sorted ``hashes``."""
    prefixes = _leading_bits(hashes)
    ranks = np.arange(1, len(hashes) + 1) - np.searchsorted(prefixes, prefixes)
    return prefixes << _RANK_BITS | ranks


def _range_partition(prefixes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hash ``prefixes``, so each shard receives a contiguous slice of the sorted words."""
    return prefixes * n_shards >> _LEADING_BITS


def _bucket_row(bucket: pa.Scalar, **columns: bytes | int) -> pa.Table:
    return pa.Table.from_pylist([{"bucket": bucket.as_py(), **columns}])


def _store_with_totals(
    df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` and return it with the sum of each metric column."""
    metric_cols = df.drop("bucket", "parcel", "readers").columns
    return scratch.store_and_measure(
        df, **{name: zero_if_null(F.sum(name)) for name in metric_cols}
    )


def _vocabulary(pairs: Records) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct word ids in ``pairs``, and the indices of each bigram's context and word in them."""
    word_ids, inverse = np.unique(np.r_[pairs.context, pairs.word], return_inverse=True)
    return word_ids, inverse[: len(pairs.word)], inverse[len(pairs.word) :]
