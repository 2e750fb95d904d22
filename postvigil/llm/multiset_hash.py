"""Incremental document fingerprints, based on a homomorphic hash of the multiset of paragraphs.

Each paragraph (non-empty line) is hashed to a vector of 32-bit lanes, and a text's fingerprint is the sum of those
vectors modulo 2**32. The fingerprint therefore depends on how often each paragraph occurs but not on their order, and
it can be updated after an edit without reading the rest of the text.

The dense lanes hold the paragraph's SHA-512 and are used to test equality. The sketch lanes form a count sketch: each
word shingle adds +1 or -1 to the lane it hashes to. The dot product of two sketches estimates how many shingles the
texts share, equally well for one paragraph and for a million (Charikar, Chen and Farach-Colton, 2002).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions.columns import histogram, let
from postvigil.functions.text import empty_if_null

DENSE_LANES = 16
SKETCH_LANES = 128
SHINGLE_WORDS = 5
LANES = DENSE_LANES + SKETCH_LANES
MODULUS, _HEX_DIGITS = 1 << 32, 8


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of ``text``. It is all zeros if the text is null or contains only line breaks."""
    return insert(F.array_repeat(F.lit(0).cast("long"), LANES), text)


def insert(lanes: Column, text: Column) -> Column:
    """Add the paragraphs of ``text`` to the fingerprint ``lanes``."""
    return _add_paragraphs(lanes, text, 1)


def delete(lanes: Column, text: Column) -> Column:
    """Remove the paragraphs of ``text`` from the fingerprint ``lanes``."""
    return _add_paragraphs(lanes, text, -1)


def update_fingerprint(
    lanes: Column, prefix: Column, removed: Column, inserted: Column, suffix: Column
) -> Column:
    """Update ``lanes`` for an edit that replaces ``removed`` with ``inserted`` between ``prefix`` and ``suffix``.

    Only the paragraphs affected by the edit are hashed. Null text is treated as empty.
    """
    head = F.substring_index(prefix, "\n", -1)
    tail = F.substring_index(suffix, "\n", 1)
    return insert(
        delete(lanes, F.concat_ws("", head, removed, tail)),
        F.concat_ws("", head, inserted, tail),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles: 1 for equal fingerprints, and never below 0.

    The standard error is about 0.05 or less, regardless of text length.
    """

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def compute_similarity(pair: Column) -> Column:
        dot_product = array_sum(F.zip_with(pair[0], pair[1], lambda a, b: a * b))
        sq_distance = array_sum(
            F.zip_with(pair[0], pair[1], lambda a, b: (a - b) * (a - b))
        )
        return 1 - 1 / (
            1
            + F.coalesce(
                F.try_divide(F.greatest(dot_product, F.lit(0.0)), sq_distance),
                F.lit(math.inf),
            )
        )

    def to_signed(lane: Column) -> Column:
        return ((lane + MODULUS // 2) % MODULUS - MODULUS // 2).cast("double")

    sketches = (
        F.transform(F.slice(lanes, DENSE_LANES + 1, SKETCH_LANES), to_signed)
        for lanes in (left, right)
    )
    return let(F.array(*sketches), compute_similarity)


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(lanes, lambda lane: F.lpad(F.hex(lane), _HEX_DIGITS, "0")), ""
        )
    )


def from_hex(hex_string: Column, num_lanes: int = LANES) -> Column:
    """Decode a hex string into lanes. This is the inverse of :func:`to_hex`."""
    starts = F.sequence(F.lit(1), F.lit(num_lanes * _HEX_DIGITS), F.lit(_HEX_DIGITS))

    def parse_lanes(digits: Column) -> Column:
        return F.transform(
            starts,
            lambda start: F.conv(digits.substr(start, F.lit(_HEX_DIGITS)), 16, 10).cast(
                "long"
            ),
        )

    return let(hex_string, parse_lanes)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` of each full text, without a shuffle. Identical texts get identical fingerprints."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def combine(fingerprints_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Group by ``keys`` and compute the ``fingerprint`` of all paragraphs in each group. Empty input returns no rows.

    Two copies of a corpus give the same result however their paragraphs are ordered or split into documents and files.
    """
    sums = [
        F.sum(F.col("fingerprint")[lane].cast("decimal(10,0)")) for lane in range(LANES)
    ]
    lanes = F.array(*((total % MODULUS).cast("long") for total in sums)).alias(
        "fingerprint"
    )
    return (
        fingerprints_df.groupBy(*keys)
        .agg(lanes)
        .filter(F.col("fingerprint")[0].isNotNull())
    )


def _add_paragraphs(lanes: Column, text: Column, sign: int) -> Column:
    paragraphs = F.array_remove(F.split(empty_if_null(text), "\n"), "")
    deltas = let(
        paragraphs, lambda paras: F.concat(_dense_sum(paras), _sketch_sum(paras))
    )
    return F.zip_with(
        lanes, deltas, lambda lane, delta: F.pmod(lane + delta * sign, MODULUS)
    )


def _dense_sum(paragraphs: Column) -> Column:
    def add_hash(acc: Column, paragraph: Column) -> Column:
        return F.zip_with(
            acc,
            from_hex(F.sha2(paragraph, 512), DENSE_LANES),
            lambda lane, delta: lane + delta,
        )

    return F.aggregate(
        paragraphs, F.array_repeat(F.lit(0).cast("long"), DENSE_LANES), add_hash
    )


def _sketch_sum(paragraphs: Column) -> Column:
    """Build the count sketch of all shingles. A paragraph shorter than a shingle counts as one shingle."""

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            shingle = F.array_join(F.slice(words, start, SHINGLE_WORDS), " ")
            return F.pmod(F.xxhash64(shingle), 2 * SKETCH_LANES).cast("int")

        return F.transform(
            F.sequence(
                F.lit(1), F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1))
            ),
            hash_at,
        )

    def to_signed_counts(counts: Column) -> Column:
        return F.transform(
            F.slice(counts, 1, SKETCH_LANES),
            lambda count, lane: count - counts[lane + SKETCH_LANES],
        )

    hashes = F.transform(
        paragraphs,
        lambda paragraph: let(
            F.array_remove(F.split(paragraph, " "), ""), hash_shingles
        ),
    )
    return let(histogram(F.flatten(hashes), 2 * SKETCH_LANES), to_signed_counts)
