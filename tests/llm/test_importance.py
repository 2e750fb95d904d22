"""Test importance resampling against a pure Python reference, and the table-driven CRC against zlib."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postvigil.llm import byte_words, importance, queries
from postvigil.llm.importance import HashedNgrams
from postvigil.llm.span_crc import BLOCK_BYTES, crc32_of_spans
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    reference_tokenize,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import read_table, collect_sorted_tuples


def reference_buckets(text, max_n=1, num_buckets=10_000):
    words = reference_tokenize(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def reference_sample(docs, target, percent=10, max_n=1, num_buckets=10_000):
    features = [reference_buckets(text, max_n, num_buckets) for _, text in docs]
    source_counts = Counter(
        bucket for doc_buckets in features for bucket in doc_buckets
    )
    target_counts = Counter(
        bucket
        for text in target
        for bucket in reference_buckets(text, max_n, num_buckets)
    )
    ratios = {
        b: (target_counts[b] + 1)
        * (source_counts.total() + num_buckets)
        / ((source_counts[b] + 1) * (target_counts.total() + num_buckets))
        for b in source_counts
    }
    rows = []
    for (doc_id, text), doc_buckets in zip(docs, features):
        log_weight = sum(
            math.floor(1000 * math.log(ratios[bucket])) for bucket in doc_buckets
        )
        uniform = (
            int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else log_weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        rows.append([doc_id, len(doc_buckets), log_weight, score, None])
    eligible = [
        row
        for row, (_, text) in zip(rows, docs)
        if row[0] is not None and len(reference_tokenize(text)) >= 20
    ]
    sampled = sorted(eligible, key=lambda row: (-row[3], row[0]))[
        : len(eligible) * percent // 100
    ]
    for rank, row in enumerate(sampled, 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def test_span_crc_matches_zlib_across_block_boundaries():
    data = np.random.default_rng(1).integers(0, 256, 1_100_000, np.uint8)
    lengths = np.r_[1 : 5 * BLOCK_BYTES, 4095, 4096, 4097, 1_000_003]
    starts = np.arange(len(lengths)) * 7
    expected = [
        zlib.crc32(data[start : start + length].tobytes())
        for start, length in zip(starts, lengths)
    ]
    assert crc32_of_spans(data, starts, starts + lengths).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aZ9é😀 _\n\x00", max_size=40), max_size=6),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_ngrams_are_independent_of_batch_boundaries(texts, max_n, batch_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_words, "LOT_BYTES", batch_bytes)
        batches = list(HashedNgrams(max_n).of(pa.array(texts, pa.string())))
    actual = Counter(
        pair
        for _, rows, buckets in batches
        for pair in zip(rows.tolist(), buckets.tolist())
    )
    assert actual == Counter(
        (row, bucket)
        for row, text in enumerate(texts)
        for bucket in reference_buckets(text, max_n)
    )


def test_sample_corpus_resampling_matches_reference(spark, samples):
    corpus_dir = samples / "sf0.01"
    docs = [(row["doc_id"], row["text"]) for row in read_table(corpus_dir, "documents")]
    expected = reference_sample(
        docs, [row["text"] for row in read_table(corpus_dir, "benchmark")]
    )
    assert (
        Counter(collect_sorted_tuples(queries.importance_sample(spark, corpus_dir)))
        == expected
    )


@pytest.mark.parametrize("target", [[generate_text("t", 500, "bb"), None], []])
def test_handles_edge_cases_and_higher_order_ngrams(spark, target):
    rows = [
        *((i, generate_text(i, language="bb" if i % 4 else "aa")) for i in range(60)),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "score", "rank", "weight", "importance", "range"
    )
    result_df = importance.importance_resample(
        docs_df, documents(spark, enumerate(target)), 100, features=HashedNgrams(3, 97)
    )
    assert Counter(collect_sorted_tuples(result_df)) == reference_sample(
        rows, target, 100, 3, 97
    )


def test_breaks_score_ties_by_id(spark):
    rows = [(i, generate_text("copy", 20)) for i in range(3000)]
    actual = collect_sorted_tuples(
        importance.importance_resample(
            documents(spark, rows), documents(spark, rows[:1]), 50
        )
    )
    assert len({row[3] for row in actual}) < 2500
    assert Counter(actual) == reference_sample(rows, [rows[0][1]], 50)


def test_sample_follows_target_distribution_and_preserves_columns(spark):
    rows = [
        (i, generate_text(i, language="cc" if i % 10 == 0 else "aa"))
        for i in range(200)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "rank", "row", "drawn")
    sampled_df = importance.filter_sampled(
        docs_df,
        importance.importance_resample(
            docs_df, documents(spark, [(0, generate_text("t", 5000, "cc"))])
        ),
    )
    assert collect_sorted_tuples(sampled_df, "doc_id") == [
        (i,) for i in range(0, 200, 10)
    ]
    assert_columns_preserved(sampled_df, "rank", "row", "drawn")


def test_20_mb_text_is_not_truncated(spark):
    docs_df = documents(spark, [(1, "Ab cd, " * 2_000_000 + "x" * 6_000_000)])
    counts = importance.count_features(docs_df, HashedNgrams())
    assert {bucket: counts[bucket] for bucket in np.flatnonzero(counts)} == dict(
        zip(reference_buckets("ab cd " + "x" * 6_000_000), [2_000_000, 2_000_000, 1])
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_tuples(queries.importance_sample(spark, write_corpus(tmp_path)))
        == []
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="buckets"):
        HashedNgrams(buckets=0)
    with pytest.raises(ValueError, match=re.escape("0 to 100")):
        importance.importance_resample(documents(spark, []), documents(spark, []), 101)
