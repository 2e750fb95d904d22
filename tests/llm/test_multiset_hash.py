"""Test multiset fingerprints against a reference implementation and check their algebraic properties."""

import hashlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from postvigil.llm.multiset_hash import (
    combine,
    delete,
    fingerprint,
    update_fingerprint,
    from_hex,
    insert,
    estimate_jaccard,
    to_hex,
    with_fingerprints,
)
from postvigil.llm.ring import with_next
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    frame,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, collect_sorted_tuples


def shingles(text):
    lines = [
        list(filter(None, line.split(" "))) for line in (text or "").split("\n") if line
    ]
    return [
        " ".join(words[start : start + 5])
        for words in lines
        for start in range(max(len(words) - 4, 1))
    ]


def reference_multiset_hash(text):
    lanes = np.zeros(144, np.int64)
    for paragraph in filter(None, (text or "").split("\n")):
        lanes[:16] += np.frombuffer(hashlib.sha512(paragraph.encode()).digest(), ">u4")
    for shingle in shingles(text):
        sign_bit, lane = divmod(xxhash.xxh64_intdigest(shingle.encode(), 42) % 256, 128)
        lanes[16 + lane] += -1 if sign_bit else 1
    return (lanes % 2**32).tolist()


def of(text):
    return fingerprint(F.lit(text).cast("string"))


def values(spark, *columns):
    return list(
        spark.range(1)
        .select(*(column.alias(f"c{index}") for index, column in enumerate(columns)))
        .first()
    )


def test_edge_cases_match_reference_without_python_udfs(spark):
    docs = [*make_edge_case_rows(), (1, "\n".join(map(str, range(5000))))]
    result_df = with_fingerprints(
        with_conflicting_columns(documents(spark, docs), "lane", "fingerprint")
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert [
        row["fingerprint"] == reference_multiset_hash(row["text"])
        for row in rows(result_df)
    ] == [True] * len(docs)
    assert_columns_preserved(result_df, "lane")


def test_fingerprint_depends_on_multiplicity_but_not_order(spark):
    original, reordered, repeated = values(
        spark, of("a\nb\nc"), of("c\n\na\nb\n"), of("a\nb\nc\nb\nb")
    )
    assert original == reordered != repeated


def test_deserialized_fingerprint_supports_insert_and_delete(spark):
    deserialized = from_hex(to_hex(of("a\nb\nb\nc")))
    edited, emptied = values(
        spark,
        insert(delete(deserialized, F.lit("b\nc")), F.lit("d")),
        delete(deserialized, F.lit("c\nb\nb\na")),
    )
    assert (edited, emptied) == (
        reference_multiset_hash("a\nb\nd"),
        reference_multiset_hash(""),
    )


def test_jaccard_estimate_reflects_shared_paragraphs(spark):
    pairs = [
        ("a\nb\nc", "c\nb\na"),
        ("a\nb\nc", "a\nb\nd"),
        ("a", "b"),
        ("a", None),
        ("", None),
    ]
    assert values(
        spark, *(estimate_jaccard(of(left), of(right)) for left, right in pairs)
    ) == pytest.approx([1, 0.5, 0, 0, 1])


def test_jaccard_estimate_is_within_tolerance_across_text_lengths(spark):
    pairs = []
    for num_paragraphs in (1, 20, 1000, 10_000):
        left, right = (
            "\n".join(
                generate_text((side, n), 10 + 200 // num_paragraphs)
                for n in range(num_paragraphs)
            )
            for side in "ab"
        )
        pairs += [
            (left, left[:prefix_len] + right[prefix_len:])
            for prefix_len in (int(len(left) * fraction) for fraction in (0, 0.5, 0.9))
        ]
    similarity = estimate_jaccard(
        fingerprint(F.col("own")), fingerprint(F.col("other"))
    ).alias("near")
    for row in rows(
        frame(spark, pairs, "own string, other string").select("*", similarity)
    ):
        left, right = set(shingles(row["own"])), set(shingles(row["other"]))
        assert row["near"] == pytest.approx(
            len(left & right) / len(left | right), abs=0.13
        )


def test_incremental_update_matches_full_recompute_at_any_offset(spark):
    text = "one two\n\nthree four five\nsix"
    columns = ["before", "removed", "inserted", "after"]
    edits = [
        (text[:start] or None, text[start:end], inserted, text[end:])
        for start in range(0, 29, 4)
        for end in range(start, 29, 3)
        for inserted in (None, "new", " x\ny ")
    ]
    updated_df = frame(
        spark, edits, ", ".join(f"{name} string" for name in columns)
    ).withColumn("lanes", update_fingerprint(of(text), *map(F.col, columns)))
    for row in rows(updated_df):
        assert row["lanes"] == reference_multiset_hash(
            f"{row['before'] or ''}{row['inserted'] or ''}{row['after']}"
        )


@pytest.mark.parametrize(
    "docs",
    [
        [],
        [(1, "a")],
        [*enumerate(map(str, range(300))), (7, "x"), *make_edge_case_rows()],
    ],
)
def test_with_next_pairs_consecutive_documents_with_wraparound(spark, docs):
    paired_df = with_next(
        with_conflicting_columns(documents(spark, docs), "range", "guest"),
        key=F.struct("doc_id", "text"),
    )
    sorted_docs = sorted(docs, key=lambda row: (row[0] is not None, row))
    actual = [
        (tuple(row["key"].values()), tuple(row["next_key"].values()))
        for row in rows(paired_df)
    ]
    assert sorted(actual, key=repr) == sorted(
        zip(sorted_docs, sorted_docs[1:] + sorted_docs[:1]), key=repr
    )


def test_combined_fingerprint_ignores_how_paragraphs_are_split_across_rows(spark):
    docs_df = with_fingerprints(
        documents(
            spark,
            [(1, "a\nb"), (1, "c\na"), (2, "a\na\nc"), (2, None), (2, "b"), (3, "a")],
        )
    )
    assert collect_sorted_tuples(combine(docs_df, ["doc_id"])) == [
        (1, reference_multiset_hash("a\na\nb\nc")),
        (2, reference_multiset_hash("a\na\nb\nc")),
        (3, reference_multiset_hash("a")),
    ]
    assert combine(with_fingerprints(documents(spark, []))).count() == 0
