"""Tests that token counts from the compiled transducer match the ``tokenizers`` library."""

import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postvigil.llm import token_counts
from postvigil.llm.queries import document_tokens
from postvigil.llm.token_counts import count_tokens_per_text, count_tokens
from postvigil.llm.transducer import Transducer
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import read_table, collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    "'",
    "'s",
    "'re",
    "'ll",
    "'V",
    "l",
    "e",
    "r",
    "t",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\u2000",
    "!",
    "...",
    "7",
    "²",
    "İ",
    "Σ",
    "ß",
    "\u0301",
    "\u0338",
    "ᄀ",
    "ᅡ",
    "😀",
    "日本",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "</w>",
    "the",
]


@pytest.fixture(scope="module")
def description():
    return Path(os.environ["TOKENIZER_DIR"], token_counts.DEFAULT_TOKENIZER).read_text(
        "utf-8"
    )


@pytest.fixture(scope="module")
def by_library(description):
    tokenizer = Tokenizer.from_str(description)
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def transducer(description):
    return Transducer(description)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=90
        ).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_matches_library_on_arbitrary_text(transducer, by_library, texts):
    assert count_tokens_per_text(transducer, texts).tolist() == by_library(texts)


def test_matches_library_on_separate_and_concatenated_vocabulary_words(
    description, transducer, by_library
):
    words = sorted(
        token.removesuffix("</w>")
        for token in Tokenizer.from_str(description).get_vocab()
    )
    random.Random(1).shuffle(words)
    texts = [" ".join(words[start : start + 50]) for start in range(0, len(words), 50)]
    texts += [text.replace(" ", "") for text in texts[:40]]
    assert count_tokens_per_text(transducer, texts).tolist() == by_library(texts)


def test_matches_library_on_words_spanning_chunks_and_batches(
    transducer, by_library, monkeypatch
):
    monkeypatch.setattr(token_counts, "CHUNKS_AT_ONCE", 50)
    texts = [
        prefix + unit * (9000 // len(unit))
        for prefix in ("", "b", "xyz")
        for unit in ("a", "ha", "abc", "!", "-", "😂")
    ]
    assert count_tokens_per_text(transducer, texts).tolist() == by_library(texts)


def test_matches_library_on_sample_and_edge_case_rows(
    spark, samples, tmp_path, by_library
):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table(samples / "sf0.001", "documents")
    ]
    docs += [*make_edge_case_rows(), (2048, "a " * 2048), (2049, "a " * 2049)]
    counts = by_library([text for _, text in docs])
    expected = [
        (doc_id, len((text or "").encode()), count, count > 2048)
        for (doc_id, text), count in zip(docs, counts)
    ]
    actual = collect_sorted_tuples(
        document_tokens(spark, write_corpus(tmp_path, documents=docs))
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_conflicting_columns_and_empty_input(spark):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, [(1, "a b")]), "chunk", "n_tokens")
    )
    assert collect_sorted_tuples(counts_df, "n_tokens") == [(2,)]
    assert_columns_preserved(counts_df, "chunk")
    assert count_tokens(documents(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(
            documents(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        )
