"""Benchmark decontamination: query a BM25 index of the test items with every passage of every document.

Questions and answers are indexed separately, in chunks of at most ``STRIDE_WORDS`` words. Passages are twice that long
and overlap by half, so a leaked chunk is fully contained in one of them. BM25 ignores word order, so each candidate
match is then verified by the document's word n-gram overlap with the item's question and with its answer.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postvigil.functions.columns import zero_if_null
from postvigil.llm.arrays import sizes_to_offsets, scramble, segment_indices
from postvigil.llm.wand import Bm25Index, CollectionStats
from postvigil.llm.words import (
    WordTokenizer,
    TokenizedTexts,
    letters_and_digits,
    to_list_array,
    apply_text_udf,
)
from postvigil.operators.sizing import broadcast_if_small
from postvigil.sources.scratch import Scratch

STRIDE_WORDS = 64

# Minimum BM25 score for a passage, as a fraction of the chunk's score against itself.
MIN_SCORE = 0.5

# A word overlaps if it is in an n-gram (n = RUN_WORDS) that also occurs in the document. An item has leaked if its
# question and answer both reach MIN_OVERLAP, or either one reaches MIN_LONE_OVERLAP. In both cases at least MIN_WORDS
# words must overlap, or all of them if the item is shorter than that.
RUN_WORDS, MIN_WORDS = 3, 8
MIN_OVERLAP, MIN_LONE_OVERLAP = 0.5, 0.8

# Down-weight matches on the shorter part of an item, which matters only if it has leaked almost entirely.
SHORTER_PART_SCALE = 0.7

# Approximate number of words per index shard. Larger benchmarks take one pass over the documents per shard. All
# shards use the same collection statistics, so sharding does not change the result.
INDEX_WORDS = 1 << 21

_LEAKS_TYPE = pa.list_(
    pa.struct(
        {
            "score": pa.float64(),
            "item_id": pa.int64(),
            "question_overlap": pa.float64(),
            "answer_overlap": pa.float64(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)


def split_questions(items: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer`` (the last sentence, or null if there is only one sentence)."""
    pattern = r"(?s)^(.*[.?!\n])\s+(\S.*)$"
    answer = F.nullif(F.regexp_extract("text", pattern, 2), F.lit(""))
    question = F.when(answer.isNull(), F.col("text")).otherwise(
        F.regexp_extract("text", pattern, 1)
    )
    return items.withColumns({"question": question, "answer": answer})


def find_leaks(
    docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``leaks`` column of the ``items`` (``item_id``, ``question``, ``answer``) found in each document.

    Leaks are sorted by descending score. Each has a BM25 ``score``, the ``item_id``, ``question_overlap`` and
    ``answer_overlap`` (null for a part with no words), and ``start`` and ``end`` offsets in code points.

    Case and punctuation are ignored. Null texts, questions and answers are treated as empty. Items with fewer than
    ``RUN_WORDS`` words must match in full, and items with no words never match. Items are deduplicated; duplicate
    documents are preserved. Each text is processed whole and needs about 40 bytes of memory per character.
    """
    doc_keys = [F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key")]
    with Scratch(docs.sparkSession) as scratch:
        sizes = {"pieces": F.size("pieces"), "words": F.size(F.flatten("pieces.words"))}
        entries, totals = scratch.store_and_measure(
            _with_item_chunks(items),
            **{name: zero_if_null(F.sum(size)) for name, size in sizes.items()},
        )
        num_shards = totals["words"] // INDEX_WORDS + 1
        mean_length = totals["words"] / max(totals["pieces"], 1)
        entries = entries.withColumn(
            "shard", F.pmod(F.xxhash64("item_id", "words"), F.lit(num_shards))
        )
        doc_freqs = scratch.store(_count_document_frequencies(entries))
        shard_leaks = []
        for shard in range(num_shards):
            shard_freqs = (
                doc_freqs.where(F.array_contains("shards", shard))
                .drop("shards")
                .toArrow()
            )
            freq_by_term = pd.Series(
                shard_freqs["holders"].to_numpy(),
                shard_freqs["term"].to_numpy().view(np.uint64),
            )
            stats = CollectionStats(totals["pieces"], mean_length, freq_by_term)
            finder = _LeakFinder(
                entries.where(F.col("shard") == shard).toArrow(), stats, min_score
            )
            shard_leaks.append(
                scratch.store(
                    docs.select(
                        *doc_keys, F.explode(_leaks_column(finder)).alias("leak")
                    )
                )
            )
        sorted_leaks = F.sort_array(F.collect_set("leak"), asc=False).alias("leaks")
        leaks_by_doc = (
            functools.reduce(DataFrame.union, shard_leaks)
            .groupBy("id", "text_key")
            .agg(sorted_leaks)
        )
        leaks_df = broadcast_if_small(scratch.keep(scratch.store(leaks_by_doc))).alias(
            "leaked"
        )

    cond = F.col("docs.doc_id").eqNullSafe(F.col("leaked.id")) & (
        F.xxhash64("docs.text") == F.col("leaked.text_key")
    )
    leaks = F.coalesce(
        "leaked.leaks", F.array().cast(from_arrow_type(_LEAKS_TYPE))
    ).alias("leaks")
    return (
        docs.drop("leaks")
        .alias("docs")
        .join(leaks_df, cond, "left")
        .select("docs.*", leaks)
    )


def _with_item_chunks(items: DataFrame) -> DataFrame:
    """Return each distinct item's hashed ``words``, question word count (``asked``) and index chunks (``pieces``)."""

    def make_hasher():
        tokenizer = WordTokenizer(letters_and_digits)

        def hash_words(texts: list[str]) -> pa.Array:
            words = tokenizer.read(texts)
            return to_list_array(words.counts, key=words.keys.view(np.int64))

        return hash_words

    def split_into_chunks(words: Column, scale: float) -> Column:
        size = F.size(words)
        num_chunks = F.ceil(size / STRIDE_WORDS)

        def build_chunk(_: Column, index: Column) -> Column:
            begin, end = (
                (size.cast("long") * boundary / num_chunks).cast("int")
                for boundary in (index, index + 1)
            )
            return F.struct(
                F.slice(words, begin + 1, end - begin).alias("words"),
                F.lit(scale).alias("scale"),
            )

        return F.transform(F.slice(words, 1, num_chunks.cast("int")), build_chunk)

    parts = items.select(F.col("item_id").cast("long"), "question", "answer")
    for part in ("question", "answer"):
        word_hashes = apply_text_udf(make_hasher, "array<struct<key:long>>")["key"]
        parts = parts.withColumn("text", F.col(part)).withColumn(part, word_hashes)
    question = F.col("question")
    answer = F.col("answer")
    words = F.concat("question", "answer")
    q_is_longer = F.size(question) >= F.size(answer)
    longer = F.when(q_is_longer, question).otherwise(answer)
    shorter = F.when(q_is_longer, answer).otherwise(question)
    # Skip a part that is too short to count as a leak on its own. If both are too short, index them together.
    sorted_parts = (
        parts.drop("text")
        .distinct()
        .withColumns(
            {
                "longer": F.when(F.size(longer) >= MIN_WORDS, longer).otherwise(words),
                "shorter": F.when(F.size(shorter) >= MIN_WORDS, shorter).otherwise(
                    F.array()
                ),
            }
        )
    )
    chunks = F.concat(
        split_into_chunks(F.col("longer"), 1.0),
        split_into_chunks(F.col("shorter"), SHORTER_PART_SCALE),
    )
    return sorted_parts.select(
        "item_id",
        words.alias("words"),
        F.size(question).alias("asked"),
        chunks.alias("pieces"),
    )


def _count_document_frequencies(entries: DataFrame) -> DataFrame:
    """For each ``term``, count the chunks containing it across all items (``holders``) and list their ``shards``."""
    chunks = entries.select("shard", F.explode("pieces.words").alias("piece"))
    postings = chunks.select(
        "shard", F.explode(F.array_distinct("piece")).alias("term")
    )
    return postings.groupBy("term").agg(
        F.count("*").alias("holders"), F.collect_set("shard").alias("shards")
    )


def _leaks_column(finder: _LeakFinder) -> Column:
    def make_detector():
        tokenizer = WordTokenizer(letters_and_digits)
        return lambda texts: pa.array(finder.leaks(tokenizer.read(texts)), _LEAKS_TYPE)

    return apply_text_udf(make_detector, from_arrow_type(_LEAKS_TYPE).simpleString())


class _LeakFinder:
    """BM25 index over one shard of :func:`_with_item_chunks` rows, with their word hashes for verifying matches."""

    def __init__(self, items: pa.Table, stats: CollectionStats, min_score: float):
        words, chunks = (items[name].combine_chunks() for name in ("words", "pieces"))
        self.ids = items["item_id"].to_pylist()
        self.asked = items["asked"].to_numpy()
        self.min_score = min_score
        self.keys = words.flatten().to_numpy().view(np.uint64)
        self.bounds = sizes_to_offsets(words.value_lengths().to_numpy())
        self.item_of_piece = chunks.value_parent_indices().to_numpy()
        terms = chunks.flatten().field("words")
        self.scales = chunks.flatten().field("scale").to_numpy()
        postings = (
            terms.value_parent_indices().to_numpy(),
            terms.flatten().to_numpy().view(np.uint64),
        )
        self.index = Bm25Index(*postings, stats, self.scales) if len(terms) else None

    def leaks(self, words: TokenizedTexts) -> list[list[dict]]:
        """Return the highest-scoring verified match per item for each text."""
        best_matches = [{} for _ in words.counts]
        for score, item, text, passage_start in (
            self._matches(words) if self.index else ()
        ):
            if item not in best_matches[text] and (
                leak := self._verify(words, item, text, passage_start)
            ):
                best_matches[text][item] = leak | {
                    "score": score,
                    "item_id": self.ids[item],
                }
        return [list(leaks.values()) for leaks in best_matches]

    def _matches(self, words: TokenizedTexts) -> list[tuple]:
        """Return (score, item index, text index, passage start) for each passage-chunk match, by descending score."""
        passage_counts = np.maximum(-(-words.counts // STRIDE_WORDS) - 1, 1)
        term_ids = self.index.term_numbers(words.keys)
        in_vocab = np.flatnonzero(term_ids >= 0)
        text = words.text[in_vocab]
        stride = (in_vocab - words.bounds[text]) // STRIDE_WORDS
        base = sizes_to_offsets(passage_counts)[text]
        queries = np.r_[
            base + np.maximum(stride - 1, 0),
            base + np.minimum(stride, passage_counts[text] - 1),
        ]
        query, chunk, score = self.index.search(
            queries, np.tile(term_ids[in_vocab], 2), self.min_score
        )
        text, stride = (values[query] for values in segment_indices(passage_counts))
        score = (score / self.scales[chunk]).round(9)
        columns = (
            score,
            self.item_of_piece[chunk],
            text,
            words.bounds[text] + stride * STRIDE_WORDS,
        )
        return sorted(
            zip(*(column.tolist() for column in columns)),
            key=lambda match: (-match[0], match[3]),
        )

    def _verify(
        self, words: TokenizedTexts, item: int, text: int, passage_start: int
    ) -> dict | None:
        begin, end = self.bounds[item : item + 2].tolist()
        window_start = max(passage_start - (end - begin), words.bounds[text])
        ngram_size = min(RUN_WORDS, end - begin)
        window = words.keys[
            window_start : min(
                passage_start + 2 * STRIDE_WORDS + end - begin, words.bounds[text + 1]
            )
        ]
        item_ngrams = _ngram_hashes(self.keys[begin:end], ngram_size)
        doc_ngrams = _ngram_hashes(window, ngram_size)
        shared_ngrams = set(item_ngrams).intersection(doc_ngrams)
        if not shared_ngrams:
            return None
        covered = (
            np.convolve(
                [ngram in shared_ngrams for ngram in item_ngrams], np.ones(ngram_size)
            )
            > 0
        )
        question = covered[: self.asked[item]]
        answer = covered[self.asked[item] :]
        parts = [part for part in (question, answer) if len(part)]
        min_words = min(MIN_WORDS, len(covered))
        joint_match = covered.sum() >= min_words and all(
            part.mean() >= MIN_OVERLAP for part in parts
        )
        if not joint_match and not any(
            part.sum() >= min_words and part.mean() >= MIN_LONE_OVERLAP
            for part in parts
        ):
            return None
        positions = window_start + np.flatnonzero(
            [ngram in shared_ngrams for ngram in doc_ngrams]
        )
        return {
            "question_overlap": question.mean() if len(question) else None,
            "answer_overlap": answer.mean() if len(answer) else None,
            **words.offsets(positions[0], positions[-1] + ngram_size - 1),
        }


def _ngram_hashes(keys: np.ndarray, length: int) -> list[int]:
    num_ngrams = max(len(keys) - length + 1, 0)
    return scramble(
        *(keys[start : start + num_ngrams] for start in range(length))
    ).tolist()
