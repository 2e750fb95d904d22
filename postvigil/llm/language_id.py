"""Language identification with a conditional random field (CRF) that labels each word to support code-switching."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postvigil.llm.arrays import RowGroups, run_start_mask, scramble
from postvigil.llm.crf import Chains, Crf, Features, iter_epochs
from postvigil.llm.sampling import labelled_sample
from postvigil.llm.words import (
    WordTokenizer,
    TokenizedTexts,
    letters,
    to_list_array,
    apply_text_udf,
    record,
)

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_CHARS = 4_000_000

# Number of most frequent words kept in each language's lexicon.
LEXICON_WORDS = 500

# Splits training texts into snippets, which are shuffled into code-switched sequences.
_SNIPPET_PATTERN = re.compile(r"\S.{0,200}\S{0,50}", re.DOTALL)
_AFFIXES, _NGRAMS = (2, 4), (1, 3)
_FEATURE_BITS, _BATCH_SNIPPETS = 17, 400
_RESULT_SCHEMA = "struct<code:string,score:double,spans:array<struct<start:int,end:int,code:string>>>"


@dataclass
class Lexicons:
    """Lexicon ``words``, each with a signature of the set of languages whose lexicons contain it."""

    words: np.ndarray
    signatures: np.ndarray

    @classmethod
    def learn(cls, texts_by_language: Sequence[Sequence[str]]) -> Lexicons:
        """Build lexicons from the most frequent words of each language."""
        tokenizer, lexicons = WordTokenizer(letters), []
        for texts in texts_by_language:
            keys, counts = np.unique(tokenizer.read(texts).keys, return_counts=True)
            lexicons.append(keys[np.argsort(-counts, kind="stable")[:LEXICON_WORDS]])
        keys = np.concatenate(lexicons)
        languages = np.repeat(
            np.arange(len(lexicons)), [len(lexicon) for lexicon in lexicons]
        )
        groups = RowGroups(keys)
        return cls(keys[groups.firsts], groups.reduce(np.add, scramble(languages)))

    def features(self, words: TokenizedTexts) -> Features:
        """Extract word identity, affix, character n-gram and lexicon membership features."""
        features = Features(words).add_affixes(_AFFIXES, _AFFIXES).add_ngrams(_NGRAMS)
        return features.add(
            np.append(self.signatures, np.uint64(0))[
                pd.Index(self.words).get_indexer(features.keys)
            ]
        )


@dataclass
class LanguageModel:
    """CRF tagger whose labels index into the sorted language ``codes``."""

    codes: list[str]
    lexicons: Lexicons
    crf: Crf

    def identify(
        self, texts: Sequence[str], tokenizer: WordTokenizer
    ) -> pa.StructArray:
        """Return each text's dominant language, its expected fraction of the words, and the single-language spans."""
        scores = np.zeros((len(self.codes), len(texts)))
        counts = np.zeros(len(texts), np.int64)
        chunk_spans = []
        for chunks in tokenizer.read_in_pieces(texts):
            chains = Chains(
                self.lexicons.features(chunks.words), chunks.words.counts, _FEATURE_BITS
            )
            marginals = self.crf.marginals(chains).take(chunks.own, axis=1)
            scores += [np.bincount(chunks.text, row, len(texts)) for row in marginals]
            counts += np.bincount(chunks.text, minlength=len(texts))
            chunk_spans.append(
                _merge_adjacent_spans(
                    chunks.text, marginals.argmax(axis=0), chunks.starts, chunks.ends
                )
            )
        scores /= np.maximum(counts, 1)
        text_idx, labels, starts, ends = _merge_adjacent_spans(
            *map(np.concatenate, zip(*chunk_spans))
        )
        codes = pa.array([*self.codes, UNDETERMINED])
        spans = to_list_array(
            np.bincount(text_idx, minlength=len(texts)),
            start=starts,
            end=ends,
            code=codes.take(labels),
        )
        is_determined = (counts > 0) & (self.codes != [UNDETERMINED])
        predicted = np.where(is_determined, scores.argmax(axis=0), len(self.codes))
        return record(
            code=codes.take(predicted),
            score=scores.max(axis=0).clip(0, 1) * is_determined,
            spans=spans,
        )


def fit_languages(
    docs: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a sample of ``docs``, capped by ``max_documents`` and ``max_chars``.

    Every word is labelled with its document's language. Snippets from all documents are shuffled into one sequence,
    so the tagger also learns transitions between languages. Rows with a null ``lang`` are ignored. With no training
    examples, the model predicts ``und`` for every text.
    """
    examples = labelled_sample(
        docs,
        docs.select("doc_id", F.col("lang").alias("label")),
        max_documents,
        max_chars,
    )
    codes = sorted({example["label"] for example in examples}) or [UNDETERMINED]
    texts = [
        list(
            dict.fromkeys(
                example["text"] for example in examples if example["label"] == code
            )
        )
        for code in codes
    ]
    lexicons = Lexicons.learn(texts)
    snippets = [
        (label, snippet)
        for label, lang_texts in enumerate(texts)
        for text in lang_texts
        for snippet in _SNIPPET_PATTERN.findall(text)
    ]
    random.Random(0).shuffle(snippets)
    tokenizer, batches = WordTokenizer(letters), []
    for start in range(0, len(snippets), _BATCH_SNIPPETS):
        labels, batch_texts = zip(*snippets[start : start + _BATCH_SNIPPETS])
        words = tokenizer.read(batch_texts)
        chains = Chains(lexicons.features(words), words.bounds[-1:], _FEATURE_BITS)
        batches.append((chains, np.repeat(labels, words.counts)))
    return LanguageModel(
        codes,
        lexicons,
        Crf.fit(iter_epochs(batches, min_steps=40), len(codes), _FEATURE_BITS),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct with the dominant language's ``code`` and ``score``, and per-language ``spans``.

    The score is the mean probability of that code over all words; ties go to the first code in sorted order.
    Span ``start`` and ``end`` are code point offsets. Text that is null or has no letters is ``und`` with score 0.
    Only the text is read, so duplicate rows get the same result. Very long texts are tagged in chunks with context
    on both sides to bound memory use. Each word is counted once, and spans are merged across chunk boundaries.
    """

    def make_predictor():
        tokenizer = WordTokenizer(letters)
        return lambda texts: model.identify(texts, tokenizer)

    return docs.withColumn("language", apply_text_udf(make_predictor, _RESULT_SCHEMA))


def _merge_adjacent_spans(
    text_idx: np.ndarray, labels: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge consecutive spans with the same text index and label, returning the same four columns."""
    is_start = run_start_mask(labels, text_idx)
    return (
        text_idx[is_start],
        labels[is_start],
        starts[is_start].astype(np.int32),
        ends[np.roll(is_start, -1)].astype(np.int32),
    )
