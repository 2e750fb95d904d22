"""Tag toxic words with a conditional random field (CRF) and score each document from their marginals."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postvigil.llm.arrays import RowGroups, run_start_mask, scramble, batch_slices
from postvigil.llm.crf import Chains, Crf, Features, iter_epochs
from postvigil.llm.sampling import labelled_sample
from postvigil.llm.words import (
    WordTokenizer,
    TokenizedTexts,
    letters_and_digits,
    to_list_array,
    apply_text_udf,
    record,
)

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_CHARS = 12_000_000

# To qualify as a cue, a word or prefix must be this many times as frequent in toxic documents as in clean ones.
CUE_ODDS = 10

# Cap on a cue's count within one text. Its total count must also exceed this value.
_MAX_OCCURRENCES_PER_TEXT = 5

# Only word marginals above this threshold contribute to the score.
_NOISE_FLOOR = 0.2

# A text scores at least as high as its most toxic window of this many words would on its own.
PASSAGE_WORDS = 200

_PREFIXES, _SUFFIXES = (3, 4, 5, 6, 7), (4,)
_FEATURE_BITS, _BATCH_CHARS = 19, 200_000
_RESULT_SCHEMA = (
    "struct<score:double,spans:array<struct<start:int,end:int,probability:double>>>"
)


@dataclass
class ToxicityModel:
    """A CRF tagger and the logistic ``calibration`` weights that map a document's marginals to its score."""

    crf: Crf
    calibration: np.ndarray

    def judge(self, texts: Sequence[str], tokenizer: WordTokenizer) -> pa.StructArray:
        """Return each text's score and its spans of consecutive words with a toxicity probability above 0.5."""
        candidates = _find_toxic_candidates(self.crf, texts, tokenizer)
        toxic_idx = np.flatnonzero(candidates.probability > 0.5)
        is_span_start = run_start_mask(
            candidates.place[toxic_idx] - np.arange(len(toxic_idx))
        )
        first_idx = toxic_idx[is_span_start]
        last_idx = toxic_idx[np.roll(is_span_start, -1)]
        spans = to_list_array(
            np.bincount(candidates.text[first_idx], minlength=len(texts)),
            start=candidates.start[first_idx].astype(np.int32),
            end=candidates.end[last_idx].astype(np.int32),
            probability=np.maximum.reduceat(
                candidates.probability[toxic_idx], np.flatnonzero(is_span_start)
            ),
        )
        return record(
            score=_sigmoid(_calibration_features(candidates) @ self.calibration)
            * (candidates.counts > 0),
            spans=spans,
        )


class _ToxicCandidates(NamedTuple):
    """The potentially toxic words in a batch of texts, plus per-text word ``counts``.

    ``place`` is the word position within the batch, with a gap of ``PASSAGE_WORDS`` between texts.
    """

    counts: np.ndarray
    text: np.ndarray
    place: np.ndarray
    start: np.ndarray
    end: np.ndarray
    probability: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> ToxicityModel:
    """Train on a sample of the documents labelled ``toxic`` 1 or 0, capped at ``max_documents`` and ``max_chars``.

    ``labels`` may include ``spans``, a list of the ``start`` and ``end`` offsets of each toxic span in code points.
    Without it, the words of a toxic document are weakly labelled using cues: words and prefixes that occur almost
    exclusively in toxic documents. Duplicates and near-duplicates in the sample count once. Null labels are ignored,
    as are spans that are null, empty or missing an endpoint. Unless there are both toxic and clean examples, the
    model scores every text 0.
    """
    valid_spans = F.filter("spans", lambda span: span["start"] < span["end"]).alias(
        "spans"
    )
    span_cols = [valid_spans] if "spans" in labels.columns else []
    targets_df = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("label"), *span_cols
    )
    examples = _deduplicate_examples(
        labelled_sample(docs, targets_df, max_documents, max_chars)
    )
    targets = np.array([example["label"] for example in examples], bool)
    if targets.all() or not targets.any():
        return ToxicityModel(
            Crf.fit([], 2, _FEATURE_BITS), np.array([-np.inf, 0, 0, 0])
        )
    cues = _find_cues(examples)
    # Features use far more memory than the raw text, so build them lazily, one batch at a time.
    batches = _read(iter_epochs(_batch_examples(examples), min_steps=60))
    crf = Crf.fit(
        (
            (_build_chains(words), _label_words(batch, words, cues))
            for batch, words in batches
        ),
        2,
        _FEATURE_BITS,
    )
    tokenizer = WordTokenizer(letters_and_digits)
    text_batches = (
        [example["text"] for example in batch] for batch in _batch_examples(examples)
    )
    features = [
        _calibration_features(_find_toxic_candidates(crf, batch, tokenizer))
        for batch in text_batches
    ]
    return ToxicityModel(crf, _fit_calibration(np.concatenate(features), targets))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` struct with a ``score`` from 0 to 1 and the toxic ``spans``, based only on the full text.

    Each span has ``start`` and ``end`` offsets in code points and the ``probability`` of its most toxic word. Null
    texts and texts with no words score 0. Rows are scored independently, so duplicate rows get the same result. Very
    long texts are tagged in overlapping chunks, which bounds the tagger's memory without missing any toxic content.
    """

    def create_scorer():
        tokenizer = WordTokenizer(letters_and_digits)
        return lambda texts: model.judge(texts, tokenizer)

    return docs.withColumn("toxicity", apply_text_udf(create_scorer, _RESULT_SCHEMA))


def _build_chains(words: TokenizedTexts) -> Chains:
    return Chains(
        Features(words).add_affixes(_PREFIXES, _SUFFIXES), words.counts, _FEATURE_BITS
    )


def _find_toxic_candidates(
    crf: Crf, texts: Sequence[str], tokenizer: WordTokenizer
) -> _ToxicCandidates:
    word_counts = np.zeros(len(texts), np.int64)
    candidates = []
    for chunks in tokenizer.read_in_pieces(texts):
        marginals = crf.marginals(_build_chains(chunks.words))[1, chunks.own]
        idx = np.flatnonzero(marginals > _NOISE_FLOOR)
        positions = word_counts.sum() + idx + chunks.text[idx] * PASSAGE_WORDS
        candidates.append(
            (
                chunks.text[idx],
                positions,
                chunks.starts[idx],
                chunks.ends[idx],
                marginals[idx],
            )
        )
        word_counts += np.bincount(chunks.text, minlength=len(texts))
    return _ToxicCandidates(word_counts, *map(np.concatenate, zip(*candidates)))


def _batch_examples(examples: Sequence[dict]) -> list[Sequence[dict]]:
    sizes = np.array([len(example["text"]) for example in examples], np.int64)
    return [examples[batch_slice] for batch_slice in batch_slices(sizes, _BATCH_CHARS)]


def _read(
    batches: Iterable[Sequence[dict]],
) -> Iterator[tuple[Sequence[dict], TokenizedTexts]]:
    tokenizer = WordTokenizer(letters_and_digits)
    return (
        (batch, tokenizer.read([example["text"] for example in batch]))
        for batch in batches
    )


def _deduplicate_examples(examples: Sequence[dict]) -> list[dict]:
    """Drop near-duplicates and examples with no words.

    A near-duplicate shares at least four of its eight smallest bigram hashes with an earlier example of the same
    label. Without deduplication, every rare word in a heavily duplicated toxic document would look toxic.
    """
    unique_examples, sketch_index = [], {}
    for batch, words in _read(_batch_examples(examples)):
        bigrams = scramble(words.keys[:-1], words.keys[1:])
        for example, start, end in zip(batch, words.bounds, words.bounds[1:]):
            sketch = [
                (example["label"], key)
                for key in np.unique(bigrams[start : max(start, end - 1)])[:8].tolist()
            ]
            matches = [sketch_index[key] for key in sketch if key in sketch_index]
            if end > start and max(map(matches.count, matches), default=0) < 4:
                sketch_index.update(dict.fromkeys(sketch, len(unique_examples)))
                unique_examples.append(example)
    return unique_examples


def _candidate_cues(words: TokenizedTexts) -> np.ndarray:
    """Return the hashes of each word and its prefixes, indexed by ``[kind, word]``."""
    ends = [np.minimum(words.starts + length, words.ends + 1) for length in _PREFIXES]
    return np.array(
        [
            words.hash_between(words.starts, end) + kind
            for kind, end in enumerate([*ends, words.ends])
        ]
    )


def _find_cues(examples: Sequence[dict]) -> np.ndarray:
    """Extract cues from all toxic examples, then repeat on the examples those cues don't yet cover.

    Cues in a minority language only become significant once the dominant language's examples are removed.
    """
    clean_counts = _count_cue_occurrences(
        [example for example in examples if not example["label"]]
    )
    uncovered, cues = [example for example in examples if example["label"]], np.empty(
        0, np.uint64
    )
    while uncovered and len(
        new_cues := np.setdiff1d(
            _select_significant_cues(_count_cue_occurrences(uncovered), clean_counts),
            cues,
        )
    ):
        cues = np.r_[cues, new_cues]
        hits = [
            np.bincount(words.text, _has_cue(words, cues), len(batch))
            for batch, words in _read(_batch_examples(uncovered))
        ]
        uncovered = [
            example
            for example, count in zip(uncovered, np.concatenate(hits))
            if count < 2
        ]
    return cues


def _select_significant_cues(
    toxic_counts: pd.Series, clean_counts: pd.Series
) -> np.ndarray:
    """Return the cues that are significantly overrepresented in toxic texts.

    Uses a log-likelihood ratio test, corrected for multiple comparisons among cues that are at least as frequent.
    """
    toxic = toxic_counts.to_numpy()
    clean = clean_counts.reindex(toxic_counts.index, fill_value=0).to_numpy()
    prior = (toxic.sum() + 1) / (toxic.sum() + clean_counts.sum() + 2)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / ((toxic + clean) * class_prior))
        for count, class_prior in ((toxic, prior), (clean, 1 - prior))
    )
    sorted_counts = np.sort(np.r_[toxic, clean_counts])
    n_comparisons = len(sorted_counts) - np.searchsorted(sorted_counts, toxic)
    is_eligible = (
        (toxic > _MAX_OCCURRENCES_PER_TEXT)
        & (toxic * (1 - prior) >= CUE_ODDS * clean * prior)
        & (toxic > clean)
    )
    return toxic_counts.index[
        is_eligible & (log_likelihood_ratio > np.log(n_comparisons) + 1)
    ].to_numpy()


def _count_cue_occurrences(examples: Sequence[dict]) -> pd.Series:
    """Count the occurrences of each candidate cue, capped per text. Lines repeated within a text count once."""
    partial_counts = []
    for _, words in _read(_batch_examples(examples)):
        unique_idx = RowGroups(words.text, words.keys, np.roll(words.keys, 1)).firsts
        candidates = _candidate_cues(words)[:, unique_idx]
        groups = RowGroups(
            candidates.ravel(), np.tile(words.text[unique_idx], len(candidates))
        )
        partial_counts.append(
            _sum_by_cue(
                candidates.ravel()[groups.firsts],
                np.minimum(groups.sizes, _MAX_OCCURRENCES_PER_TEXT),
            )
        )
        if len(partial_counts) > 8:
            partial_counts = [_sum_by_cue(*map(np.concatenate, zip(*partial_counts)))]
    cues, counts = _sum_by_cue(*map(np.concatenate, zip(*partial_counts)))
    return pd.Series(counts, cues)


def _has_cue(words: TokenizedTexts, cues: np.ndarray) -> np.ndarray:
    candidates = _candidate_cues(words)
    return pd.Index(candidates.ravel()).isin(cues).reshape(candidates.shape).any(axis=0)


def _sum_by_cue(cues: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    groups = RowGroups(cues)
    return cues[groups.firsts], groups.reduce(np.add, counts)


def _label_words(
    examples: Sequence[dict], words: TokenizedTexts, cues: np.ndarray
) -> np.ndarray:
    is_toxic = _has_cue(words, cues)
    for example, text_offset, first, end in zip(
        examples, words.text_starts, words.bounds, words.bounds[1:]
    ):
        spans = example.get("spans")
        is_toxic[first:end] &= example["label"] and spans is None
        starts = words.starts[first:end] - text_offset
        ends = words.ends[first:end] - text_offset
        for span in spans or ():
            is_toxic[first:end] |= (starts < span["end"]) & (ends > span["start"])
    return is_toxic.astype(np.int8)


def _calibration_features(candidates: _ToxicCandidates) -> np.ndarray:
    """Return per-text features: an intercept, and soft indicators for an expected one, two and many toxic words.

    The noise floor stops low probabilities from accumulating over thousands of harmless words, and length
    normalisation tolerates a few false positives in long texts. The expected count is the larger of the normalised
    counts for the full text and for its most toxic window.
    """

    def normalise_by_length(n_toxic: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return n_toxic / np.sqrt(1 + n_words / PASSAGE_WORDS)

    rescaled = (candidates.probability - _NOISE_FLOOR) / (1 - _NOISE_FLOOR)
    expected = normalise_by_length(
        np.bincount(candidates.text, rescaled, len(candidates.counts)),
        candidates.counts,
    )
    prefix_sums = np.r_[0, rescaled.cumsum()]
    window_sums = (
        prefix_sums[np.searchsorted(candidates.place, candidates.place + PASSAGE_WORDS)]
        - prefix_sums[:-1]
    )
    np.maximum.at(
        expected,
        candidates.text,
        normalise_by_length(window_sums.round(9), PASSAGE_WORDS),
    )
    second_word_feature = 2 * np.tanh(2 * (expected - 0.75).clip(0))
    return np.c_[
        np.ones(len(expected)),
        np.tanh(expected),
        second_word_feature,
        np.log1p(expected),
    ]


def _fit_calibration(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with Newton's method. L2 regularisation prevents divergence on separable data."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        predicted = _sigmoid(features @ weights)
        hessian = (features.T * (predicted * (1 - predicted))) @ features + np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (targets - predicted) - weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
