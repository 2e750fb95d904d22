"""Detect PII by labelling every token with a skip-chain conditional random field (CRF).

Regex patterns find values with a verifiable format, and the CRF uses their results as features. It adds PII that needs
context to detect: names, secrets, phone numbers without a country code and obfuscated email addresses. Its skip edges
propagate a label from the mention that introduces a value to all other mentions of it.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from postvigil.llm.arrays import run_start_mask
from postvigil.llm.pii_examples import inject_synthetic_pii
from postvigil.llm.pii_patterns import PATTERN_KINDS, Span, find_matches
from postvigil.llm.pii_tokens import NUM_EDGE_TYPES, FEATURE_BITS, Alphabet, Tokens
from postvigil.llm.sampling import labelled_sample
from postvigil.llm.skip_chain import Graph, SkipChainCrf
from postvigil.llm.words import apply_text_udf

PII_KINDS = (*PATTERN_KINDS, "name", "secret")
MAX_TRAINING_DOCUMENTS = 1000
MAX_TRAINING_CHARS = 1_500_000

_LABELS = {kind: label for label, kind in enumerate(PII_KINDS, 1)}
_STEPS, _BATCH_CHARS = 300, 5000
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "probability": pa.float64(),
            "by_pattern": pa.bool_(),
        }
    )
)


def fit_pii(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_chars: int = MAX_TRAINING_CHARS,
) -> SkipChainCrf:
    """Train on a sample of ``docs``, capped by ``max_documents`` and ``max_chars`` and augmented with synthetic PII.

    If ``labels`` is given (``doc_id``, and ``spans`` with ``kind``, ``start`` and ``end``), only annotated documents
    are sampled, and their spans are also used for training. Null or empty spans and kinds outside ``PII_KINDS`` are
    ignored. Without any text, the model is trained on synthetic phrases only. Training is deterministic.
    """
    annotations_df = docs.select("doc_id")
    if labels is not None:
        annotations_df = labels.select(
            "doc_id", F.filter("spans", _is_valid_annotation).alias("spans")
        )
    sample = labelled_sample(
        docs, annotations_df.withColumn("label", F.lit(True)), max_documents, max_chars
    )
    examples = [
        (
            row["text"],
            [
                Span(span["kind"], span["start"], span["end"])
                for span in row.get("spans") or ()
            ],
        )
        for row in sample
    ]
    batches = itertools.islice(_training_batches(examples or [("", [])]), _STEPS)
    return SkipChainCrf.fit(
        batches, 1 << FEATURE_BITS, len(PII_KINDS) + 1, NUM_EDGE_TYPES
    )


def find_pii(docs: DataFrame, model: SkipChainCrf) -> DataFrame:
    """Add a ``pii`` column with the PII spans in each full text, sorted by ``start`` and then by ``PII_KINDS`` order.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, a ``probability`` and a ``by_pattern``
    flag. Every validated regex match is a span with probability 1, and matches of different kinds may overlap.
    Spans added by the CRF never overlap another span.

    A null or empty text has no spans. Rows are tagged independently, so duplicates get the same spans. Each text is
    processed as a single graph regardless of length, and needs about 50 bytes of memory per character.
    """

    def make_tagger():
        alphabet = Alphabet()
        return lambda texts: pa.array(tag_texts(texts, model, alphabet), _SPANS_TYPE)

    return docs.withColumn(
        "pii", apply_text_udf(make_tagger, from_arrow_type(_SPANS_TYPE).simpleString())
    )


def redact(tagged_df: DataFrame) -> DataFrame:
    """Replace each span found by :func:`find_pii` with ``[KIND]``. Overlapping spans share one placeholder."""

    def redact_text(text: str | None, spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]]) if spans else text

    def redact_batch(texts: pa.Array, pii: pa.Array) -> pa.Array:
        return pa.array(
            [
                redact_text(text.as_py(), spans.as_py())
                for text, spans in zip(texts, pii)
            ],
            texts.type,
        )

    return tagged_df.withColumn(
        "text", F.arrow_udf(redact_batch, "string")(F.make_valid_utf8("text"), "pii")
    )


def tag_texts(
    texts: Sequence[str], model: SkipChainCrf, alphabet: Alphabet
) -> list[list[tuple]]:
    """Return the PII spans for each of ``texts``, as described in :func:`find_pii`."""
    tokens = Tokens(texts, alphabet)
    matches, hints = _match_patterns(texts, tokens)
    spans_by_text = [[(*span, 1.0, True) for span in spans] for spans in matches]
    marginals = model.marginals(tokens.graph(hints))
    pii_indices = np.flatnonzero((marginals[:, 0] < 0.5) & (hints <= 0))
    labels = marginals[pii_indices, 1:].argmax(axis=1)
    starts = np.flatnonzero(
        run_start_mask(
            pii_indices - np.arange(len(pii_indices)), tokens.text[pii_indices], labels
        )
    )
    for start, run in zip(starts, np.split(pii_indices, starts[1:])):
        span = tokens.span(PII_KINDS[labels[start]], run[0], run[-1])
        spans_by_text[tokens.text[run[0]]].append(
            (*span, round(1 - float(marginals[run, 0].mean()), 3), False)
        )
    return [
        sorted(spans, key=lambda span: (span[1], _LABELS[span[0]]))
        for spans in spans_by_text
    ]


def _match_patterns(
    texts: Sequence[str], tokens: Tokens
) -> tuple[list[list[Span]], np.ndarray]:
    """Return each text's valid matches, and each token's match label (negated if the match failed validation)."""
    valid_spans = [[] for _ in texts]
    hints = np.zeros(len(tokens.text), np.int8)
    for text_idx, text in enumerate(texts):
        # Where matches overlap, valid matches take precedence, then longer ones.
        for span, is_valid in sorted(
            find_matches(text),
            key=lambda match: (match[1], match[0].end - match[0].start),
        ):
            hints[tokens.within(text_idx, span)] = _LABELS[span.kind] * (
                1 if is_valid else -1
            )
            if is_valid:
                valid_spans[text_idx].append(span)
    return valid_spans, hints


def _is_valid_annotation(span: Column) -> Column:
    return (
        span["kind"].isin(*PII_KINDS)
        & (span["start"] >= 0)
        & (span["start"] < span["end"])
    )


def _training_batches(
    examples: Sequence[tuple[str, list[Span]]],
) -> Iterator[tuple[Graph, np.ndarray]]:
    """Yield training batches indefinitely. Each epoch injects new synthetic values to prevent memorization."""
    rng, alphabet, batch = random.Random(0), Alphabet(), []
    for text, spans in itertools.cycle(examples):
        batch.append(
            inject_synthetic_pii(
                text,
                spans + [span for span, is_valid in find_matches(text) if is_valid],
                rng,
            )
        )
        if sum(len(text) for text, _ in batch) >= _BATCH_CHARS:
            texts = [text for text, _ in batch]
            tokens = Tokens(texts, alphabet)
            hints = _match_patterns(texts, tokens)[1]
            labels = hints.clip(0)
            for text_idx, (_, labelled_spans) in enumerate(batch):
                for span in labelled_spans:
                    labels[tokens.within(text_idx, span)] = _LABELS[span.kind]
            yield tokens.graph(hints), labels
            batch = []
