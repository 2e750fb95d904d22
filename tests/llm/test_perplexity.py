"""Test the Pitman-Yor model against exact enumeration and check that it defines a valid distribution.

Customers, tables, dishes and seatings are the standard Chinese restaurant process (CRP) terms.
"""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from postvigil.llm import parcels, seating
from postvigil.llm.arrays import scramble
from postvigil.llm.franchise import init_franchise
from postvigil.llm.parcels import Records
from postvigil.llm.perplexity import score_texts
from postvigil.llm.queries import document_likelihoods
from postvigil.llm.seating import PitmanYor
from postvigil.llm.token_blocks import build_token_blocks
from postvigil.sources.scratch import Scratch
from tests.llm.support import (
    assert_columns_preserved,
    run_sql_query,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_table, rows, collect_sorted_tuples


def sample_reseating(process, customers, other_tables, parent, num_samples=20_000):
    return process.reseat(
        *(np.full(num_samples, value) for value in (customers, other_tables, parent)),
        scramble(np.arange(num_samples)),
    )


def test_sampled_table_counts_match_enumerated_distribution():
    seatings = {(): 1.0}
    for _ in range(6):
        next_seatings = Counter()
        for sizes, weight in seatings.items():
            next_seatings[(*sizes, 1)] += weight * (1.5 + 0.6 * (4 + len(sizes))) * 0.2
            for table, size in enumerate(sizes):
                next_seatings[
                    (*sizes[:table], size + 1, *sizes[table + 1 :])
                ] += weight * (size - 0.6)
        seatings = next_seatings
    exact = np.bincount([len(sizes) for sizes in seatings], [*seatings.values()]) / sum(
        seatings.values()
    )
    assert np.bincount(
        sample_reseating(PitmanYor(0.6, 1.5), 6, 4, 0.2)
    ) / 20_000 == pytest.approx(exact, abs=0.01)


def chances(process, *dishes):
    """Return the probability distribution over table counts for each dish."""
    distributions = {}
    for dish_rows, min_counts, weights in process.weigh_tables(
        *map(np.array, zip(*dishes))
    ):
        for row, min_count, dish_weights in zip(
            dish_rows, np.broadcast_to(min_counts, len(dish_rows)), weights.T
        ):
            distributions[dishes[row]] = Counter(
                dict(enumerate(dish_weights / dish_weights.sum(), min_count))
            )
    return distributions


@pytest.mark.parametrize("discount", [0.05, 0.3, 0.8, 0.95])
def test_probabilities_match_stirling_recurrence_for_large_counts(
    monkeypatch, discount
):
    dishes = list(
        itertools.product(
            [257, 700, 3000], [1, 30, 4001, 1e5, 1e9], [1e-9, 1e-4, 0.003, 0.05, 0.5]
        )
    )
    integral_estimates = chances(PitmanYor(discount, 1.0), *dishes)
    monkeypatch.setattr(seating, "TABULATED_CUSTOMERS", 3000)
    for dish, exact in chances(PitmanYor(discount, 1.0), *dishes).items():
        assert (exact - integral_estimates[dish]).total() < 1e-6, dish


@pytest.mark.parametrize("customers", [10**5, 10**8, 10**12])
@pytest.mark.parametrize("first_table", [1, 10**3, 10**7])
def test_probabilities_match_closed_form_when_discount_is_half(customers, first_table):
    tables = np.arange(1, min(customers, 400_000), dtype=float)
    ratios = (
        4
        * (customers - tables)
        / (tables * (2 * customers - tables - 1))
        * (first_table + tables / 2)
        * 0.01
    )
    log_weights = np.r_[0, np.log(ratios).cumsum()]
    exact = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    [actual] = chances(PitmanYor(0.5, 1.0), (customers, first_table, 0.01)).values()
    assert (
        sum(
            abs(probability - exact[count - 1])
            for count, probability in actual.items()
            if probability
        )
        < 1e-5
    )


def test_scores_sample_corpus_and_edge_cases(spark, samples, tmp_path):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table(samples / "sf0.001", "documents")
    ] + make_edge_case_rows()
    corpus_dir = write_corpus(tmp_path, documents=docs)
    scored_df = document_likelihoods(spark, corpus_dir)
    assert_same_rows(
        scored_df.drop("score", "perplexity"),
        run_sql_query(corpus_dir, "baseline_likelihoods"),
    )
    actual = rows(scored_df)
    assert all(
        row["perplexity"] == pytest.approx(10 ** (-row["score"] / row["n_tokens"]))
        for row in actual
    )
    assert (
        np.mean(
            [row["base_score"] < row["score"] < 0 for row in actual if row["held_out"]]
        )
        > 0.8
    )


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def test_baseline_matches_unigram_counts_on_adversarial_and_long_texts(spark):
    # These two Thue-Morse strings collide under any polynomial hash modulo 2**64.
    word, colliding_word = (
        "".join(letters[position.bit_count() % 2] for position in range(2048))
        for letters in ("ab", "ba")
    )
    docs = [
        (1, f"{word} a\x00"),
        (2, colliding_word),
        (3, generate_text(3, 400_000)),
        (4, "a a\x00\x00 A\x00"),
        *make_edge_case_rows()[:-1],
    ]
    counts = Counter(
        token for doc_id, text in docs if doc_id % 2 for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens
            ),
        }
        for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in docs)
    ]
    scored_df = score_texts(
        documents(spark, docs), F.col("doc_id") % 2 == 1, burn_in=0, samples=1
    )
    assert_same_rows(
        scored_df.select("doc_id", "likelihood.*").drop("score", "perplexity"), expected
    )


def test_score_matches_closed_form_without_repeated_tokens(spark):
    conflicting_columns = ["row_key", "training", "score", "sums"]
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a b"), (2, "B new")]), *conflicting_columns, "likelihood"
    )
    scored_df = score_texts(docs_df, F.col("doc_id") == 1, burn_in=0, samples=1)
    # Three bigrams and three unigrams each occur once, so both discounts are 4/5.
    unknown_prob = (1 + 0.8 * 3) / 4 / 4
    known_prob = 0.2 / 4 + unknown_prob
    assert dict(
        collect_sorted_tuples(scored_df, "doc_id", "likelihood.score")
    ) == pytest.approx(
        {
            1: 3 * math.log10((0.2 + 1.8 * known_prob) / 2),
            2: math.log10(0.9 * known_prob * 0.9 * unknown_prob * known_prob),
        }
    )
    assert_columns_preserved(scored_df, *conflicting_columns)


def generate_skewed_texts(count):
    """Generate texts in which a single bigram accounts for a third of all bigrams."""
    rng = np.random.default_rng(0)
    return [
        (
            doc_id,
            " ".join(rng.choice([*"abcde", "a a a a", generate_text(doc_id, 1)], 12)),
        )
        for doc_id in range(count)
    ]


class ReferenceCrpSampler:
    """Standard sequential Gibbs sampler for the CRP, which reassigns one customer at a time."""

    def __init__(self, ngram_counts, parent=None):
        count_of_counts = Counter(ngram_counts.values())
        self.discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        self.parent = parent
        self.uniform = 1 / (len(ngram_counts) + 1)
        self.tables = defaultdict(list)
        self.customers = self.open_tables = 0

    def new_table(self, dish):
        return (1 + self.discount * self.open_tables) * (
            self.parent.predict(dish) if self.parent else self.uniform
        )

    def predict(self, dish):
        return (
            sum(size - self.discount for size in self.tables[dish])
            + self.new_table(dish)
        ) / (1 + self.customers)

    def seat(self, dish, rng):
        table_sizes = self.tables[dish]
        [table] = rng.choices(
            range(len(table_sizes) + 1),
            [*(size - self.discount for size in table_sizes), self.new_table(dish)],
        )
        if table == len(table_sizes):
            table_sizes.append(0)
            self.open_tables += 1
            if self.parent:
                self.parent.seat(dish, rng)
        table_sizes[table] += 1
        self.customers += 1

    def unseat(self, dish, rng):
        table_sizes = self.tables[dish]
        [table] = rng.choices(range(len(table_sizes)), table_sizes)
        table_sizes[table] -= 1
        self.customers -= 1
        if not table_sizes[table]:
            del table_sizes[table]
            self.open_tables -= 1
            if self.parent:
                self.parent.unseat(dish, rng)


def test_scores_match_sequential_sampler(spark):
    docs = generate_skewed_texts(150)
    rng = random.Random(0)
    bigrams_by_doc = {
        doc_id: list(itertools.pairwise([b"", *tokenize(text)]))
        for doc_id, text in docs
    }
    train_bigrams = [
        bigram for doc_id in range(120) for bigram in bigrams_by_doc[doc_id]
    ]
    root = ReferenceCrpSampler(Counter(word for _, word in train_bigrams))
    bigram_counts = Counter(train_bigrams)
    assert max(bigram_counts.values()) > seating.TABULATED_CUSTOMERS
    samplers = defaultdict(lambda: ReferenceCrpSampler(bigram_counts, root))
    probabilities = Counter()
    for sweep in range(60):
        for context, word in train_bigrams:
            if sweep:
                samplers[context].unseat(word, rng)
            samplers[context].seat(word, rng)
        for context, word in (
            {bigram for bigrams in bigrams_by_doc.values() for bigram in bigrams}
            if sweep >= 20
            else ()
        ):
            probabilities[context, word] += samplers[context].predict(word) / 40

    expected = {
        doc_id: sum(math.log10(probabilities[bigram]) for bigram in bigrams)
        for doc_id, bigrams in bigrams_by_doc.items()
    }
    actual = dict(
        collect_sorted_tuples(
            score_texts(documents(spark, docs), F.col("doc_id") < 120),
            "doc_id",
            "likelihood.score",
        )
    )
    assert actual == pytest.approx(expected, rel=0.05)
    assert sum(actual.values()) == pytest.approx(sum(expected.values()), rel=0.005)


def test_child_table_count_equals_root_customer_count(spark):
    texts_df = documents(spark, generate_skewed_texts(80)).selectExpr(
        "doc_id AS row_key", "true AS training", "text"
    )
    with Scratch(spark) as scratch:
        model, words, bigrams = init_franchise(
            build_token_blocks(texts_df, scratch), 1, 1.0, scratch
        )
        model, words, _ = model.sample(
            words, bigrams, sweeps=1, seed=1, scratch=scratch
        )
        word_state = model.word_layout.unpack(words.toArrow())
    _, count, tables, root_customers, root_tables = map(
        np.ravel, vars(word_state).values()
    )
    assert (
        tables.sum()
        == root_customers.sum()
        == model.root_customers[0]
        < count.sum()
        == model.tokens
    )
    assert (
        (1 <= root_tables)
        & (root_tables <= root_customers)
        & (root_customers <= count)
        & (tables <= count)
    ).all()
    vocab_with_unknown = Records(
        root_customers=np.c_[[*root_customers, 0]], root_tables=np.c_[[*root_tables, 0]]
    )
    assert model.root_probability(vocab_with_unknown, 0).sum() == pytest.approx(1)


def test_scores_are_independent_of_partitioning(spark, monkeypatch):
    def compute_scores(docs_df):
        return dict(
            collect_sorted_tuples(
                score_texts(docs_df, F.col("doc_id") < 80, burn_in=0, samples=2),
                "doc_id",
                "likelihood.score",
            )
        )

    expected = compute_scores(documents(spark, generate_skewed_texts(110)))
    monkeypatch.setattr(parcels, "BUCKET_RECORDS", 400)
    monkeypatch.setattr(parcels, "FAN_OUT", 4)
    assert compute_scores(
        documents(spark, generate_skewed_texts(110)).repartition(2)
    ) == pytest.approx(expected)


def test_held_out_texts_do_not_affect_other_scores(spark):
    def compute_scores(docs):
        scored_df = score_texts(
            documents(spark, docs), F.col("doc_id") < 60, burn_in=0, samples=1
        )
        return dict(
            collect_sorted_tuples(
                scored_df.filter("doc_id < 70"), "doc_id", "likelihood.score"
            )
        )

    assert compute_scores(
        [*generate_skewed_texts(110), (200, generate_text(200, 5000))]
    ) == pytest.approx(compute_scores(generate_skewed_texts(70)))


def test_handles_empty_corpus_or_training_set(spark):
    assert score_texts(documents(spark, []), burn_in=0, samples=1).count() == 0
    scored_df = score_texts(
        documents(spark, [(1, "a b")]), training=False, burn_in=0, samples=1
    )
    assert collect_sorted_tuples(scored_df, "likelihood.*") == [(3, 0, 0, 0, 0, 1)]
