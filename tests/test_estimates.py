"""Tests that sketches and similarity search stay within their error bounds compared with exact results."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from postvigil.plans.authors import approx_distinct_authors
from tests.support import run_sql_definition, read_table, rows, collect_sorted_tuples


def test_approx_distinct_authors_is_within_tolerance(spark, data_dir):
    exact = defaultdict(lambda: (set(), set()))
    for row in run_sql_definition(data_dir, "post_texts"):
        if row["author"] not in ("[deleted]", "unknown"):
            for group_key in [
                (s, m)
                for s in (row["subreddit"], "(all)")
                for m in (f"{row['utc']:%Y-%m}", "(all)")
            ]:
                for authors in exact[group_key][: 1 + row["is_high_risk"]]:
                    authors.add(row["author"])
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(approx_distinct_authors(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for group_key, author_sets in exact.items():
        for estimate, authors in zip(estimates[group_key], author_sets):
            assert estimate == pytest.approx(len(authors), rel=0.05)


def make_pair_text(pair_id: int, side: str) -> str:
    """Build synthetic text that shares 40 low-weight terms, but no high-weight terms, with the other text in its pair."""
    return " ".join(
        [f"heavy{pair_id}{side}{k}" for k in range(6)] * 2
        + [f"light{pair_id}x{k}" for k in range(40)]
    )
