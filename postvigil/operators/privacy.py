"""De-identified datasets for external sharing: pseudonymized posts and coarse location counts."""

from __future__ import annotations

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postvigil.functions import utc
from postvigil.functions.labels import has_known_author
from postvigil.functions.text import char_class_pattern

# Patterns for email addresses and user handles. An email match can only start at the beginning of a run of
# local-part characters or right after the previous match, which keeps matching linear in the text length.
_ALPHANUMERIC, _MAILBOX, _HOST, _USER = (
    char_class_pattern(string.ascii_letters + string.digits + symbols)
    for symbols in ("", "._%+-", "-", "_-")
)
EMAIL_PATTERN = rf"(?:(?<!{_MAILBOX})|\G){_MAILBOX}++@{_HOST}++(?:\.{_HOST}++)++"
HANDLE_PATTERN = f"u/(?<!{_ALPHANUMERIC}u/){_USER}+"


def redact(text: Column) -> Column:
    """Replace email addresses, then user handles, in ``text`` with placeholders."""
    masked = F.when(
        text.contains("@"), F.regexp_replace(text, EMAIL_PATTERN, "[email]")
    ).otherwise(text)
    return F.when(
        text.contains("u/"), F.regexp_replace(masked, HANDLE_PATTERN, "[user]")
    ).otherwise(masked)


def pseudonymize(name: Column, secret: str) -> Column:
    """Return a keyed hash of ``name``.

    The key is captured in the UDF closure because a literal would expose it in query plans and event logs.
    """
    key = hashlib.blake2b(secret.encode()).digest()

    def keyed_hash(names: pa.Array) -> pa.Array:
        encoded = names.cast(pa.large_binary()).dictionary_encode()
        hashes = [
            hashlib.blake2b(name, key=key, digest_size=16).hexdigest()
            for name in encoded.dictionary.to_pylist()
        ]
        return pa.array(hashes, pa.string()).take(encoded.indices)

    return F.arrow_udf(keyed_hash, "string")(name)


def compute_archive_fingerprint(posts: DataFrame) -> str:
    """Derive a fallback secret that can only be reproduced from every author name and post id in ``posts``."""
    checksums = [
        F.bit_xor(F.xxhash64(F.lit(seed), "row_id", "post_id", "author"))
        for seed in range(4)
    ]
    return " ".join(map(str, posts.agg(*checksums).first()))


def anonymize(posts: DataFrame, secret: str) -> DataFrame:
    """Drop post ids and links, redact contact details, and replace the author with a pseudonymous ``author_key``."""
    if not secret:
        raise ValueError("Pseudonyms need a secret that is not empty")
    return posts.select(
        "row_id",
        "timestamp",
        "subreddit",
        F.when(has_known_author(), pseudonymize(F.col("author"), secret)).alias(
            "author_key"
        ),
        *(redact(F.col(name)).alias(name) for name in ("title", "content")),
        "likes",
        "comments",
    )


def location_release(
    points: DataFrame, cell_degrees: int = 5, min_authors: int = 5
) -> DataFrame:
    """Count authors, posts and ``high_risk`` posts per coarse grid cell and month.

    Groups with fewer than ``min_authors`` distinct authors are suppressed.
    """
    cell_cols = [
        (F.floor(F.col(axis) / cell_degrees) * cell_degrees).cast("int").alias(name)
        for axis, name in (("latitude", "cell_lat"), ("longitude", "cell_lon"))
    ]
    return (
        points.filter(has_known_author())
        .select(*cell_cols, utc.month().alias("month"), "row_id", "author", "high_risk")
        .distinct()
        .groupBy("cell_lat", "cell_lon", "month")
        .agg(
            F.count_distinct("author").alias("authors"),
            F.count("*").alias("posts"),
            F.count_if("high_risk").alias("high_risk_posts"),
        )
        .filter(F.col("authors") >= min_authors)
    )
