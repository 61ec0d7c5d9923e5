"""Entity resolution: find the duplicates an exact-match unique key on email misses and the updates it discards."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import fold
from rollbook.operators.admission import (
    profile_batch_distribution,
    select_valid_batch_rows,
)
from rollbook.operators.components import group_linked_rows
from rollbook.operators.history import build_version_history
from rollbook.operators.linkage import ScoredPairs, score_pairs
from rollbook.operators.ordering import first_per_key
from rollbook.operators.spread import DataDistribution
from rollbook.sources.feeds import read_feed
from rollbook.specs import ID, ORD, USERS

log = logging.getLogger(__name__)

# Comparison levels for accounts a and b, from strongest to weakest match. Every condition is symmetric.
_ACCOUNT_COMPARISONS = (
    (
        "a.name = b.name",
        "a.words = b.words",
        "levenshtein(a.name, b.name, 2) >= 0",
        "arrays_overlap(a.words, b.words)",
    ),
    (
        "a.mailbox = b.mailbox",
        "levenshtein(a.mailbox, b.mailbox, 1) >= 0",
        "a.digits = b.digits",
        "a.letters = b.letters",
    ),
    ("a.domain = b.domain",),
    (
        "a.age = b.age",
        "abs(a.age - b.age) = 1",
        "abs(a.age - b.age) <= 3",
        "a.age <> b.age",
    ),
)


def email_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose emails differ only in case or surrounding spaces, with each group's oldest account."""
    users = read_feed(spark, data_dir, "stored_users").select(
        ID, "email", fold("email").alias("folded_email")
    )
    groups = users.groupBy("folded_email").agg(
        F.min(ID).alias("keeper_id"), F.count("*").alias("group_size")
    )
    distribution = DataDistribution.of(users, keys=["folded_email"])
    duplicates = distribution.lookup(
        users, groups.filter("group_size > 1"), "folded_email", "inner"
    )
    return duplicates.select(ID, "email", "folded_email", "keeper_id", "group_size")


def contact_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of contacts linked by name or email, ignoring case and surrounding spaces.

    Each entry gets its component's lowest ``ord`` and size, so duplicates can be reviewed before adding a unique key.
    """
    match_keys = ["name", "email"]
    entries = read_feed(spark, data_dir, "contact_entries")
    normalized = entries.select(
        ORD, *(F.when(F.trim(key) != "", fold(key)).alias(key) for key in match_keys)
    )
    return group_linked_rows(normalized, ORD, match_keys).withColumnRenamed(
        "group", "group_ord"
    )


def user_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each email's name and age history (SCD Type 2), which a load that skips conflicts discards.

    The history starts with the stored user, if any, followed by the offers from valid batches.
    """
    offers = read_feed(spark, data_dir, "user_offers")
    stored_users = first_per_key(
        read_feed(spark, data_dir, "stored_users").drop("created_at"), ["email"], [ID]
    )
    distribution = profile_batch_distribution(offers, USERS)
    tracked_columns = ["full_name", "age"]
    entries = select_valid_batch_rows(
        offers, USERS, distribution, ["email", *tracked_columns]
    ).unionByName(stored_users, allowMissingColumns=True)
    return build_version_history(
        entries, "email", tracked_columns, distribution
    ).withColumnRenamed("entries", "offers")


def _with_account_features(pairs: DataFrame, side: str) -> DataFrame:
    """Replace one account's ``full_name``, ``email`` and ``age`` with a comparison feature struct named ``side``."""
    features_expr = """
        struct(full_name AS name,
               sort_array(split(full_name, ' +')) AS words,
               mailbox,
               nullif(regexp_replace(mailbox, '[^0-9]+', ''), '') AS digits,
               nullif(regexp_replace(mailbox, '[0-9]+', ''), '') AS letters,
               substring_index(email, '@', -1) AS domain,
               bigint(age) AS age)"""
    return (
        pairs.withColumns({"full_name": fold("full_name"), "email": fold("email")})
        .withColumn(
            "mailbox",
            F.expr(
                "replace(substring_index(substring_index(email, '@', 1), '+', 1), '.')"
            ),
        )
        .withColumn(side, F.expr(features_expr))
        .drop("full_name", "email", "age", "mailbox")
    )


def score_account_pairs(reviews: DataFrame, users: DataFrame) -> ScoredPairs:
    """Score the match likelihood of each review's account pair using name, email and age features."""
    pairs = reviews
    distribution = DataDistribution.of(reviews, keys=["left_id", "right_id"])
    for side, join_key in (("a", "left_id"), ("b", "right_id")):
        accounts = users.select(F.col(ID).alias(join_key), "full_name", "email", "age")
        pairs = _with_account_features(
            distribution.lookup(pairs, accounts, join_key, "inner"), side
        )
    unordered_pair_hash = F.expr(
        "xxhash64(least(left_id, right_id), greatest(left_id, right_id))"
    )
    return score_pairs(
        pairs,
        _ACCOUNT_COMPARISONS,
        "same_person",
        unordered_pair_hash,
        keep=["review_id"],
    )


def duplicate_account_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duplicate account classifier on labeled reviews and score all reviews, including pending ones.

    To avoid label leakage, no review is scored by a model trained on its pair's label. Logs the held-out ROC AUC.
    """
    reviews = read_feed(spark, data_dir, "account_reviews")
    users = read_feed(spark, data_dir, "stored_users")
    scored = score_account_pairs(reviews, users)
    log.info("Area under the ROC curve on held-out reviews: %s", scored.held_out_auc)
    return scored.pairs
