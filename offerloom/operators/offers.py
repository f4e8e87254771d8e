"""Offer catalogue transformations and lookups for marts and models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.operators.joins import broadcast_if_small

OFFER_KEY = "offer_type_v2"
INFORMATIONAL = "informational"

# Channels and offer types that are encoded as indicator columns.
CHANNELS = ("web", "email", "mobile", "social")
OFFER_TYPES = ("bogo", INFORMATIONAL, "discount")


def offer_key() -> Column:
    """Build an offer's model key: ``type-reward-difficulty-hours``, e.g. ``bogo-4-4-144``."""
    return F.concat_ws("-", "offer_type", "reward", "difficulty", "duration")


def is_redeemable() -> Column:
    """Return a predicate matching catalogued offers that can be completed."""
    return F.col("offer_type") != INFORMATIONAL


def expand_offers(
    catalogue: DataFrame, types: Sequence[str] = OFFER_TYPES
) -> DataFrame:
    """Convert durations to whole hours and add the offer key and channel and type indicators."""
    return catalogue.withColumn("duration", F.expr("int(duration * 24)")).select(
        F.col("id").alias("offer_id"),
        "offer_type",
        offer_key().alias(OFFER_KEY),
        "reward",
        "difficulty",
        "duration",
        F.size("channels").alias("num_channels"),
        *[
            F.expr(f"if(array_contains(channels, '{c}'), 1, 0) AS ch_{c}")
            for c in CHANNELS
        ],
        *[
            F.col("offer_type").eqNullSafe(t).cast("int").alias(f"type_{t}")
            for t in types
        ],
        "channels",
    )


def collect_durations(offers: DataFrame) -> list[int]:
    """Collect the expanded catalogue's sorted distinct durations, including 0 for unknown ones."""
    durations = {row.duration for row in offers.select("duration").distinct().collect()}
    return sorted({0, *durations} - {None})


def join_offers(
    df: DataFrame, offers: DataFrame, columns: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``columns`` from the expanded catalogue on ``offer_id``.

    An inner join keeps only catalogued offers; a left join gives unmatched rows nulls.
    """
    return df.join(
        broadcast_if_small(offers.select("offer_id", *columns)), "offer_id", how
    )
