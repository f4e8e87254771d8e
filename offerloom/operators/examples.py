"""Training examples for the offer models: labelled receipts joined to customer features."""

from pyspark.sql import DataFrame

from offerloom.operators.customers import FEATURES, TRAIN, in_split
from offerloom.operators.offers import OFFER_KEY, is_redeemable, join_offers
from offerloom.sources.schemas import OFFER_ATTRIBUTES_SCHEMA, TRAINING_SET_SCHEMA

LABEL = "offer_completed"
EXAMPLE_KEY = ["customer_id", "offer_id", "offer_received_time", "offer_completed_time"]
CANDIDATE_FEATURES = ["offer_received_time", *FEATURES]


def training_set(
    labels: DataFrame, encoded_features: DataFrame, offers: DataFrame
) -> DataFrame:
    """Join labelled receipts to offer attributes and customer features.

    Customers without a profile are dropped. Offers missing from the catalogue get a null key and
    zero-filled attributes. Lifetime features include the labelled completion (target leakage), so
    scores on these rows overstate performance on future data; see ``forward_validation``.
    """
    attributes = ["offer_type", OFFER_KEY, *OFFER_ATTRIBUTES_SCHEMA.names]
    return (
        join_offers(
            labels.join(encoded_features, "customer_id"), offers, attributes, "left"
        )
        .fillna(0, OFFER_ATTRIBUTES_SCHEMA.names)
        .selectExpr(TRAINING_SET_SCHEMA.names)
    )


def select_candidate_rows(examples: DataFrame) -> DataFrame:
    """Return distinct (offer key, candidate features, label) train rows for redeemable offers."""
    return (
        examples.filter(in_split(TRAIN) & is_redeemable())
        .selectExpr(OFFER_KEY, *CANDIDATE_FEATURES, LABEL)
        .distinct()
    )
