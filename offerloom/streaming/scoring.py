"""Streaming model scoring for offer receipts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.ml.offer_models import OfferModels
from offerloom.operators.attribution import RECEIPT_KEY
from offerloom.operators.events import RECEIVED, extract_offer_stage
from offerloom.operators.joins import broadcast_if_small
from offerloom.operators.offers import OFFER_KEY, join_offers
from offerloom.sources.revised_table import VersionedTable
from offerloom.sources.schemas import DOUBLE, INT, LONG, STRING, schema_of
from offerloom.sources.storage import materialize
from offerloom.streaming.sinks import LiveTable

RECEIPT_SCORES_SCHEMA = schema_of(
    customer_id=STRING,
    offer_id=STRING,
    offer_received_time=LONG,
    offer_type_v2=STRING,
    pred_proba=DOUBLE,
    y_predict=INT,
)


def build_live_scores(
    events: DataFrame,
    encoded: DataFrame,
    offers: DataFrame,
    offer_models: OfferModels,
    path: str,
) -> LiveTable:
    """Score each distinct receipt with its offer's model and its customer's stored features.

    Scores are upserted by receipt key, so a duplicate in a later batch overwrites the existing
    row and the stream needs no deduplication state.
    """
    spark = events.sparkSession
    scores_table = VersionedTable(spark, path, RECEIPT_SCORES_SCHEMA, RECEIPT_KEY)
    modelled_offers = offers.filter(F.col(OFFER_KEY).isin(list(offer_models.models)))
    feature_names = {name for spec in offer_models.specs for name in spec.features}
    features = encoded.select(
        "customer_id", *[name for name in encoded.columns if name in feature_names]
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first so that a small batch can be broadcast, avoiding a shuffle of the features.
        receipts = materialize(
            join_offers(batch_df.distinct(), modelled_offers, [OFFER_KEY])
        )
        model_input = features.join(broadcast_if_small(receipts), "customer_id")
        # Skip rebalancing, which would leave only one or a few tasks to score each offer's receipts.
        model_input = materialize(model_input, [OFFER_KEY], even=False)
        scores_table.write(offer_models.score(model_input, RECEIPT_KEY), batch_id)

    return LiveTable(
        extract_offer_stage(events, RECEIVED).select(RECEIPT_KEY),
        scores_table,
        score_batch,
    )
