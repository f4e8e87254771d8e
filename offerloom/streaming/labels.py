"""Receipt labels that are updated as late events arrive."""

from pyspark.sql import DataFrame

from offerloom.operators.attribution import (
    CUSTOMER_HOUR_KEY,
    repartition_by_customer,
    label_receipts,
)
from offerloom.operators.events import VIEWED, is_kind
from offerloom.operators.joins import broadcast_if_small
from offerloom.sources.revised_table import VersionedTable
from offerloom.sources.schemas import RECEIPT_LABELS_SCHEMA
from offerloom.sources.storage import materialize
from offerloom.streaming.history import CUSTOMER_OFFER_KEY, ActivityHistory
from offerloom.streaming.sinks import LiveTable


def build_live_labels(events: DataFrame, path: str) -> LiveTable:
    """Build a live table that matches ``label_receipts`` over all valid events so far.

    A micro-batch affects a customer-offer pair if it contains a receipt or completion for that
    pair, or a purchase that confirms an earlier completion. Only affected pairs are relabelled,
    using the batch operator, and their new rows replace the existing ones.
    """
    spark = events.sparkSession
    labels_table = VersionedTable(
        spark, path, RECEIPT_LABELS_SCHEMA, CUSTOMER_OFFER_KEY
    )
    history = ActivityHistory(spark, f"{path}/history")

    def update_labels(batch_df: DataFrame, batch_id: int) -> None:
        new_activity = history.add(batch_df, batch_id)
        offer_activity = materialize(history.offer_hours(new_activity))
        new_purchases = broadcast_if_small(
            new_activity.filter("purchases > 0").select(CUSTOMER_HOUR_KEY)
        )
        confirmed = offer_activity.filter("completions > 0").join(
            new_purchases, CUSTOMER_HOUR_KEY, "left_semi"
        )
        batch_keys = new_activity.filter("purchases = 0").select(CUSTOMER_OFFER_KEY)
        affected_keys = broadcast_if_small(
            batch_keys.union(confirmed.select(CUSTOMER_OFFER_KEY))
        )
        affected = materialize(
            offer_activity.join(affected_keys, CUSTOMER_OFFER_KEY, "left_semi")
        )
        activity = affected.unionByName(
            history.purchase_hours(affected.filter("completions > 0"))
        )
        labels_table.write(label_receipts(repartition_by_customer(activity)), batch_id)

    return LiveTable(events.filter(~is_kind(VIEWED)), labels_table, update_labels)
