"""A campaign's input tables and the derived DataFrames shared by most jobs."""

from collections.abc import Iterable
from dataclasses import asdict
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.ml.forests import ForestSettings
from offerloom.ml.learners import fixed_fit_partitions
from offerloom.ml.offer_models import ModelSpec, collect_specs
from offerloom.ml.preprocessing import build_demographics_pipeline
from offerloom.operators import attribution, customers, events, examples
from offerloom.operators.behaviour import (
    add_behaviour_features,
    ledger_from_log,
    ledger_from_offer_events,
    tiered_activity,
)
from offerloom.operators.offers import collect_durations, expand_offers
from offerloom.sources import schemas
from offerloom.sources.storage import create_local_df
from offerloom.sources.tables import InputTables


class Campaign:
    """Applies the operators to the input tables in ``data_dir``, reading each table lazily.

    ``before_hour`` excludes events at or after that hour, giving a point-in-time view.
    ``use_catalogue=False`` treats every offer as uncatalogued, for jobs whose result does not
    depend on offer attributes. ``expiry_tolerance`` is the maximum number of hours after expiry
    that a completion can be attributed to a receipt. It applies to the mart, features and labels.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        before_hour: int | None = None,
        use_catalogue: bool = True,
        expiry_tolerance: int | None = None,
    ):
        if expiry_tolerance is not None and expiry_tolerance < 0:
            raise ValueError("expiry_tolerance must not be negative")
        self.spark = spark
        self.tables = InputTables(spark, data_dir)
        self.before_hour = before_hour
        self.use_catalogue = use_catalogue
        self.expiry_tolerance = expiry_tolerance

    def replacing(self, **parts: DataFrame | PipelineModel) -> "Campaign":
        """Return a new campaign with properties such as ``events`` or ``customers`` overridden.

        Downstream properties are derived from the overrides.
        """
        options = self.before_hour, self.use_catalogue, self.expiry_tolerance
        campaign = Campaign(self.spark, self.tables.folder, *options)
        vars(campaign).update(parts)
        return campaign

    def with_features(self, encoded: DataFrame) -> "Campaign":
        """Return a new campaign that uses precomputed encoded features.

        The labels then no longer share a shuffle with the features, so they omit views and amounts.
        """
        return self.replacing(
            encoded=encoded,
            demographics_model=self.demographics_model,
            examples=examples.training_set(self.labels, encoded, self.offers),
        )

    def basis(self, table_names: Iterable[str]) -> dict[str, object]:
        """Return the input table fingerprints and settings that a newly trained model depends on."""
        return {
            **{name: self.tables.fingerprint(name) for name in table_names},
            "forest": asdict(self.forest),
            "fit_partitions": fixed_fit_partitions(self.spark),
        }

    @cached_property
    def offers(self) -> DataFrame:
        """The expanded offer catalogue."""
        if not self.use_catalogue:
            return expand_offers(create_local_df(self.spark, [], schemas.OFFERS_SCHEMA))
        return expand_offers(self.tables.read("offers"))

    @cached_property
    def specs(self) -> list[ModelSpec]:
        """The manually maintained offer model specifications."""
        return collect_specs(self.tables.read("model_specs"))

    @cached_property
    def forest(self) -> ForestSettings:
        """The session's random forest settings."""
        return ForestSettings.from_session(self.spark)

    @cached_property
    def events(self) -> DataFrame:
        """The valid events."""
        valid = events.valid_events(self.tables.read("campaign_events"))
        return (
            valid
            if self.before_hour is None
            else valid.filter(F.col("time") < self.before_hour)
        )

    @cached_property
    def n_events(self) -> int:
        """The row count of the unfiltered event log, used to choose the number of partitions."""
        return self.tables.read("campaign_events").count()

    @cached_property
    def offer_hours(self) -> DataFrame:
        """Receipts, views and completions per customer, offer and hour."""
        return events.offer_hours(self.events)

    @cached_property
    def purchase_hours(self) -> DataFrame:
        """Purchases and spend per customer and hour."""
        return events.purchase_hours(self.events)

    @cached_property
    def completions(self) -> DataFrame:
        """Deduplicated completions with their attributed receipts and views."""
        completions = attribution.attribute_completions(self.offer_hours)
        if self.expiry_tolerance is None:
            return completions
        return attribution.clear_expired_attribution(
            completions, self.offers, self.expiry_tolerance
        )

    @cached_property
    def journeys(self) -> DataFrame:
        """Receipts with their first view, first completion and spend during the offer window."""
        return attribution.receipt_journeys(
            self.offer_hours, self.purchase_hours, self.offers
        )

    @cached_property
    def last_hour(self) -> int | None:
        """The hour of the latest valid event, or None if there are no valid events."""
        return self.events.agg(F.max("time")).first()[0]

    @cached_property
    def activity_without_views(self) -> DataFrame:
        """Receipts, completions and purchases per customer, offer and hour."""
        return events.hourly_activity(
            self.events.filter(~events.is_kind(events.VIEWED))
        )

    @cached_property
    def labels(self) -> DataFrame:
        """Receipts, labelled as completed or not."""
        return self._labelled(
            attribution.repartition_by_customer(self.activity_without_views)
        )

    def _labelled(self, activity: DataFrame) -> DataFrame:
        if (tolerance := self.expiry_tolerance) is not None:
            activity = attribution.drop_late_completions(
                activity, self.offers, tolerance
            )
        return attribution.label_receipts(activity)

    @cached_property
    def customers(self) -> DataFrame:
        """Customer profiles with their train/test split assignment."""
        return customers.split_customers(self.tables.read("profiles"))

    @cached_property
    def demographics_model(self) -> PipelineModel:
        """The demographics pipeline (medians, tenure, bin edges) fitted on the training split."""
        train = self.customers.filter(customers.in_split(customers.TRAIN))
        return build_demographics_pipeline().fit(train)

    @cached_property
    def demographics(self) -> DataFrame:
        """Customers with imputed and binned age, income and tenure."""
        return self.demographics_model.transform(self.customers)

    @cached_property
    def activity(self) -> DataFrame:
        """All events aggregated by customer, offer, hour and purchase tier."""
        return tiered_activity(self.events, self.offers, self.n_events)

    @cached_property
    def ledger(self) -> DataFrame:
        """The input rows for behaviour feature aggregation, derived from the event log."""
        return ledger_from_log(self.activity, self.offers, self.expiry_tolerance)

    def behaviour(self, *features: str) -> DataFrame:
        """Return each customer's split and the requested behaviour features."""
        customer_splits = self.customers.select("customer_id", "split")
        return add_behaviour_features(customer_splits, self.ledger, features)

    def logged_behaviour(self, *features: str) -> DataFrame:
        """Like :meth:`behaviour`, but cheaper and limited to features that do not use purchases."""
        customer_splits = self.customers.select("customer_id", "split")
        ledger = ledger_from_offer_events(self.events, self.offers)
        return add_behaviour_features(customer_splits, ledger, features)

    def features(self, ledger: DataFrame | None = None) -> DataFrame:
        """Build the customer feature table from ``ledger``, defaulting to the event log's ledger."""
        durations = ()
        if ledger is None:
            ledger = self.ledger
            durations = collect_durations(self.offers)
        customer_features = add_behaviour_features(
            self.demographics, ledger, durations=durations
        )
        return customer_features.selectExpr(schemas.CUSTOMER_FEATURES_SCHEMA.names)

    @cached_property
    def encoded(self) -> DataFrame:
        """The numerically encoded customer features."""
        return customers.encode_features(self.features())

    @cached_property
    def examples(self) -> DataFrame:
        """Labelled receipts with offer attributes and encoded customer features."""
        return examples.training_set(
            self._labelled(self.activity), self.encoded, self.offers
        )
