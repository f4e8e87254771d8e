"""Champion/challenger refresh job for the published offer models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.ml.model_store import ModelStore
from offerloom.ml.offer_models import (
    OfferModels,
    select_model_columns,
    build_skipped_table,
)
from offerloom.ml.preprocessing import get_fitted_params
from offerloom.operators import curves
from offerloom.operators.customers import TEST, TRAIN, in_split
from offerloom.operators.examples import LABEL
from offerloom.operators.metrics import classification_metrics
from offerloom.operators.offers import OFFER_KEY
from offerloom.plans import stages
from offerloom.plans.campaign import Campaign
from offerloom.session import run_concurrently
from offerloom.sources.outputs import JSON, OutputFolder
from offerloom.sources.schemas import DOUBLE, LONG, STRING, schema_of
from offerloom.sources.storage import create_local_df, materialize

OLD, NEW = "old", "new"

_UNSCORED = (None, None)
_REFRESH_SCHEMA = schema_of(
    offer_type_v2=STRING,
    old_n_train=LONG,
    new_n_train=LONG,
    n_test=LONG,
    old_f1=DOUBLE,
    new_f1=DOUBLE,
    old_roc_auc=DOUBLE,
    new_roc_auc=DOUBLE,
    live_model=STRING,
    live_f1=DOUBLE,
)


def _count_rows_per_key(df: DataFrame) -> dict[str, int]:
    return dict(df.dropna(subset=OFFER_KEY).groupBy(OFFER_KEY).count().collect())


def _train_version(
    campaign: Campaign, out: OutputFolder, variant: str
) -> tuple[str, DataFrame]:
    """Train and save an unpublished model version, and return its ID and the test set."""
    examples_df = select_model_columns(
        campaign.examples, campaign.specs, "split", LABEL
    )
    examples_df = materialize(examples_df, ["split", OFFER_KEY])
    train_df = examples_df.filter(in_split(TRAIN))
    offer_models = OfferModels.train(train_df, campaign.specs, campaign.forest)
    out.report(
        f"skipped_{variant}_models",
        build_skipped_table(out.spark, offer_models.skipped),
        JSON,
    )
    metadata = {
        "preprocessing": get_fitted_params(campaign.demographics_model),
        "train_rows": _count_rows_per_key(train_df),
    }
    return offer_models.save(
        out.path(stages.MODELS), metadata, publish=False
    ), examples_df.filter(in_split(TEST))


def _before_last_delivery(campaign: Campaign) -> Campaign:
    last_batch_no = (
        campaign.tables.read("campaign_events").agg(F.max("batch_no")).first()[0]
    )
    prior_events_df = campaign.events.filter(
        ~F.col("batch_no").eqNullSafe(last_batch_no)
    )
    return campaign.replacing(
        events=prior_events_df, demographics_model=campaign.demographics_model
    )


def _test_scores(
    store: ModelStore, version: str | None, test_df: DataFrame
) -> dict[str, tuple]:
    """Load a version (the published one if ``None``) and return F1 and ROC AUC by offer key."""
    offer_models = OfferModels.load(store.spark, store.path, version)
    group_cols = [OFFER_KEY]
    scored_df = offer_models.score(test_df, [LABEL]).withColumnRenamed(LABEL, "y_test")
    auc_df = curves.roc_auc(curves.threshold_counts(scored_df, group_cols), group_cols)
    rows = (
        classification_metrics(scored_df, group_cols).join(auc_df, group_cols).collect()
    )
    return dict.fromkeys(offer_models.models, _UNSCORED) | {
        r[OFFER_KEY]: (r.f1, r.roc_auc) for r in rows
    }


def _select_best_version(old: tuple | None, new: tuple | None) -> str | None:
    if old is None or new is None:
        return OLD if old else NEW if new else None
    return NEW if new != _UNSCORED and new[0] > old[0] else OLD


def refresh_offer_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Retrain the offer models and publish those with a higher test F1 than the live models.

    Both versions are evaluated on the same test set from the full event log, and a tie keeps the
    live model. The selected models are published together as a new version in ``model_dir``. If no
    live version exists, one is first trained and published from all but the latest batch.
    ``old_n_train`` is null if the live version did not record its training row counts.
    """
    campaign = Campaign(spark, data_dir)
    out = OutputFolder(spark, model_dir)
    store = ModelStore(spark, out.path(stages.MODELS))
    if not store.index():
        store.publish(_train_version(_before_last_delivery(campaign), out, OLD)[0])
    challenger, test_df = _train_version(campaign, out, NEW)

    indexes = {OLD: store.index(), NEW: store.index(challenger)}
    old_scores, new_scores = run_concurrently(
        spark, lambda version: _test_scores(store, version, test_df), [None, challenger]
    )
    best_variants = {
        spec.key: _select_best_version(
            old_scores.get(spec.key), new_scores.get(spec.key)
        )
        for spec in campaign.specs
    }

    def get_train_count(variant: str, key: str) -> int | None:
        return indexes[variant].get("train_rows", {key: None}).get(key, 0)

    to_publish = {key: variant for key, variant in best_variants.items() if variant}
    metadata = {
        "preprocessing": indexes[NEW]["preprocessing"],
        "train_rows": {
            key: get_train_count(variant or NEW, key)
            for key, variant in best_variants.items()
        },
    }
    store.publish(
        store.combine(
            {key: indexes[variant] for key, variant in to_publish.items()}, metadata
        )
    )

    live_scores = _test_scores(store, None, test_df)
    test_counts = _count_rows_per_key(test_df)
    report_rows = []
    for key, variant in best_variants.items():
        f1_scores, auc_scores = zip(
            old_scores.get(key, _UNSCORED), new_scores.get(key, _UNSCORED)
        )
        row_counts = (
            get_train_count(OLD, key),
            get_train_count(NEW, key),
            test_counts.get(key, 0),
        )
        report_rows.append(
            (
                key,
                *row_counts,
                *f1_scores,
                *auc_scores,
                variant,
                live_scores.get(key, _UNSCORED)[0],
            )
        )
    return out.report(
        "model_refresh", create_local_df(spark, report_rows, _REFRESH_SCHEMA)
    )
