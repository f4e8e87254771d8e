"""Pipeline stages from raw events to recommendations.

Each stage reads the input tables and upstream results, writes its own results to the output
folder, and returns its main table. Stages are shared by the standalone jobs and the full run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from offerloom.ml import selection, validation
from offerloom.ml.model_store import ModelStore
from offerloom.ml.offer_models import OfferModels, collect_specs, build_skipped_table
from offerloom.ml.preprocessing import get_fitted_params
from offerloom.operators import curves, engagement, events, examples, funnel, recommend
from offerloom.operators.behaviour import ledger_from_mart
from offerloom.operators.customers import TEST, TRAIN, encode_features, in_split
from offerloom.operators.examples import EXAMPLE_KEY, LABEL
from offerloom.operators.metrics import SCORE, classification_metrics, majority_baseline
from offerloom.operators.offers import OFFER_KEY, is_redeemable
from offerloom.plans.campaign import Campaign
from offerloom.session import run_concurrently
from offerloom.sources import schemas
from offerloom.sources.outputs import JSON, PARQUET, OutputFolder
from offerloom.sources.schemas import DOUBLE, INT, LONG, STRING, schema_of
from offerloom.sources.storage import rebalance_for_write, create_local_df, materialize

RAW_INPUTS = ("campaign_events", "offers", "profiles")
INPUTS_WITH_SPECS = (*RAW_INPUTS, "model_specs")

# Names of the outputs shared between stages.
FUNNEL_MART = "funnel_mart"
ENGAGEMENT_MART = "engagement_mart"
CUSTOMER_FEATURES = "customer_features"
TRAINING_SET = "training_set"
FEATURE_LISTS = "feature_lists"
MODELS = "models"
PREDICTIONS = "predictions"
RECOMMENDATIONS = "recommendations"
TEST_STATISTICS = "test_statistics"
CROSS_VALIDATION = "cross_validation"
MODEL_REPORT = "model_report"

TEST_PREDICTIONS_SCHEMA = schema_of(
    customer_id=STRING,
    offer_id=STRING,
    offer_received_time=LONG,
    offer_completed_time=LONG,
    offer_type_v2=STRING,
    y_test=INT,
    y_predict=INT,
    y_max_pred_proba=DOUBLE,
    y_pred_proba=ArrayType(DOUBLE),
)
TEST_RECOMMENDATIONS_SCHEMA = schema_of(
    customer_id=STRING,
    n_offers=LONG,
    source=STRING,
    offer_type_v2=STRING,
    pred_proba=DOUBLE,
)


def build_funnel_mart(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Build and write the funnel mart."""
    return out.report(FUNNEL_MART, funnel.funnel_mart(campaign.events, campaign.offers))


def _engagement_rows(campaign: Campaign) -> DataFrame:
    transactions_df = events.extract_transactions(campaign.events)
    return engagement.engagement_mart(
        transactions_df, campaign.completions, campaign.offers
    )


def export_engagement_mart(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Export the engagement mart for external consumers."""
    return out.publish(ENGAGEMENT_MART, _engagement_rows(campaign))


def store_engagement_mart(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Write the engagement mart as an intermediate table for the feature stage."""
    return out.hand_over(ENGAGEMENT_MART, _engagement_rows(campaign))


def build_engagement_mart(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Write the engagement mart for the feature stage, and export it."""
    mart_df = store_engagement_mart(campaign, out)
    out.write(ENGAGEMENT_MART, mart_df)
    return mart_df


def build_customer_features(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Build, write and export train and test customer features from the saved engagement mart."""
    mart_df = out.take_over(ENGAGEMENT_MART, schemas.ENGAGEMENT_MART_SCHEMA)
    ledger = ledger_from_mart(mart_df, campaign.events, campaign.offers)
    features_df = out.hand_over(CUSTOMER_FEATURES, campaign.features(ledger))
    out.write(CUSTOMER_FEATURES, features_df, partition_by=["split"])
    return features_df


def build_training_set(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Join labelled offer receipts to the saved customer features and write the training set."""
    encoded_df = encode_features(
        out.take_over(CUSTOMER_FEATURES, schemas.CUSTOMER_FEATURES_SCHEMA)
    )
    return store_examples(
        examples.training_set(campaign.labels, encoded_df, campaign.offers), out
    )


def store_examples(df: DataFrame, out: OutputFolder) -> DataFrame:
    """Write examples partitioned by split and offer key, so each model scans only its own files."""
    partition_cols = ["split", OFFER_KEY]
    return out.publish(
        TRAINING_SET,
        rebalance_for_write(df, partition_cols),
        PARQUET,
        partition_by=partition_cols,
    )


def _read_examples(out: OutputFolder, split: str) -> DataFrame:
    return out.read(TRAINING_SET, schemas.TRAINING_SET_SCHEMA, PARQUET).filter(
        in_split(split)
    )


def select_features(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Run feature selection on the train split and write each offer's ordered feature list."""
    spark = campaign.spark
    result = selection.select_features(_read_examples(out, TRAIN), campaign.forest)
    out.report(
        FEATURE_LISTS,
        create_local_df(spark, result.specs(), schemas.MODEL_SPECS_SCHEMA),
        JSON,
    )
    out.report("skipped_in_selection", build_skipped_table(spark, result.skipped), JSON)
    importances_df = create_local_df(spark, result.chosen, selection.CHOSEN_FEATURES)
    return out.report("feature_importances", importances_df)


def _read_feature_lists(out: OutputFolder) -> DataFrame:
    return out.read(FEATURE_LISTS, schemas.MODEL_SPECS_SCHEMA, JSON)


def _fit_and_save(
    campaign: Campaign, out: OutputFolder, fingerprint: dict
) -> OfferModels:
    specs = collect_specs(_read_feature_lists(out))
    offer_models = OfferModels.train(_read_examples(out, TRAIN), specs, campaign.forest)
    preprocessing = get_fitted_params(campaign.demographics_model)
    offer_models.save(
        out.path(MODELS), {"basis": fingerprint, "preprocessing": preprocessing}
    )
    out.report(
        "skipped_in_training",
        build_skipped_table(campaign.spark, offer_models.skipped),
        JSON,
    )
    return offer_models


def train_models(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Train and save a random forest per saved feature list, and return the skipped offer keys."""
    offer_models = _fit_and_save(campaign, out, campaign.basis(RAW_INPUTS))
    return build_skipped_table(campaign.spark, offer_models.skipped)


def train_on_model_specs(campaign: Campaign, out: OutputFolder) -> OfferModels:
    """Write the training set, then train and save models on the manually curated feature lists."""
    fingerprint = campaign.basis(INPUTS_WITH_SPECS)
    store_examples(campaign.examples, out)
    out.report(FEATURE_LISTS, campaign.tables.read("model_specs"), JSON)
    return _fit_and_save(campaign, out, fingerprint)


def read_model_index(out: OutputFolder) -> dict:
    """Read the saved models' metadata, including ``basis``, ``preprocessing`` and ``run``."""
    return ModelStore(out.spark, out.path(MODELS)).index()


def train_models_if_stale(campaign: Campaign, out: OutputFolder) -> bool:
    """Train from ``model_specs`` unless the saved models match the current inputs and settings.

    Returns True if training ran.
    """
    is_stale = read_model_index(out).get("basis") != campaign.basis(INPUTS_WITH_SPECS)
    if is_stale:
        train_on_model_specs(campaign, out)
    return is_stale


def load_models(out: OutputFolder) -> OfferModels:
    """Load the saved models and their feature lists."""
    return OfferModels.load(out.spark, out.path(MODELS))


def score_test_rows(offer_models: OfferModels, out: OutputFolder) -> DataFrame:
    """Score the saved test split, keeping the true label as ``y_test``."""
    scored_df = offer_models.score(_read_examples(out, TEST), [*EXAMPLE_KEY, LABEL])
    return scored_df.withColumnRenamed(LABEL, "y_test")


def store_predictions(offer_models: OfferModels, out: OutputFolder) -> DataFrame:
    """Write the test predictions, partitioned by offer key, and an accuracy report."""
    class_probs = F.array(1 - F.col(SCORE), F.col(SCORE))
    predictions_df = (
        score_test_rows(offer_models, out)
        .withColumns(
            {"y_pred_proba": class_probs, "y_max_pred_proba": F.array_max(class_probs)}
        )
        .select(TEST_PREDICTIONS_SCHEMA.names)
    )
    accuracy_df = classification_metrics(predictions_df, [OFFER_KEY]).select(
        OFFER_KEY, "accuracy"
    )
    out.report("test_accuracy", accuracy_df, JSON)
    return out.publish(PREDICTIONS, predictions_df, partition_by=[OFFER_KEY])


def predict_test_rows(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Score the test split with the saved models and write the predictions."""
    return store_predictions(load_models(out), out)


def diagnose_predictions(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Compute and write diagnostics for the saved test predictions."""
    predictions_df = out.read(PREDICTIONS, TEST_PREDICTIONS_SCHEMA)
    return store_diagnostics(
        predictions_df.withColumn(SCORE, F.col("y_pred_proba")[1]), out
    )


def store_diagnostics(scored_df: DataFrame, out: OutputFolder) -> DataFrame:
    """Write each offer key's test metrics, ROC and PR curves, and optimal threshold."""
    group_cols = [OFFER_KEY]
    counts_df = materialize(curves.threshold_counts(scored_df, group_cols))
    curve_dfs = {
        "roc_curve": curves.roc_curve(counts_df, group_cols),
        "precision_recall_curve": curves.precision_recall_curve(counts_df, group_cols),
    }
    run_concurrently(
        out.spark, lambda name: out.write(name, curve_dfs[name]), curve_dfs
    )
    out.report("optimal_thresholds", curves.optimal_threshold(counts_df, group_cols))
    metrics_df = (
        classification_metrics(scored_df, group_cols)
        .join(curves.roc_auc(counts_df, group_cols), OFFER_KEY)
        .select(
            OFFER_KEY,
            F.expr("n_positive + n_negative AS n_rows"),
            "n_positive",
            *("accuracy", "precision", "recall", "f1", "roc_auc"),
            *("tn", "fp", "fn", "tp"),
        )
    )
    return out.report(TEST_STATISTICS, metrics_df, highest_first="accuracy")


def get_fallback_keys(out: OutputFolder) -> list[str]:
    """Return the keys of the top-ranked offers in the saved funnel mart."""
    return recommend.top_offer_keys(
        funnel.rank_offers(out.read(FUNNEL_MART, schemas.FUNNEL_MART_SCHEMA))
    )


def store_recommendations(
    recommendations_df: DataFrame, out: OutputFolder
) -> DataFrame:
    """Write recommendations partitioned by source (model or random fallback)."""
    return out.publish(RECOMMENDATIONS, recommendations_df, partition_by=["source"])


def select_offers_for_test_customers(
    training_out: OutputFolder, fallback_keys: list[str]
) -> DataFrame:
    """Use saved predictions to select one offer per test customer who has received an offer.

    Predictions for offer keys without a saved model are ignored.
    """
    spark = training_out.spark
    specs = OfferModels.saved_specs(spark, training_out.path(MODELS)).values()
    has_model = F.col(OFFER_KEY).isin([spec.key for spec in specs])
    predictions_df = training_out.read(PREDICTIONS, TEST_PREDICTIONS_SCHEMA).filter(
        has_model
    )
    best_offers_df = recommend.best_per_customer(
        predictions_df, create_local_df(spark, specs, schemas.MODEL_SPECS_SCHEMA)
    )
    recipients_df = (
        _read_examples(training_out, TEST)
        .groupBy("customer_id")
        .agg(F.count_distinct("offer_id").alias("n_offers"))
    )
    scored_df = recipients_df.join(best_offers_df, "customer_id", "left").fillna(
        0, ["n_scored"]
    )
    return recommend.with_fallback(scored_df, fallback_keys)


def recommend_to_test_customers(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Write one recommendation per test customer who has received an offer."""
    selected_df = select_offers_for_test_customers(out, get_fallback_keys(out))
    return store_recommendations(
        selected_df.select(TEST_RECOMMENDATIONS_SCHEMA.names), out
    )


def validate_models(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Write cross-validation metrics, reusing the saved models instead of refitting them."""
    train_df = _read_examples(out, TRAIN)
    specs = collect_specs(_read_feature_lists(out))
    models = load_models(out).models
    report_df = validation.cross_validate_offers(
        train_df, specs, campaign.forest, fitted=models
    )
    return out.report(CROSS_VALIDATION, report_df, highest_first="accuracy")


def report_models(campaign: Campaign, out: OutputFolder) -> DataFrame:
    """Write features, CV and test metrics, and a majority-class baseline per redeemable offer key.

    Keys with fewer training rows in either class than there are folds are reported as skipped.
    """
    examples_df = out.read(TRAINING_SET, schemas.TRAINING_SET_SCHEMA, PARQUET).filter(
        is_redeemable()
    )
    counts_df = examples_df.groupBy(OFFER_KEY).agg(
        F.count_if(in_split(TRAIN)).alias("n_train"),
        F.count_if(in_split(TRAIN) & (F.col(LABEL) == 1)).alias("n_positive"),
        F.count_if(in_split(TEST)).alias("n_test"),
    )
    has_enough_rows = (
        F.expr("least(n_positive, n_train - n_positive)") >= validation.FOLDS
    )
    out.report("skipped_in_report", counts_df.filter(~has_enough_rows), JSON)

    test_metrics_df = out.read(TEST_STATISTICS, schemas.TEST_METRICS_SCHEMA).selectExpr(
        OFFER_KEY, *[f"{name} AS test_{name}" for name in ("accuracy", "f1", "roc_auc")]
    )
    report_df = counts_df.filter(has_enough_rows)
    for section_df in (
        _read_feature_lists(out).drop("priority"),
        out.read(CROSS_VALIDATION, schemas.CROSS_VALIDATION_SCHEMA).drop(
            "n_rows", "n_positive"
        ),
        test_metrics_df,
        majority_baseline(examples_df, OFFER_KEY, LABEL).select(
            OFFER_KEY, "baseline_accuracy"
        ),
    ):
        report_df = report_df.join(section_df, OFFER_KEY, "left")
    report_df = report_df.withColumn("features", F.coalesce("features", F.array()))
    return out.report(MODEL_REPORT, report_df, highest_first="accuracy")
