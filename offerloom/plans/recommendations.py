"""Jobs that generate and evaluate offer recommendations and prospect lists from predictions."""

from pyspark.sql import DataFrame, SparkSession

from offerloom.operators import curves, metrics, payoff, recommend
from offerloom.operators.offers import OFFER_KEY
from offerloom.plans import offer_modelling, stages
from offerloom.plans.campaign import Campaign
from offerloom.sources.outputs import OutputFolder
from offerloom.sources.tables import InputTables


def recommend_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each scored customer's best predicted-positive offer, or else a random top offer."""
    campaign = Campaign(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    stages.build_funnel_mart(campaign, out)
    predictions_df, specs_df = map(
        campaign.tables.read, ("prediction_log", "model_specs")
    )
    selected_df = recommend.recommend(
        predictions_df, specs_df, stages.get_fallback_keys(out)
    )
    return stages.store_recommendations(selected_df, out)


def recommend_trained_offers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trained_dir: str | None = None,
) -> DataFrame:
    """Write one recommendation per test customer, using the predictions saved during training.

    ``trained_dir`` is the output folder of a previous ``train_predict_offers`` or full run, and
    is treated as read-only. If omitted, the models are trained first.
    """
    campaign = Campaign(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    if not trained_dir:
        offer_modelling.train_predict_offers(spark, data_dir, out.folder)
    stages.build_funnel_mart(campaign, out)
    training_out = OutputFolder(spark, trained_dir or out.folder)
    selected_df = stages.select_offers_for_test_customers(
        training_out, stages.get_fallback_keys(out)
    )
    columns = ["customer_id", "n_scored", "source", OFFER_KEY, metrics.SCORE]
    return stages.store_recommendations(selected_df.select(columns), out)


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customers' historical responses to their recommended offer and to other offers."""
    campaign = Campaign(spark, data_dir)
    predictions_df, specs_df = map(
        campaign.tables.read, ("prediction_log", "model_specs")
    )
    best_offers_df = recommend.best_per_customer(predictions_df, specs_df)
    return payoff.backtest(campaign.journeys, best_offers_df, campaign.offers)


def best_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-probability positive prediction for each customer who has one."""
    tables = InputTables(spark, data_dir)
    return recommend.best_offers(
        tables.read("prediction_log"), tables.read("model_specs")
    )


def tuned_threshold_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customers' best offers change when each model uses its F1-optimal threshold."""
    tables = InputTables(spark, data_dir)
    predictions_df = tables.read("prediction_log")
    counts_df = curves.threshold_counts(
        metrics.filter_known_outcomes(predictions_df), [OFFER_KEY]
    )
    thresholds_df = curves.optimal_threshold(counts_df, [OFFER_KEY])
    return recommend.compare_thresholds(
        predictions_df, tables.read("model_specs"), thresholds_df
    )


def top_prospects(
    spark: SparkSession, data_dir: str, limit: int = recommend.PROSPECTS_PER_OFFER
) -> DataFrame:
    """List the customers who are most likely to complete each offer."""
    return recommend.top_prospects(
        InputTables(spark, data_dir).read("prediction_log"), limit
    )
