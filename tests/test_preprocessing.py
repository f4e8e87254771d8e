"""Tests for preprocessing stages fitted on the training split and applied to all customers."""

from pyspark.ml import PipelineModel

from offerloom.ml.preprocessing import DemographicImputer, QuantileBinner, Standardizer
from offerloom.plans import features
from offerloom.plans.campaign import Campaign
from tests import campaigns
from tests.support import assert_matches_sql, assert_rows_equal, run_sql, table


def test_imputes_missing_ages_with_interpolated_median(spark):
    rows = [("F", age, 10.0) for age in (20, 30, 40, 50)] + [
        (None, 118, None),
        ("O", None, 99.0),
    ]
    profiles_df = table(spark, rows, "gender string, age int, income double")
    imputed_df = (
        DemographicImputer()
        .fit(profiles_df)
        .transform(profiles_df)
        .where("gender != 'F'")
    )
    assert_rows_equal(
        imputed_df, [("Missing", 35.0, 10.0, 1, 1, 1), ("O", 35.0, 99.0, 0, 0, 0)]
    )


def test_bins_are_right_inclusive_and_clamp_outliers(spark):
    train_df = table(spark, [(x,) for x in range(20, 80, 10)], "x int")
    model = QuantileBinner(measures={"x": ("x", 5)}).fit(train_df)
    assert_rows_equal(
        model.transform(table(spark, [(19,), (30,), (31,), (81,), (None,)], "x int")),
        [
            (19, "0-20Q", "(20.0, 30.0]", 20.0, 30.0),
            (30, "0-20Q", "(20.0, 30.0]", 20.0, 30.0),
            (31, "20-40Q", "(30.0, 40.0]", 30.0, 40.0),
            (81, "80-100Q", "(60.0, 70.0]", 60.0, 70.0),
            (None,) * 5,
        ],
    )


def test_standardizer_uses_population_stddev(spark):
    train_df = table(
        spark, [(1, 0.1), (5, 0.1), (1, 0.1), (5, 0.1)], "x int, flat double"
    )
    test_df = table(spark, [(9, 1.1)], "x int, flat double")
    standardizer = Standardizer(inputCols=["x", "flat"])
    assert_rows_equal(standardizer.fit(train_df).transform(test_df), [(3.0, 1.0)])
    assert_rows_equal(
        standardizer.fit(train_df.limit(0)).transform(test_df), [(None, None)]
    )


def test_fitted_pipeline_can_be_saved_and_loaded(spark, messy_data, tmp_path):
    campaign = Campaign(spark, messy_data)
    campaign.demographics_model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_rows_equal(
        loaded_model.transform(campaign.customers), campaign.demographics.collect()
    )


def _get_test_customer_ids(data_dir: str) -> set[str]:
    split_pdf = run_sql(data_dir, "split_customers").to_pandas()
    return set(split_pdf.customer_id[split_pdf.split == "test"])


def test_holdout_customers_do_not_leak_into_training(spark, messy_data, tmp_path):
    holdout_ids = _get_test_customer_ids(messy_data)
    modified_profiles = [
        (row[0], "M", 99, 20991231, 1e9) if row[0] in holdout_ids else row
        for row in campaigns.make_messy_campaign()["profiles"]
    ]
    before_df = Campaign(spark, messy_data).demographics
    after_df = Campaign(
        spark, campaigns.write(tmp_path, {"profiles": modified_profiles})
    ).demographics
    assert_rows_equal(
        after_df.where("split = 'train'"), before_df.where("split = 'train'").collect()
    )


def test_empty_training_split_skips_imputation_and_binning(spark, messy_data, tmp_path):
    holdout_ids = _get_test_customer_ids(messy_data)
    profiles = [
        row
        for row in campaigns.make_messy_campaign()["profiles"]
        if row[0] in holdout_ids
    ]
    data_dir = campaigns.write(tmp_path, {"profiles": profiles})
    assert_matches_sql(
        features.age_income_bins(spark, data_dir), data_dir, "age_income_bins"
    )
    assert_matches_sql(features.tenure_bins(spark, data_dir), data_dir, "tenure_bins")
