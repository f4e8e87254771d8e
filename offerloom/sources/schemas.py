"""Schemas for the input tables and the intermediate tables shared between jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE, DATE = DoubleType(), DateType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


OFFERS_SCHEMA = schema_of(
    id=STRING,
    offer_type=STRING,
    difficulty=INT,
    reward=INT,
    duration=DOUBLE,
    channels=ArrayType(STRING),
)
PROFILES_SCHEMA = schema_of(
    id=STRING, gender=STRING, age=INT, became_member_on=INT, income=DOUBLE
)
EVENT_RECORD_SCHEMA = schema_of(
    person=STRING, event=STRING, time=LONG, value=MapType(STRING, STRING)
)
EVENT_LOG_SCHEMA = StructType([*EVENT_RECORD_SCHEMA, *schema_of(batch_no=INT)])
FEED_LINES_SCHEMA = schema_of(line_id=LONG, feed=STRING, file_name=STRING, line=STRING)
PREDICTION_LOG_SCHEMA = schema_of(
    customer_id=STRING,
    offer_type_v2=STRING,
    y_test=INT,
    y_predict=INT,
    y_max_pred_proba=DOUBLE,
)
MODEL_SPECS_SCHEMA = schema_of(
    offer_type_v2=STRING, priority=INT, features=ArrayType(STRING)
)

OFFER_ATTRIBUTES_SCHEMA = schema_of(
    reward=INT,
    difficulty=INT,
    duration=INT,
    num_channels=INT,
    ch_web=INT,
    ch_email=INT,
    ch_mobile=INT,
    ch_social=INT,
    type_bogo=INT,
    type_informational=INT,
    type_discount=INT,
)

_ATTRIBUTED_TRANSACTION_SCHEMA = schema_of(
    record_id=STRING,
    transaction_id=STRING,
    customer_id=STRING,
    transaction_time=LONG,
    transaction_amount=DOUBLE,
    offer_completed=INT,
    offer_completed_time=LONG,
    offer_id=STRING,
    offer_received=INT,
    offer_received_time=LONG,
    offer_viewed=INT,
    offer_viewed_time=LONG,
)
ENGAGEMENT_MART_SCHEMA = StructType(
    [*_ATTRIBUTED_TRANSACTION_SCHEMA, *OFFER_ATTRIBUTES_SCHEMA]
)

FUNNEL_MART_SCHEMA = schema_of(
    reward=INT,
    channels=ArrayType(STRING),
    difficulty=INT,
    duration=INT,
    offer_type=STRING,
    offer_id=STRING,
    viewed_rate=DOUBLE,
    completion_rate=DOUBLE,
    avg_transactions_per_customer=DOUBLE,
    avg_spend_per_customer=DOUBLE,
)

# In column names, "oc" means "offer completed" and "aos" means "average order size". Column order
# matters: correlation pruning keeps the first of two highly correlated features.
CUSTOMER_FEATURES_SCHEMA = schema_of(
    gender=STRING,
    age=DOUBLE,
    age_quantile_range=STRING,
    age_quantile_label=STRING,
    customer_id=STRING,
    date_registered=DATE,
    days_registered=INT,
    days_reg_quantile_range=STRING,
    days_reg_quantile_label=STRING,
    income=DOUBLE,
    income_quantile_range=STRING,
    income_quantile_label=STRING,
    transaction_amount=DOUBLE,
    transaction_cnt=LONG,
    transaction_aos=DOUBLE,
    gender_NA=INT,
    income_NA=INT,
    age_NA=INT,
    num_offer_received=LONG,
    num_bogo_offer_received=LONG,
    num_info_offer_received=LONG,
    num_discount_offer_received=LONG,
    num_offer_viewed=LONG,
    num_bogo_offer_viewed=LONG,
    num_info_offer_viewed=LONG,
    num_discount_offer_viewed=LONG,
    num_offer_completed=LONG,
    num_offer_completed_viewed=LONG,
    num_offer_completed_not_viewed=LONG,
    num_bogo_offer_completed=LONG,
    num_info_offer_completed=LONG,
    num_discount_offer_completed=LONG,
    num_transactions_no_oc=LONG,
    num_transactions_oc_direct=LONG,
    num_transactions_oc_indirect=LONG,
    percent_oc_direct_transactions=DOUBLE,
    offer_view_rate=DOUBLE,
    offer_completion_rate=DOUBLE,
    info_view_rate=DOUBLE,
    total_reward_amount=DOUBLE,
    avg_reward_per_oc_transaction=DOUBLE,
    transaction_oc_amount=DOUBLE,
    transaction_aos_oc=DOUBLE,
    transaction_no_oc_amount=DOUBLE,
    transaction_aos_no_oc=DOUBLE,
    median_offer_duration=DOUBLE,
    avg_offer_completion_time=DOUBLE,
    avg_hrs_bw_transactions=DOUBLE,
    num_oc_ch_web=LONG,
    num_oc_ch_social=LONG,
    num_oc_ch_mobile=LONG,
    num_oc_ch_email=LONG,
    avg_offer_received_freq=DOUBLE,
    split=STRING,
)

IMPUTATION_FLAGS = ("gender_NA", "income_NA", "age_NA")

NUMERIC_FEATURES_SCHEMA = StructType(
    [
        field
        for field in CUSTOMER_FEATURES_SCHEMA
        if isinstance(field.dataType, NumericType)
        and field.name not in IMPUTATION_FLAGS
    ]
)
_ENCODED_FEATURES_SCHEMA = schema_of(
    gender_F=INT,
    gender_M=INT,
    gender_Missing=INT,
    age_quantile_label_enc=INT,
    days_reg_quantile_label_enc=INT,
    income_quantile_label_enc=INT,
)
MODEL_FEATURES_SCHEMA = StructType(
    [*NUMERIC_FEATURES_SCHEMA, *_ENCODED_FEATURES_SCHEMA]
)

RECEIPT_LABELS_SCHEMA = schema_of(
    customer_id=STRING,
    offer_id=STRING,
    offer_received_time=LONG,
    offer_completed=INT,
    offer_completed_time=LONG,
)

TRAINING_SET_SCHEMA = StructType(
    [
        *RECEIPT_LABELS_SCHEMA,
        *schema_of(split=STRING, offer_type=STRING, offer_type_v2=STRING),
        *OFFER_ATTRIBUTES_SCHEMA,
        *MODEL_FEATURES_SCHEMA,
    ]
)

TEST_METRICS_SCHEMA = schema_of(
    offer_type_v2=STRING,
    **dict.fromkeys(("n_rows", "n_positive"), LONG),
    **dict.fromkeys(("accuracy", "precision", "recall", "f1", "roc_auc"), DOUBLE),
    **dict.fromkeys(("tn", "fp", "fn", "tp"), LONG),
)

CROSS_VALIDATION_SCHEMA = schema_of(
    offer_type_v2=STRING,
    **dict.fromkeys(("n_rows", "n_positive"), LONG),
    **dict.fromkeys(("accuracy", "accuracy_cv_score", "accuracy_cv_stddev"), DOUBLE),
    **dict.fromkeys(
        ("precision_score", "recall_score", "f1_score", "roc_auc_score"), DOUBLE
    ),
)
