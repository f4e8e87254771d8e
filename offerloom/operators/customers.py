"""Customer profile upserts, train/test split, feature encoding and customer-level targets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.functions.keys import STABLE_HASH_RANGE, stable_hash
from offerloom.functions.numeric import log_or_zero
from offerloom.sources.schemas import (
    NUMERIC_FEATURES_SCHEMA,
    MODEL_FEATURES_SCHEMA,
    PROFILES_SCHEMA,
)

TRAIN, TEST = "train", "test"
TEST_SHARE = 0.33
SPLIT_SEED = 0

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

MISSING = "Missing"
FEATURES = MODEL_FEATURES_SCHEMA.names

# Maps each binned measure to its bin column prefix and number of equal-frequency bins.
BINNED_MEASURES = {
    "age": ("age", 5),
    "days_registered": ("days_reg", 10),
    "income": ("income", 5),
}

ENGAGEMENT_RATES = ("offer_view_rate", "offer_completion_rate")
ENGAGEMENT_THRESHOLD = 0.5


def in_split(split: str) -> Column:
    """Return a predicate matching rows in the given split (train or test)."""
    return F.col("split") == split


def merge_profiles(profiles: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert full-row ``updates`` and return every profile with the ``action`` taken.

    Updates are deduplicated by id, keeping the one with the highest ``line_id``.
    """
    attributes = F.struct(*[name for name in PROFILES_SCHEMA.names if name != "id"])
    latest_updates = updates.groupBy("id").agg(
        F.max_by(attributes, "line_id").alias("new")
    )
    action = (
        F.when(F.col("old").isNull(), INSERTED)
        .when(F.expr("new IS NULL OR new <=> old"), UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        profiles.select("id", attributes.alias("old"))
        .join(latest_updates, "id", "full")
        .select("id", F.coalesce("new", "old").alias("record"), action.alias("action"))
        .select("id", "record.*", "action")
    )


def split_customers(
    profiles: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Parse each member's registration date and assign them to train or test.

    The split uses a hash of the id, so assignments stay stable as members are added or removed.
    """
    raw_date = F.col("became_member_on").cast("string")
    is_test = stable_hash(seed, "id") < test_share * STABLE_HASH_RANGE
    iso_date = F.regexp_replace(
        raw_date, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"
    )
    return profiles.select(
        F.col("id").alias("customer_id"),
        "gender",
        "age",
        "income",
        F.when(iso_date != raw_date, iso_date.try_cast("date")).alias(
            "date_registered"
        ),
        F.when(is_test, TEST).otherwise(TRAIN).alias("split"),
    )


def bin_labels(bins: int) -> list[str]:
    """Return labels for equal-frequency bins: ``0-20Q``, ``20-40Q`` and so on."""
    return [f"{100 * i / bins:g}-{100 * (i + 1) / bins:g}Q" for i in range(bins)]


def _bin_code(prefix: str, bins: int) -> str:
    label_col = f"{prefix}_quantile_label"
    ordered_labels = ",".join(bin_labels(bins))
    return f"greatest(find_in_set({label_col}, '{ordered_labels}') - 1, 0) AS {label_col}_enc"


def encode_features(features: DataFrame) -> DataFrame:
    """Encode the customer feature table as non-null numeric columns.

    Gender is one-hot encoded into three columns and bin labels are ordinal encoded. The encodings
    are fixed, so a saved model stays valid for any set of customers.
    """
    return features.selectExpr(
        "customer_id",
        "split",
        *NUMERIC_FEATURES_SCHEMA.names,
        "if(gender = 'F', 1, 0) AS gender_F",
        "if(gender = 'M', 1, 0) AS gender_M",
        "if(gender IN ('F', 'M'), 0, 1) AS gender_Missing",
        *[_bin_code(prefix, bins) for prefix, bins in BINNED_MEASURES.values()],
    ).fillna(0)


def engaged_label() -> Column:
    """Return 1 if a customer's view and completion rates are both at least 50%, else 0."""
    return (F.least(*ENGAGEMENT_RATES) >= ENGAGEMENT_THRESHOLD).cast("int")


def customer_targets(behaviour: DataFrame) -> DataFrame:
    """Return the customer-level model targets: engagement, order size and log order size."""
    return behaviour.select(
        "customer_id",
        "split",
        engaged_label().alias("engaged"),
        "transaction_aos",
        log_or_zero("transaction_aos").alias("log_transaction_aos"),
    )
