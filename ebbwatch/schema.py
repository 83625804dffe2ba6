"""Customer attributes, model feature definitions, and table schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(10, 2)
TIMESTAMP = TimestampType()


@dataclass(frozen=True)
class Attribute:
    """A field of a customer record. The display name is its CSV header and its JSON key."""

    display_name: str
    data_type: DataType
    max_length: int | None = None

    @property
    def name(self) -> str:
        return self.display_name.lower().replace(" ", "_")

    @property
    def is_text(self) -> bool:
        return self.data_type == STRING


# Customer attributes in an event, in column order. Lengths are in code points.
ATTRIBUTES = (
    Attribute("Gender", STRING, 10),
    Attribute("Age", INT),
    Attribute("Married", STRING, 5),
    Attribute("Number of Dependents", INT),
    Attribute("Number of Referrals", INT),
    Attribute("Tenure in Months", INT),
    Attribute("Offer", STRING, 50),
    Attribute("Phone Service", STRING, 5),
    Attribute("Avg Monthly Long Distance Charges", MONEY),
    Attribute("Multiple Lines", STRING, 5),
    Attribute("Internet Service", STRING, 5),
    Attribute("Internet Type", STRING, 50),
    Attribute("Avg Monthly GB Download", MONEY),
    Attribute("Online Security", STRING, 5),
    Attribute("Online Backup", STRING, 5),
    Attribute("Device Protection Plan", STRING, 5),
    Attribute("Premium Tech Support", STRING, 5),
    Attribute("Streaming TV", STRING, 5),
    Attribute("Streaming Movies", STRING, 5),
    Attribute("Streaming Music", STRING, 5),
    Attribute("Unlimited Data", STRING, 5),
    Attribute("Contract", STRING, 50),
    Attribute("Paperless Billing", STRING, 5),
    Attribute("Payment Method", STRING, 50),
    Attribute("Monthly Charge", MONEY),
    Attribute("Total Charges", MONEY),
    Attribute("Total Refunds", MONEY),
    Attribute("Total Extra Data Charges", INT),
    Attribute("Total Long Distance Charges", MONEY),
    Attribute("Total Revenue", MONEY),
    Attribute("Customer Status", STRING, 50),
)

# Customer files add an ID, location fields, and two fields that leak the label.
CUSTOMER_FIELDS = (
    Attribute("Customer ID", STRING),
    Attribute("City", STRING),
    Attribute("Zip Code", STRING),
    Attribute("Latitude", DOUBLE),
    Attribute("Longitude", DOUBLE),
    *ATTRIBUTES,
    Attribute("Churn Category", STRING),
    Attribute("Churn Reason", STRING),
)

# Tokens treated as missing values in customer files. Matched exactly, and never applied to events.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

ATTRIBUTE_NAMES = tuple(attribute.name for attribute in ATTRIBUTES)
TEXT_ATTRIBUTES = tuple(attribute.name for attribute in ATTRIBUTES if attribute.is_text)
NUMBER_ATTRIBUTES = tuple(
    attribute.name for attribute in ATTRIBUTES if not attribute.is_text
)

LABEL = "customer_status"
CHURNED = "Churned"
DEPENDENTS = "number_of_dependents"

# Binary attributes, mapped to the labels encoded as 0 and 1.
NO_YES = ("No", "Yes")
BINARY_LABELS = {
    "gender": ("Female", "Male"),
    "married": NO_YES,
    "phone_service": NO_YES,
    "multiple_lines": NO_YES,
    "internet_service": NO_YES,
    "online_security": NO_YES,
    "online_backup": NO_YES,
    "device_protection_plan": NO_YES,
    "premium_tech_support": NO_YES,
    "streaming_tv": NO_YES,
    "streaming_movies": NO_YES,
    "streaming_music": NO_YES,
    "unlimited_data": NO_YES,
    "paperless_billing": NO_YES,
}

# One-hot encoded levels of each categorical attribute; None represents a missing value.
CATEGORY_LEVELS = {
    "offer": ("Offer A", "Offer B", "Offer C", "Offer D", "Offer E", None),
    "contract": ("Month-to-Month", "One Year", "Two Year"),
    "internet_type": ("Cable", "DSL", "Fiber Optic", None),
    "payment_method": ("Bank Withdrawal", "Credit Card", "Mailed Check"),
}
CATEGORIES = tuple(CATEGORY_LEVELS)
NULL_LEVEL = "nan"

# Amounts are long-tailed, so they are scaled after a log1p transform; numerics are scaled directly.
AMOUNTS = (
    "monthly_charge",
    "total_charges",
    "total_refunds",
    "total_extra_data_charges",
    "total_long_distance_charges",
    "total_revenue",
    "avg_monthly_long_distance_charges",
    "avg_monthly_gb_download",
)
NUMERICS = ("age", "number_of_referrals", "tenure_in_months")


def flag_feature(category: str, level: str | None) -> str:
    """Return the name of the one-hot feature for a category level."""
    return (
        f"{category}_{level or NULL_LEVEL}".lower().replace(" ", "_").replace("-", "_")
    )


BINARIES = tuple(BINARY_LABELS)
FLAGS = tuple(
    flag_feature(category, level)
    for category, levels in CATEGORY_LEVELS.items()
    for level in levels
)
SCALED_FEATURE_OF = {name: f"{name}_log_scaled" for name in AMOUNTS} | {
    name: f"{name}_scaled" for name in NUMERICS
}
SCALED_FEATURES = tuple(SCALED_FEATURE_OF.values())

# Input features, in the order the model expects.
FEATURES = (*BINARIES[:2], DEPENDENTS, *BINARIES[2:], *FLAGS, *SCALED_FEATURES)

PREDICTION = "churn_prediction"
STAY_PROBABILITY = "churn_probability_class_0"
CHURN_PROBABILITY = "churn_probability_class_1"
SCORES = (PREDICTION, STAY_PROBABILITY, CHURN_PROBABILITY)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ATTRIBUTE_TYPES = {attribute.name: attribute.data_type for attribute in ATTRIBUTES}
FEATURE_TYPES = {name: DOUBLE if name in SCALED_FEATURES else INT for name in FEATURES}

MESSAGE_SCHEMA = _build_schema(
    topic_partition=LONG, topic_offset=LONG, appended_at=TIMESTAMP, payload=STRING
)
EVENT_SCHEMA = _build_schema(
    event_id=LONG, **_ATTRIBUTE_TYPES, event_timestamp=TIMESTAMP
)
# Column constraints that a database enforces on the raw table.
_CONSTRAINTS = {
    attribute.name: {"max_length": attribute.max_length}
    for attribute in ATTRIBUTES
    if attribute.is_text
}
_CONSTRAINTS["event_id"] = {"primary_key": True}
INGESTED_SCHEMA = StructType(
    [
        StructField(field.name, field.dataType, metadata=_CONSTRAINTS.get(field.name))
        for field in (
            *_build_schema(topic_partition=LONG, topic_offset=LONG),
            *EVENT_SCHEMA,
        )
    ]
)
QUARANTINE_SCHEMA = _build_schema(
    topic_partition=LONG,
    topic_offset=LONG,
    reason=STRING,
    bad_column=STRING,
    bad_values=INT,
    payload=STRING,
)
ALERT_SCHEMA = _build_schema(
    topic_partition=LONG,
    topic_offset=LONG,
    event_timestamp=TIMESTAMP,
    contract=STRING,
    offer=STRING,
    tenure_in_months=INT,
    monthly_charge=MONEY,
    churn_probability=DOUBLE,
)
CUSTOMER_CELL_SCHEMA = _build_schema(
    record_no=LONG, **{field.name: STRING for field in CUSTOMER_FIELDS}
)
CUSTOMER_FILE_SCHEMA = _build_schema(file_id=LONG, file_name=STRING, content=STRING)
FEATURE_SCHEMA = _build_schema(
    event_id=LONG, **FEATURE_TYPES, customer_status=INT, event_timestamp=TIMESTAMP
)
PREDICTION_SCHEMA = _build_schema(
    row_id=LONG,
    event_id=LONG,
    uploaded_date=TIMESTAMP,
    **FEATURE_TYPES,
    customer_status=INT,
    churn_prediction=INT,
    churn_probability_class_0=DOUBLE,
    churn_probability_class_1=DOUBLE,
)
NODE_SCHEMA = _build_schema(
    node_id=LONG,
    tree_id=LONG,
    node_depth=INT,
    feature_name=STRING,
    threshold=DOUBLE,
    left_id=LONG,
    right_id=LONG,
    class_0_count=LONG,
    class_1_count=LONG,
)
SCALER_SCHEMA = _build_schema(
    feature_name=STRING,
    source_column=STRING,
    fill_value=DOUBLE,
    mean_value=DOUBLE,
    std_value=DOUBLE,
)
