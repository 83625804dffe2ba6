"""Per-customer churn risk, computed from the customer file and the branch exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, max_by, struct

from ebbwatch import schema
from ebbwatch.functions.decoding import label_of
from ebbwatch.functions.numbers import to_percent
from ebbwatch.model.registry import ChurnModel
from ebbwatch.operators.customers import split_csv_files, cast_cells
from ebbwatch.operators.features import encode_features
from ebbwatch.session import stored
from ebbwatch.sources.table import Table

_OUTPUT_COLUMNS = (
    "customer_id",
    "record_count",
    "city",
    "zip_code",
    "contract",
    "tenure_in_months",
    "monthly_charge",
)


def merge_customers(
    snapshot: DataFrame,
    exports: DataFrame,
    customer_table: Table,
    quarantine_table: Table,
) -> None:
    """Overwrite the customer table with the last typed record per `customer_id` and its `record_count`.

    Records from the customer file sort first, by `record_no`, followed by the exports, by `file_id` and `record_no`.
    Records with no ID or too many cells are quarantined with their source; `file_id` is NULL for those from
    the customer file.
    """
    export_records = split_csv_files(
        exports.select("file_id", "content"), position="record_no"
    )
    typed = cast_cells(snapshot.unionByName(export_records, allowMissingColumns=True))
    reject_reason = "CASE WHEN extra_cells > 0 THEN 'too_many_cells' WHEN customer_id IS NULL THEN 'no_id' END"
    validated = typed.withColumn("reason", expr(reject_reason))
    records = stored(
        validated.withColumn("record", expr("IF(reason IS NULL, NULL, record)"))
    )
    quarantine_table.replace(records.filter("reason IS NOT NULL"))

    fields = struct(
        *(field.name for field in schema.CUSTOMER_FIELDS if field.name != "customer_id")
    )
    latest = max_by(fields, struct("file_id", "record_no")).alias("last")
    merged = (
        records.filter("reason IS NULL")
        .groupBy("customer_id")
        .agg(count("*").alias("record_count"), latest)
    )
    customer_table.replace(merged.select("customer_id", "record_count", "last.*"))


def publish_customer_risk(
    customers: DataFrame, risk_table: Table, model: ChurnModel
) -> None:
    """Overwrite the risk table with scores for the merged customers who have not churned."""
    active_customers = customers.filter(~col(schema.LABEL).eqNullSafe(schema.CHURNED))
    records = active_customers.select(
        struct(*_OUTPUT_COLUMNS).alias("shown"), *schema.ATTRIBUTE_NAMES
    )
    scored = model.forest.score(encode_features(records, model.spec))
    label_expr = f"{label_of(schema.PREDICTION, schema.NO_YES)} AS {schema.PREDICTION}"
    risk_table.replace(
        scored.selectExpr(
            "shown.*",
            label_expr,
            f"{to_percent(schema.CHURN_PROBABILITY)} AS churn_probability",
        )
    )
