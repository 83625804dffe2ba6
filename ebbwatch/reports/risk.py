"""Reports on observed churn, predicted churn and revenue impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number

from ebbwatch import schema
from ebbwatch.functions.encoding import encode_indicator
from ebbwatch.functions.numbers import nan_as_null, to_money
from ebbwatch.functions.quoting import literal
from ebbwatch.functions.times import utc_day
from ebbwatch.operators.columns import melt_as_text
from ebbwatch.operators.history import latest_per_event
from ebbwatch.operators.ordering import running_totals

# Both factors are decimals with a scale of 2, so their product is exact.
_EXPECTED_LOSS = (
    f"CAST(monthly_charge * {to_money('churn_probability')} * 0.01 AS DECIMAL(16, 6))"
)


def churn_by_value(customers: DataFrame) -> DataFrame:
    """Compute the observed `churn_rate` for each text attribute value and its `lift` over the overall rate."""
    labelled = customers.withColumn(
        "churned", F.expr(encode_indicator(schema.LABEL, schema.CHURNED))
    )
    overall_rate = labelled.agg(avg("churned")).first()[0]
    unpivoted = melt_as_text(
        labelled,
        [name for name in schema.TEXT_ATTRIBUTES if name != schema.LABEL],
        keep=["churned"],
    )
    value_counts = unpivoted.groupBy("column_name", "value_text").agg(
        count("*").alias("row_count"), F.sum("churned").alias("churners")
    )
    return value_counts.selectExpr(
        "*",
        "churners / row_count AS churn_rate",
        f"try_divide(churners / row_count, {literal(overall_rate)}) AS lift",
    )


def losses_by_reason(customers: DataFrame) -> DataFrame:
    """Compute the churner count and share, mean tenure and lost monthly charges per `churn_category`."""
    churners = customers.filter(col(schema.LABEL) == schema.CHURNED)
    return churners.groupBy("churn_category").agg(
        count("*").alias("churners"),
        (count("*") / churners.count()).alias("share_of_churners"),
        avg("tenure_in_months").alias("mean_tenure"),
        F.sum("monthly_charge").alias("lost_monthly_charges"),
    )


def retention_by_tenure(customers: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of retention beyond each month of tenure, per contract type.

    Customers who have not churned count as at risk through their current tenure and are then
    right-censored. Customers with a null or negative tenure have no valid duration and are excluded.
    """
    tenure_counts = (
        customers.filter("tenure_in_months >= 0")
        .groupBy("contract", "tenure_in_months")
        .agg(
            count("*").alias("customers"),
            F.sum(F.expr(encode_indicator(schema.LABEL, schema.CHURNED))).alias(
                "churners"
            ),
        )
    )
    hazards = running_totals(
        tenure_counts,
        ["tenure_in_months"],
        ["contract"],
        sums={"customers": "customers"},
    ).selectExpr(
        "contract",
        "tenure_in_months",
        "customers_total - customers_before AS at_risk",
        "churners",
        "churners / at_risk AS hazard",
    )
    # Only a contract type's last month can have a hazard of 1, so the logarithm is defined for all earlier months.
    survival_curve = running_totals(
        hazards, ["tenure_in_months"], ["contract"], sums={"log_stay": "log1p(-hazard)"}
    )
    return survival_curve.selectExpr(
        *hazards.columns, "exp(log_stay_before) * (1 - hazard) AS retained_share"
    )


def segment_risk(gold: DataFrame) -> DataFrame:
    """Aggregate churn risk and monthly charges at risk over a cube of the categorical columns."""
    events = _get_latest_risks(gold, *schema.CATEGORIES)
    metrics = {
        "event_count": "count(*)",
        "predicted_churners": f"count_if({schema.PREDICTION} = 'Yes')",
        "scored": "count(churn_probability)",
        "percentages": f"sum({to_money('churn_probability')})",
        "losses": f"sum({_EXPECTED_LOSS})",
    }
    # Pre-aggregate to the finest grain, because a cube duplicates each input row once per grouping set.
    aggregated = events.groupBy(*schema.CATEGORIES).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    )
    grouping_labels = ", ".join(
        f"IF(grouping({name}) = 0, '{name}', NULL)" for name in schema.CATEGORIES
    )
    segments = aggregated.cube(*schema.CATEGORIES).agg(
        F.expr(f"concat_ws(',', {grouping_labels}) AS subset"),
        *(F.sum(name).alias(name) for name in metrics),
    )
    return segments.selectExpr(
        "IF(subset = '', 'all', subset) AS grouped_by",
        *schema.CATEGORIES,
        "event_count",
        "predicted_churners",
        "try_divide(double(percentages), scored) AS mean_churn_probability",
        "double(losses) AS charge_at_risk",
    )


def top_churners_by_expected_loss(gold: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` predicted churners by expected monthly loss for each contract type."""
    churners = _get_latest_risks(gold, "contract").filter(
        f"{schema.PREDICTION} = 'Yes'"
    )
    candidates = churners.withColumn("expected_loss", F.expr(_EXPECTED_LOSS)).filter(
        "expected_loss IS NOT NULL"
    )
    # Spark pushes the row_number limit down to each task before shuffling by contract.
    rank = row_number().over(
        Window.partitionBy("contract").orderBy(desc("expected_loss"), "event_id")
    )
    ranked = candidates.withColumn("risk_rank", rank).filter(col("risk_rank") <= top_n)
    return ranked.select(
        "contract",
        "risk_rank",
        "event_id",
        "monthly_charge",
        "churn_probability",
        "expected_loss",
    )


def _get_latest_risks(gold: DataFrame, *attributes: str) -> DataFrame:
    risk_columns = (schema.PREDICTION, "churn_probability", "monthly_charge")
    return latest_per_event(
        gold.select("event_id", "row_id", *attributes, *risk_columns)
    )


def risk_trend(predictions: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Compute predicted churn and its rolling rate over `trailing_days` for each UTC day with events."""
    scores = predictions.select(
        "event_id",
        "row_id",
        "uploaded_date",
        schema.PREDICTION,
        schema.CHURN_PROBABILITY,
    )
    daily_stats = (
        latest_per_event(scores)
        .filter("uploaded_date IS NOT NULL")
        .groupBy(F.expr(f"{utc_day('uploaded_date')} AS day"))
        .agg(
            F.expr("count(*) AS events"),
            F.expr(f"count_if({schema.PREDICTION} = 1) AS churners"),
            F.expr(f"avg({nan_as_null(schema.CHURN_PROBABILITY)} * 100) AS percent"),
        )
    )
    exploded = daily_stats.selectExpr(
        "*", f"explode(sequence(0, {trailing_days - 1})) AS ahead"
    )
    trend = exploded.groupBy(F.expr("date_add(day, ahead) AS event_date")).agg(
        F.expr("max(events) FILTER (WHERE ahead = 0) AS event_count"),
        F.expr("max(churners) FILTER (WHERE ahead = 0) AS predicted_churners"),
        F.expr("max(churners / events) FILTER (WHERE ahead = 0) AS predicted_rate"),
        F.expr("max(percent) FILTER (WHERE ahead = 0) AS mean_churn_probability"),
        F.expr("sum(churners) / sum(events) AS trailing_rate"),
    )
    return trend.filter("event_count IS NOT NULL")
