"""DuckDB reference SQL defining the expected results of the `training` queries that do not fit a model."""

STRATIFIED_FOLDS = """
SELECT record_no, churned, CAST(ntile(5) OVER (PARTITION BY churned ORDER BY record_no) - 1 AS INTEGER) AS fold
FROM (SELECT record_no, IF(customer_status = 'Churned', 1, 0) AS churned FROM customer_snapshot)
"""
