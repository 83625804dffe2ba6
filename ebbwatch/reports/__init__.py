"""Reports on pipeline progress, data quality, model performance and churn risk."""
