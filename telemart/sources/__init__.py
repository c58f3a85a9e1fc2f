"""Readers and writers for the raw extracts and control tables."""

from telemart.sources.tables import (
    read_billing,
    read_churn_labels,
    read_customers,
    read_etl_watermarks,
    read_pipeline_watermarks,
    read_sessions,
    read_table,
)

__all__ = [
    "read_billing",
    "read_churn_labels",
    "read_customers",
    "read_etl_watermarks",
    "read_pipeline_watermarks",
    "read_sessions",
    "read_table",
]
