"""telemart: a PySpark analytics mart for a mobile operator's billing, network
sessions and customer records.

The library turns three dirty raw extracts into clean staged tables, per-customer
metrics and one analytics row per customer, with data-quality checks, quarantine,
watermark-driven incremental runs, streaming variants and a few analytic models.
Every operator is a function from DataFrames to DataFrames built on Spark's
DataFrame API, so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
