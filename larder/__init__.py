"""Food-product catalogue analytics on Spark: ingest paged JSON feeds, build lookup
tables, and compute prevalence, percentile and drill-down reports."""

__version__ = "0.1.0"
