"""Daily e-commerce data lake on Spark: ingestion, cleaning, maintenance, reports and models."""
