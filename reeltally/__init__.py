"""Movie-rating reports, ETL jobs, streaming jobs and models on Apache Spark."""

__version__ = "0.1.0"
