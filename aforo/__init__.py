"""aforo: Spark jobs that turn raw environmental observations into clean,
gap-free monthly feature tables for forecasting."""

__version__ = "0.1.0"
