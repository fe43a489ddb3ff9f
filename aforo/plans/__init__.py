"""End-to-end jobs per domain. Each public job takes ``(spark, root)``, where
``root`` is the folder holding the landed tables, and returns a DataFrame."""
