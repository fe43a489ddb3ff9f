"""Generic DataFrame operators: series windows, scaling, imputation,
reshaping, profiling and audits. Each takes the columns that identify a
series as ``keys``."""
