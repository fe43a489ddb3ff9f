"""Every job that has a DuckDB statement returns the same rows as it, on the
sf0.01 tables and on the small table copy with nulls and repeated keys.

Jobs that must stop on a repeated series key are expected to fail, instead,
wherever DuckDB finds such a repeat in their input."""

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from aforo.jobs import JOBS
from aforo.plans.sql import sql_statements

from agreement import compare, duck_rows

STATEMENTS = sql_statements()

CLIMATE_REPEATS = r"""
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(year_month, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
    THEN CAST(regexp_extract(year_month, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?', 0) AS DOUBLE) END AS v
  FROM climate_monthly),
c AS (SELECT DISTINCT station_code, CAST(trunc(v) AS BIGINT) AS k,
        CASE WHEN NOT isnan(precipitation_mm) THEN precipitation_mm END, CASE WHEN NOT isnan(temp_max_c) THEN temp_max_c END,
        CASE WHEN NOT isnan(temp_min_c) THEN temp_min_c END, source_file, loaded_at
      FROM t WHERE v - 100 * floor(v / 100) BETWEEN 1 AND 12)
SELECT count(*) FROM (SELECT station_code, k FROM c GROUP BY 1, 2 HAVING count(*) > 1)
"""

RESERVOIR_REPEATS = r"""
WITH d AS (SELECT DISTINCT * FROM reservoir_daily),
t AS (SELECT reservoir_code, CASE
        WHEN regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match(obs_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}( 00:00:00)?') THEN CAST(try_strptime(substr(obs_date, 1, 10), '%Y/%m/%d') AS DATE)
      END AS day FROM d)
SELECT count(*) FROM (SELECT reservoir_code, day FROM t WHERE day IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1)
"""

# Jobs that stop on a repeated station-month or reservoir-day.
STOPS_ON_REPEATS = {
    "series_diff": CLIMATE_REPEATS,
    "series_lag": CLIMATE_REPEATS,
    "positional_calendar": CLIMATE_REPEATS,
    "climate_features": CLIMATE_REPEATS,
    "pivot_station_matrix": CLIMATE_REPEATS,
    "climate_master": CLIMATE_REPEATS,
    "audit_feature_range": CLIMATE_REPEATS,
    "publish_with_audits": CLIMATE_REPEATS,
    "linear_interpolate": RESERVOIR_REPEATS,
    "forward_backward_fill": RESERVOIR_REPEATS,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    if name in STOPS_ON_REPEATS and duck_rows(tables, STOPS_ON_REPEATS[name])[1][0][0] > 0:
        with pytest.raises((PySparkException, Py4JJavaError), match="repeated"):
            JOBS[name](spark, tables).collect()
        return
    problems = compare(JOBS[name](spark, tables), tables, STATEMENTS[name])
    assert not problems, "\n".join(problems)
