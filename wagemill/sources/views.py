"""The store's SQL interface for analysts: its tables, two report views and two table functions.

The views are not materialized, so they always reflect the current table contents.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from wagemill.sources.store import Store

CURRENT_SNAPSHOT_VIEW = """
CREATE OR REPLACE VIEW {db}.v_current_salary_data AS
WITH latest AS (
  SELECT * FROM {db}.wage_facts
  WHERE data_year = (SELECT max(data_year) FROM {db}.wage_facts WHERE data_available)
),
loaded AS (SELECT DISTINCT occupation_code, true AS has_facts FROM {db}.wage_facts)
SELECT occupation_code, occupation_name, occupation_category, occupation_level, scm_function,
       data_year, employment, median_wage, mean_wage,
       median_hourly, wage_ratio, wage_distribution, data_available
FROM {db}.occupation_definitions
LEFT JOIN latest USING (occupation_code)
LEFT JOIN loaded USING (occupation_code)
WHERE data_year IS NOT NULL OR has_facts IS NULL
"""

LEVEL_SUMMARY_VIEW = """
CREATE OR REPLACE VIEW {db}.v_salary_summary_by_level AS
SELECT occupation_level, data_year,
       count(*) AS occupation_count,
       sum(employment) AS total_employment,
       CAST(try_divide(sum(median_wage), count(median_wage)) AS DECIMAL(14, 6)) AS avg_median_wage,
       min(median_wage) AS min_median_wage,
       max(median_wage) AS max_median_wage,
       stddev_pop(median_wage) AS stddev_median_wage
FROM {db}.wage_facts JOIN {db}.occupation_definitions USING (occupation_code)
WHERE data_available
  AND data_year = (SELECT max(data_year) FROM {db}.wage_facts WHERE data_available)
GROUP BY ALL
"""

YEAR_CHECK_FUNCTION = """
CREATE OR REPLACE FUNCTION {db}.year_check(wanted_year INT)
RETURNS TABLE (record_count BIGINT, exists_flag INT)
RETURN SELECT count(*), CAST(count(*) > 0 AS INT)
       FROM {db}.wage_facts WHERE data_available AND data_year = wanted_year
"""

LATEST_REFRESH_FUNCTION = """
CREATE OR REPLACE FUNCTION {db}.latest_refresh()
RETURNS TABLE
RETURN SELECT refresh_date, data_year, occupation_set, occupations_requested,
              occupations_successful, refresh_status, error_count
       FROM {db}.data_refresh_log ORDER BY refresh_date DESC NULLS LAST, id DESC LIMIT 1
"""

DEFINITIONS = (
    CURRENT_SNAPSHOT_VIEW,
    LEVEL_SUMMARY_VIEW,
    YEAR_CHECK_FUNCTION,
    LATEST_REFRESH_FUNCTION,
)


def publish_views(store: Store) -> None:
    """Create or replace the views and table functions in the store's database."""
    for ddl in DEFINITIONS:
        store.spark.sql(ddl.format(db=store.database))


def run_sql(
    store: Store, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run SQL with bound ``:name`` parameters, resolving unqualified names in the store."""
    catalog = store.spark.catalog
    previous_database = catalog.currentDatabase()
    catalog.setCurrentDatabase(store.database)
    try:
        return store.spark.sql(query, args=dict(parameters or {}))
    finally:
        catalog.setCurrentDatabase(previous_database)
