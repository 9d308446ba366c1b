"""Data quality checks that count violations of constraints Parquet does not enforce."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemill.domain import FACT_KEY
from wagemill.functions.bodies import is_valid_json
from wagemill.functions.rules import (
    Rules,
    code_rules,
    description_rules,
    log_rules,
    range_rules,
)
from wagemill.functions.wages import has_any_measure

# Anomalies caused by manual edits. They are worth reviewing, but no job requires these to pass.
ADVISORY_RULES = ("flag_disagrees", "ratio_range", "bad_json", "status_disagrees")


def _count_row_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the checked and violating rows for each row-level rule in a single scan."""
    counts = [
        F.struct(
            F.lit(name).alias("rule"), F.count_if(is_violation).alias("violations")
        )
        for name, is_violation in rules.items()
    ]
    totals = df.agg(F.count("*").alias("checked"), F.array(*counts).alias("counts"))
    return totals.select("checked", F.inline("counts"))


def _count_key_violations(
    key_counts: DataFrame, rule: str, is_violation: Column
) -> DataFrame:
    """Count the checked and violating rows for a key constraint, given a row ``count`` per key."""
    violations = F.sum(F.when(is_violation, F.col("count")))
    totals = key_counts.agg(
        F.sum("count").alias("checked"), violations.alias("violations")
    )
    return totals.fillna(0).withColumn("rule", F.lit(rule))


def store_integrity(catalog: DataFrame, facts: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per table and rule with its required flag, rows checked and violations."""
    raw_response = F.col("raw_api_response")
    is_duplicate = F.col("count") > 1
    fact_rules = {
        "missing_value": F.isnull("id"),
        "bad_year": range_rules()["bad_year"],
        "ratio_range": range_rules()["ratio_range"],
        "flag_disagrees": ~F.col("data_available").eqNullSafe(has_any_measure()),
        "bad_json": raw_response.isNotNull() & ~is_valid_json(raw_response),
    }
    catalog_codes = catalog.groupBy("occupation_code").count()
    fact_codes = facts.groupBy("occupation_code").count()
    joined_codes = fact_codes.join(
        catalog_codes.withColumnRenamed("count", "listed"), "occupation_code", "left"
    )
    results_by_table = {
        "occupation_definitions": [
            _count_row_violations(catalog, {**code_rules(), **description_rules()}),
            _count_key_violations(catalog_codes, "repeated_key", is_duplicate),
        ],
        "wage_facts": [
            _count_row_violations(facts, fact_rules),
            _count_key_violations(
                facts.groupBy("id").count(), "repeated_id", is_duplicate
            ),
            _count_key_violations(
                facts.groupBy(*FACT_KEY).count(), "repeated_key", is_duplicate
            ),
            _count_key_violations(joined_codes, "unknown_code", F.isnull("listed")),
        ],
        "data_refresh_log": [
            _count_row_violations(log, log_rules()),
            _count_key_violations(
                log.groupBy("id").count(), "repeated_id", is_duplicate
            ),
        ],
    }
    labelled_results = [
        result.withColumn("table_name", F.lit(table))
        for table, results in results_by_table.items()
        for result in results
    ]
    is_required = ~F.col("rule").isin(*ADVISORY_RULES)
    return reduce(DataFrame.unionByName, labelled_results).select(
        "table_name", "rule", is_required.alias("required"), "checked", "violations"
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Count quarantined records by source and rule.

    ``only_reason`` counts records that violate no other rule and would pass if this one were fixed.
    """
    reasons = F.split("reasons", ",")
    violations = quarantine.select(
        "source",
        F.explode(reasons).alias("rule"),
        (F.array_size(reasons) == 1).alias("alone"),
        F.get_json_object("record", "$.occupation_code").alias("occupation_code"),
    )
    return violations.groupBy("source", "rule").agg(
        F.count("*").alias("records"),
        F.count_if("alone").alias("only_reason"),
        F.count_distinct("occupation_code").alias("occupations"),
    )
