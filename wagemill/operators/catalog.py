"""Validate and apply inserts, updates and deletes to the occupation catalogue."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill import schemas
from wagemill.domain import CATALOG_DEFAULTS, CLASSIFICATION_COLUMNS
from wagemill.functions.rules import (
    Rules,
    all_violations,
    code_rules,
    description_rules,
    first_violation,
)
from wagemill.operators.skew import (
    aggregate_for_join,
    keep_max_per_key,
    with_timeline_windows,
)

# Columns overwritten by an update.
ATTRIBUTE_COLUMNS = ("occupation_name", *CLASSIFICATION_COLUMNS, "is_active")


def with_defaults(intake: DataFrame, run_time: datetime) -> DataFrame:
    """Add missing catalogue columns with default values. Nulls in existing columns are preserved."""
    defaults = {**CATALOG_DEFAULTS, "created_date": run_time, "updated_date": run_time}
    return intake.withColumns(
        {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in intake.columns
        }
    )


def validate_intake(
    intake: DataFrame, catalog: DataFrame, run_time: datetime
) -> DataFrame:
    """Deduplicate intake rows and add defaults, all rejection ``reasons`` and a ``verdict``.

    The verdict is the first rejection reason, or ``added``. If several valid rows share a new
    code, the one with the lowest ``line_id`` is added.
    """
    intake = with_defaults(intake, run_time)
    row_rules = {**code_rules(), **description_rules()}
    valid_rows = intake.filter(first_violation(row_rules).isNull()).select(
        "occupation_code", "line_id"
    )
    existing_codes = catalog.select("occupation_code", F.lit(True).alias("stored"))
    code_lookup = aggregate_for_join(
        valid_rows.unionByName(existing_codes, allowMissingColumns=True),
        ["occupation_code"],
        F.min("line_id").alias("first_line"),
        F.max("stored").alias("stored"),
    )
    is_duplicate = F.isnull("stored") & (F.col("line_id") > F.col("first_line"))
    rules = {**row_rules, "code_exists": F.col("stored"), "duplicate": is_duplicate}
    status = F.coalesce(first_violation(rules), F.lit("added"))
    joined = intake.distinct().join(code_lookup, "occupation_code", "left")
    return joined.select(
        *intake.columns, all_violations(rules).alias("reasons"), status.alias("verdict")
    )


def change_rules() -> Rules:
    """Return the validation rules for a change, excluding the check that its code exists."""
    is_update = F.col("change_type").eqNullSafe("update")
    is_delete = F.col("change_type").eqNullSafe("delete")
    return {
        "bad_type": ~(is_update | is_delete),
        **{
            name: is_update & is_violated
            for name, is_violated in description_rules().items()
        },
    }


def validate_changes(changes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate changes and add ``reasons``: all violated rules, or null for a valid change."""
    existing_codes = catalog.select("occupation_code", F.lit(True).alias("known"))
    joined = changes.distinct().join(existing_codes, "occupation_code", "left")
    reasons = all_violations({"unknown_code": F.isnull("known"), **change_rules()})
    return joined.select(*changes.columns, reasons.alias("reasons"))


def get_deleted_codes(changes: DataFrame) -> DataFrame:
    """Return the distinct occupation codes that have a delete change."""
    return (
        changes.filter(F.col("change_type") == "delete")
        .select("occupation_code")
        .distinct()
    )


def merge_changes(catalog: DataFrame, valid_changes: DataFrame) -> DataFrame:
    """Merge valid changes into the catalogue. Any delete is final; otherwise the latest update applies."""
    flagged = valid_changes.withColumn("deletes", F.col("change_type") == "delete")
    final_changes = keep_max_per_key(
        flagged, ["occupation_code"], "deletes", "changed_at", "change_id"
    )
    update = F.struct(*ATTRIBUTE_COLUMNS, F.col("changed_at").alias("updated_date"))
    merge_source = final_changes.select(
        "occupation_code", "deletes", update.alias("update")
    )
    merged_row = F.coalesce("update", F.struct(*ATTRIBUTE_COLUMNS, "updated_date"))
    return (
        catalog.join(merge_source, "occupation_code", "left")
        .filter(~F.col("deletes").eqNullSafe(True))
        .select("occupation_code", "created_date", merged_row.alias("row"))
        .select("*", "row.*")
        .select(*schemas.CATALOG_SCHEMA.names)
    )


def catalog_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: every version of each occupation with its validity period.

    The stored row is version 1. A valid update creates a version only if it changes an attribute,
    and the earliest delete ends the history. All three event types are unioned into one timeline
    to avoid a lookup join: an event applies if it follows the stored row and no delete precedes it.
    """
    key_columns = ["occupation_code"]
    state = F.struct(*ATTRIBUTE_COLUMNS)
    valid_changes = changes.filter(first_violation(change_rules()).isNull())
    is_delete = F.col("change_type") == "delete"
    events = keep_max_per_key(
        valid_changes, [*key_columns, "changed_at"], is_delete, "change_id"
    ).select(
        *key_columns,
        F.when(~is_delete, state).alias("state"),
        F.col("changed_at").alias("valid_from"),
    )
    initial_states = catalog.select(*key_columns, state.alias("state"))
    timeline = events.unionByName(initial_states, allowMissingColumns=True)
    transitions = (
        with_timeline_windows(timeline, key_columns, "valid_from", ["state"])
        .filter(~F.col("state").eqNullSafe(F.col("previous.state")))
        .select(*timeline.columns)
    )
    existence_delta = (
        F.when(F.isnull("valid_from"), 1).when(F.isnull("state"), -1).otherwise(0)
    )
    versions = with_timeline_windows(
        transitions, key_columns, "valid_from", ["valid_from"], summed=existence_delta
    )
    return versions.filter(F.col("total") == 1).select(
        *key_columns,
        F.col("position").cast("int").alias("version"),
        "state.*",
        "valid_from",
        F.col("following.valid_from").alias("valid_to"),
    )


def catalog_as_of(catalog: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the catalogue at ``as_of``."""
    changes_to_date = changes.filter(F.col("changed_at") <= F.lit(as_of))
    return merge_changes(
        catalog, changes_to_date.filter(first_violation(change_rules()).isNull())
    )
