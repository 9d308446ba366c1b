"""Jobs that validate records and upsert them into the fact table."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemill.domain import FACT_KEY, MEASURE_COLUMNS
from wagemill.folders import materialize, write_and_read
from wagemill.functions.wages import rounded_figures
from wagemill.operators.facts import (
    validate_staged,
    get_latest_records,
    build_fact_inserts,
    match_records,
    build_fact_updates,
    with_range_reasons,
)
from wagemill.operators.reports import filter_available
from wagemill.operators.requests import select_occupations
from wagemill.operators.responses import range_history
from wagemill.session import cached, run_concurrently
from wagemill.sources.store import FACTS, Store


@dataclass(frozen=True)
class MergeResult:
    """Result of an upsert: the merge id on the facts it wrote and its lowest inserted id, if any."""

    merge_id: str
    first_id: int | None

    def action(self) -> Column:
        """Classify a stored fact as inserted, updated or kept by this upsert."""
        return (
            F.when(~F.col("merge_id").eqNullSafe(self.merge_id), "kept")
            .when(F.col("id") >= self.first_id, "inserted")
            .otherwise("updated")
        )


def upsert(
    store: Store, records: DataFrame, run_time: datetime, only_newer: bool = False
) -> MergeResult:
    """Insert or replace one fact per record, at a cost that scales with the input.

    Records must have passed validation and be unique per occupation and year. Matching reads the
    key and provenance columns of their target buckets, and only buckets with an insert or update
    are rewritten. The maximum stored id is computed only if there are inserts.
    """
    records = store.placed(FACTS, records)
    target_partitions = records.select(*FACTS.partition_columns).distinct().collect()
    matches = match_records(
        records, store.read_partitions(FACTS, target_partitions), only_newer
    )
    with cached(matches) as changes:
        insert_flags = changes.groupBy(*FACTS.partition_columns).agg(
            F.bool_or(F.isnull("stored"))
        )
        changed_partitions = {
            (year, bucket): has_inserts
            for year, bucket, has_inserts in insert_flags.collect()
        }
        upserts, first_id = build_fact_updates(changes), None
        if any(changed_partitions.values()):
            first_id = (store.facts.agg(F.max("id")).first()[0] or 0) + 1
            upserts = upserts.union(build_fact_inserts(changes, first_id, run_time))
        merge_result = MergeResult(uuid.uuid4().hex, first_id)
        if changed_partitions:
            unchanged_df = store.read_without(
                FACTS, changed_partitions, changes.select(*FACT_KEY)
            )
            tagged_upserts = upserts.withColumn(
                "merge_id", F.lit(merge_result.merge_id)
            )
            store.replace_partitions(
                FACTS, unchanged_df.unionByName(store.gathered(FACTS, tagged_upserts))
            )
    return merge_result


def _merge_validated(
    store: Store,
    source: str,
    validated_df: DataFrame,
    run_time: datetime | None,
    to_records: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> MergeResult:
    """Quarantine rows that have ``reasons``, and upsert the rest after applying ``to_records``."""
    run_time = run_time or datetime.now(UTC)
    validated_df = materialize(validated_df, "checked-records")
    accepted_df = validated_df.filter(F.isnull("reasons"))
    records = to_records(accepted_df).withColumn("updated_date", F.lit(run_time))
    _, merge_result = run_concurrently(
        store.spark,
        lambda: store.quarantine(
            source, validated_df.filter(F.isnotnull("reasons")), run_time
        ),
        lambda: upsert(store, records, run_time),
    )
    return merge_result


def merge_staged(
    store: Store, staged: DataFrame, run_time: datetime | None = None
) -> MergeResult:
    """Quarantine rejected staged records and upsert the latest accepted record for each key."""

    def prepare_latest_records(accepted_df: DataFrame) -> DataFrame:
        column_mapping = {"raw_response": "raw_api_response", "staged_at": "as_of"}
        return get_latest_records(accepted_df).withColumnsRenamed(column_mapping)

    validated_df = validate_staged(staged, store.catalog)
    return _merge_validated(
        store, "staged_wages", validated_df, run_time, prepare_latest_records
    )


def load_missing_years(
    store: Store, responses: DataFrame, run_time: datetime | None = None
) -> MergeResult:
    """Backfill missing years for active occupations from responses to multi-year requests.

    This is the load step for ``plan_gap_requests``. It never replaces an available fact.
    A year's measures may come from several responses, so no raw response is archived.
    """
    missing_df = (
        range_history(responses)
        .join(filter_available(store.facts), list(FACT_KEY), "left_anti")
        .join(select_occupations(store.catalog), "occupation_code")
    )
    return _merge_validated(
        store, "range_history", with_range_reasons(missing_df), run_time
    )


def split_staged(staged: DataFrame, catalog: DataFrame, output_path: str) -> DataFrame:
    """Validate staged records without merging them, and return the result for each.

    Accepted records are written to ``<output_path>/accepted`` with the fact table's types, and
    rejected ones to ``<output_path>/quarantine`` with their original values and rejection reasons.
    """
    validated_df = materialize(validate_staged(staged, catalog), "checked-records")
    rounded_df = (
        validated_df.filter(F.isnull("reasons"))
        .drop("reasons")
        .withColumns(rounded_figures())
    )
    accepted_df, rejected_df = run_concurrently(
        staged.sparkSession,
        lambda: write_and_read(rounded_df, f"{output_path}/accepted"),
        lambda: write_and_read(
            validated_df.filter(F.isnotnull("reasons")), f"{output_path}/quarantine"
        ),
    )
    validation_results = accepted_df.unionByName(
        rejected_df.drop(*MEASURE_COLUMNS), allowMissingColumns=True
    )
    return validation_results.select(
        "stage_id",
        *FACT_KEY,
        F.isnull("reasons").alias("accepted"),
        "reasons",
        *MEASURE_COLUMNS,
    )
