"""Jobs that add, update and delete occupations."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.folders import materialize
from wagemill.operators.catalog import (
    validate_changes,
    get_deleted_codes,
    validate_intake,
    merge_changes,
)
from wagemill.operators.skew import keep_max_per_key
from wagemill.session import run_concurrently
from wagemill.sources.store import CATALOG, FACTS, Store, Table


def write_intake_lines(
    store: Store, validated_df: DataFrame, run_time: datetime
) -> None:
    """Append the lines whose verdict is ``added`` to the catalogue and quarantine the rest."""
    is_added = F.col("verdict") == "added"
    rejected_df = validated_df.drop("created_date", "updated_date").filter(~is_added)
    run_concurrently(
        store.spark,
        lambda: store.quarantine("catalog_intake", rejected_df, run_time),
        lambda: store.append(CATALOG, validated_df.filter(is_added)),
    )


def extend_catalog(
    store: Store, intake_df: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Append new, valid intake lines to the catalogue and quarantine the rest.

    Existing rows are never modified. Returns the verdict for each line.
    """
    run_time = run_time or datetime.now(UTC)
    validated_df = materialize(
        validate_intake(intake_df, store.catalog, run_time), "intake"
    )
    write_intake_lines(store, validated_df, run_time)
    return validated_df.select("line_id", "occupation_code", "verdict")


def _delete_rows(store: Store, table: Table, codes: DataFrame) -> None:
    """Delete rows matching ``codes``, which must be distinct, modifying only affected partitions."""
    table_df = store.placed(table, store.read(table))
    flagged_df = table_df.join(
        codes.withColumn("doomed", F.lit(True)), "occupation_code", "left"
    )
    by_partition = flagged_df.groupBy(F.struct(*table.partition_columns))
    counts = by_partition.agg(F.count("doomed"), F.count("*")).collect()
    if partitions_to_rewrite := [
        partition for partition, matched, total in counts if 0 < matched < total
    ]:
        store.replace_partitions(
            table, store.read_without(table, partitions_to_rewrite, codes)
        )
    store.drop_partitions(
        table, [partition for partition, matched, total in counts if matched == total]
    )


def delete_occupations(store: Store, codes: DataFrame) -> None:
    """Delete occupations and their facts, facts first so that an interruption leaves no orphans."""
    distinct_codes = materialize(
        codes.select("occupation_code").distinct(), "deleted-codes"
    )
    _delete_rows(store, FACTS, distinct_codes)
    _delete_rows(store, CATALOG, distinct_codes)


def apply_catalog_changes(
    store: Store, changes: DataFrame, run_time: datetime | None = None
) -> None:
    """Merge accepted updates and deletes into the catalogue and quarantine the rejected ones.

    If a run is interrupted before it drops an emptied category partition, the occupations moved
    out of it exist in both categories. Stored rows are therefore deduplicated by code first, so
    that a rerun completes the move.
    """
    run_time = run_time or datetime.now(UTC)
    validated_df = materialize(validate_changes(changes, store.catalog), "changes")
    accepted_df = validated_df.filter(F.isnull("reasons"))
    rejected_df = validated_df.filter(F.isnotnull("reasons"))
    deduplicated_df = keep_max_per_key(
        store.catalog, ["occupation_code"], "updated_date"
    )
    merged_df = merge_changes(deduplicated_df, accepted_df)
    remaining_categories, *_ = run_concurrently(
        store.spark,
        lambda: {
            category
            for (category,) in merged_df.select(CATALOG.partition).distinct().collect()
        },
        lambda: store.quarantine("catalog_changes", rejected_df, run_time),
        lambda: _delete_rows(store, FACTS, get_deleted_codes(accepted_df)),
    )
    store.replace_partitions(CATALOG, merged_df)
    store.drop_partitions(
        CATALOG, set(store.partitions(CATALOG)) - remaining_categories
    )
