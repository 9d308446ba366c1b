"""Streaming ingestion jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from wagemill.domain import FACT_KEY, MEASURE_COLUMNS, LINEAGE_COLUMNS
from wagemill.folders import read_json_file, write_json_file
from wagemill.functions.wages import has_any_measure, rounded_figures
from wagemill.operators import responses as landed
from wagemill.operators.facts import (
    get_latest_records,
    precedence,
    staged_rejection_reasons,
    with_range_reasons,
)
from wagemill.operators.reports import with_catalog
from wagemill.operators.skew import keep_max_per_key
from wagemill.plans.facts import upsert
from wagemill.schemas import (
    ANNUAL_WAGE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    UNROUNDED,
    struct_of,
)
from wagemill.session import cached
from wagemill.sources.landing import quarantine_malformed_lines
from wagemill.sources.store import CATALOG, FACTS, QUARANTINE, Store
from wagemill.streaming.runner import (
    BatchTable,
    BucketTable,
    ReportTable,
    Trigger,
    broken_line,
    deduplicate_responses,
    drop_malformed_lines,
    start,
)

POINTS_SCHEMA = struct_of(
    response_id=LONG,
    series_position=INT,
    point_position=INT,
    occupation_code=TEXT,
    measure=TEXT,
    point_year=INT,
    parsed_value=UNROUNDED,
)
UNREADABLE_SCHEMA = struct_of(response_id=LONG, occupation_code=TEXT, body=TEXT)
LEVEL_SUMMARY_SCHEMA = struct_of(
    occupation_level=TEXT,
    data_year=INT,
    occupation_count=LONG,
    total_employment=LONG,
    avg_median_wage=DecimalType(14, 6),
    min_median_wage=ANNUAL_WAGE,
    max_median_wage=ANNUAL_WAGE,
)
CURRENT_RECORDS_SCHEMA = struct_of(
    occupation_code=TEXT,
    data_year=INT,
    staged_at=TIMESTAMP,
    stage_id=LONG,
    employment=INT,
    median_wage=ANNUAL_WAGE,
    mean_wage=ANNUAL_WAGE,
    bucket=INT,
)
WAGE_TOTAL = DecimalType(20, 2)
BUCKET_TOTALS_SCHEMA = struct_of(
    *(field for field in LEVEL_SUMMARY_SCHEMA if field.name != "avg_median_wage"),
    medians=LONG,
    median_total=WAGE_TOTAL,
    bucket=INT,
)


class SeriesPointsJob:
    """Writes each data point from successful responses to a long-format table exactly once.

    The state is the set of seen response IDs. Unparseable bodies are written to ``quarantine``.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.points = BatchTable(f"{folder}/points", POINTS_SCHEMA)
        self.quarantine = BatchTable(f"{folder}/quarantine", UNREADABLE_SCHEMA)

    def start(self, responses_df: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the stream."""
        decoded_df = landed.with_decoded_body(
            drop_malformed_lines(responses_df)
        ).select(
            "response_id",
            "occupation_code",
            F.when(F.col("succeeded"), F.col("series")).alias("series"),
            F.when(~F.col("readable"), F.col("body")).alias("body"),
        )
        return start(
            deduplicate_responses(decoded_df),
            self.folder,
            self._write,
            "append",
            trigger,
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.points.write(landed.explode_series_points(batch_df), batch_id)
            self.quarantine.write(batch_df.dropna(subset="body"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all data points written so far."""
        return self.points.read(spark)


class FactRefreshJob:
    """Upserts single-year responses into the fact table as they arrive.

    Unlike a forced load, it never nulls out a fact: only responses with a valid measure are used.
    Each fact records its lineage and is overwritten only by a record with higher precedence. The
    stream is therefore stateless, and stale or duplicate responses cause no updates or file
    rewrites. Malformed landing lines are quarantined.
    """

    def __init__(self, store: Store, folder: str) -> None:
        self.store = store
        self.folder = folder

    def start(self, responses_df: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the stream."""
        malformed_line = broken_line(responses_df)
        is_single_year = F.col("start_year") == F.col("end_year")
        decoded_df = landed.with_figures(
            responses_df.filter(malformed_line.isNotNull() | is_single_year)
        )
        records_df = decoded_df.filter(
            malformed_line.isNotNull()
            | landed.is_candidate_response() & has_any_measure()
        ).select(
            malformed_line.alias("broken_line"),
            "occupation_code",
            F.col("start_year").alias("data_year"),
            *MEASURE_COLUMNS,
            F.col("body").alias("raw_api_response"),
            F.col("requested_at").alias("as_of"),
            "attempt",
            "response_id",
            F.col("fetched_at").alias("updated_date"),
        )
        return start(
            with_range_reasons(records_df), self.folder, self._write, "append", trigger
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        # The stream runs in its own session, so each session must refresh to see the other's writes.
        store = Store(batch_df.sparkSession, self.store.location, self.store.database)
        store.refresh(CATALOG, FACTS, QUARANTINE)
        with cached(batch_df):
            self._merge(store, batch_df, datetime.now(UTC))
        self.store.refresh(FACTS, QUARANTINE)

    @staticmethod
    def _merge(store: Store, batch_df: DataFrame, run_time: datetime) -> None:
        malformed_count, invalid_count = batch_df.agg(
            F.count("broken_line"), F.count("reasons")
        ).first()
        records_df = drop_malformed_lines(batch_df)
        active_df = store.catalog.filter("is_active")
        if malformed_count:
            quarantine_malformed_lines(store, batch_df)
        if invalid_count:
            rejected_df = records_df.dropna(subset="reasons").join(
                active_df, "occupation_code", "left_semi"
            )
            store.quarantine("landed_responses", rejected_df, run_time)
        valid_df = records_df.filter(F.isnull("reasons"))
        latest_df = keep_max_per_key(
            valid_df, FACT_KEY, precedence(F.struct(*LINEAGE_COLUMNS))
        )
        upsert(
            store,
            latest_df.join(active_df, "occupation_code", "left_semi"),
            run_time,
            only_newer=True,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current fact table."""
        return Store.open(spark, self.store.location, self.store.database).facts


class LevelSummaryJob:
    """Aggregates wages by level and year over the latest staged record per occupation and year.

    A correction retracts the previous record's contribution, but min and max do not support
    retraction. The latest records are therefore stored in hash buckets, and each batch recomputes
    totals only for the affected buckets. The number of ``buckets`` (one per core by default) is
    fixed on first start. The first batch with a given catalog recomputes all totals, since
    occupation levels may have changed.
    """

    def __init__(
        self, catalog: DataFrame, folder: str, buckets: int | None = None
    ) -> None:
        self.catalog = catalog
        self.folder = folder
        self.current = BucketTable(f"{folder}/current", CURRENT_RECORDS_SCHEMA)
        self.totals = ReportTable(f"{folder}/totals", BUCKET_TOTALS_SCHEMA)
        self.summary = ReportTable(f"{folder}/summary", LEVEL_SUMMARY_SCHEMA)
        self._buckets = buckets or catalog.sparkSession.sparkContext.defaultParallelism
        self._totals_match_catalog = False

    def start(self, staged_df: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the stream. Unknown codes are dropped later by the catalog join."""
        spark = staged_df.sparkSession
        settings_path = f"{self.folder}/stream.json"
        if read_json_file(spark, settings_path) is None:
            write_json_file(spark, settings_path, {"buckets": self._buckets})
        bucket = F.pmod(
            F.xxhash64(*FACT_KEY),
            F.lit(read_json_file(spark, settings_path)["buckets"]),
        )
        valid_df = staged_df.filter(
            staged_rejection_reasons(known=F.lit(True)).isNull()
        )
        records_df = valid_df.withColumns(
            {**rounded_figures(), "bucket": bucket.cast("int")}
        )
        records_df = records_df.select(*CURRENT_RECORDS_SCHEMA.names)
        return start(records_df, self.folder, self._write, "append", trigger)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df):
            buckets = [
                bucket for (bucket,) in batch_df.select("bucket").distinct().collect()
            ]
            is_affected = F.col("bucket").isin(buckets)
            existing_df = self.current.read(spark).filter(is_affected)
            self.current.write(get_latest_records(batch_df.unionByName(existing_df)))
        is_stale = is_affected if self._totals_match_catalog else F.lit(True)
        recomputed_df = self._bucket_totals(
            self.current.read(spark).filter(is_stale & has_any_measure())
        )
        self.totals.write(
            recomputed_df.unionByName(self.totals.read(spark).filter(~is_stale)),
            batch_id,
        )
        self._totals_match_catalog = True
        self.summary.write(self._added_up(self.totals.read(spark)), batch_id)

    def _bucket_totals(self, current_df: DataFrame) -> DataFrame:
        enriched_df = with_catalog(current_df, self.catalog, "occupation_level")
        return enriched_df.groupBy("bucket", "occupation_level", "data_year").agg(
            F.count("*").alias("occupation_count"),
            F.sum("employment").alias("total_employment"),
            F.min("median_wage").alias("min_median_wage"),
            F.max("median_wage").alias("max_median_wage"),
            F.count("median_wage").alias("medians"),
            F.sum("median_wage").alias("median_total"),
        )

    @staticmethod
    def _added_up(totals_df: DataFrame) -> DataFrame:
        mean = F.try_divide(F.sum("median_total").cast(WAGE_TOTAL), F.sum("medians"))
        return totals_df.groupBy("occupation_level", "data_year").agg(
            F.sum("occupation_count").alias("occupation_count"),
            F.sum("total_employment").alias("total_employment"),
            mean.cast(LEVEL_SUMMARY_SCHEMA["avg_median_wage"].dataType).alias(
                "avg_median_wage"
            ),
            F.min("min_median_wage").alias("min_median_wage"),
            F.max("max_median_wage").alias("max_median_wage"),
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the summary published by the latest batch."""
        return self.summary.read(spark)
