"""Streaming jobs that monitor the statistics API and its clients.

Each job drops response bodies before its first shuffle, deduplicates by response ID, and records
only the changes from each batch.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from wagemill.domain import MAX_ATTEMPTS, REQUEST_KEY
from wagemill.functions.bodies import has_succeeded
from wagemill.functions.clock import MICROS_PER_HOUR, MICROS_PER_MINUTE, period_number
from wagemill.operators.skew import keep_max_per_key
from wagemill.schemas import INT, LONG, TEXT, TIMESTAMP, struct_of
from wagemill.streaming.runner import (
    BatchTable,
    ReportTable,
    Trigger,
    deduplicate_responses,
    drop_malformed_lines,
    start,
)

FAILURE_WINDOWS_SCHEMA = struct_of(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    responses=LONG,
    failures=LONG,
    late=LONG,
    failure_rate=DoubleType(),
)
EXHAUSTED_REQUESTS_SCHEMA = struct_of(
    occupation_code=TEXT,
    start_year=INT,
    end_year=INT,
    requested_at=TIMESTAMP,
    failures=LONG,
    transport_failures=LONG,
    last_failed_at=TIMESTAMP,
)
BURST_CELLS_SCHEMA = struct_of(
    occupation_code=TEXT,
    cell=LONG,
    first_fetch=TIMESTAMP,
    last_fetch=TIMESTAMP,
    responses=LONG,
)


class FailureWindowsJob:
    """Tracks failure rate and late arrivals in 1-hour fetch-time windows sliding by 15 minutes."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.windows = BatchTable(f"{folder}/windows", FAILURE_WINDOWS_SCHEMA)

    def start(self, responses_df: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the stream."""
        delay = (F.unix_micros("landed_at") - F.unix_micros("fetched_at")).alias(
            "delay"
        )
        is_failed = (~has_succeeded(F.col("body"))).alias("failed")
        counts_df = (
            deduplicate_responses(
                drop_malformed_lines(responses_df).select(
                    "response_id", "fetched_at", is_failed, delay
                )
            )
            .groupBy(F.window("fetched_at", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("responses"),
                F.count_if("failed").alias("failures"),
                F.count_if(F.col("delay") > MICROS_PER_HOUR).alias("late"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                    "failure_rate": F.col("failures") / F.col("responses"),
                }
            )
        )
        return start(counts_df, self.folder, self.windows.write, "update", trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest metrics for each window, including open windows."""
        return self.windows.read_latest(spark, ["window_start"])


class ExhaustedRequestsJob:
    """Tracks requests for which every allowed attempt has arrived and failed.

    Once all attempts for a request have arrived, each update is merged into the previous
    snapshot, so a late-arriving success removes the request from the report.
    """

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.exhausted = ReportTable(f"{folder}/exhausted", EXHAUSTED_REQUESTS_SCHEMA)

    def start(self, responses_df: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the stream."""
        attempts_df = (
            drop_malformed_lines(responses_df)
            .filter(F.col("attempt") <= MAX_ATTEMPTS)
            .withColumns(
                {"succeeded": has_succeeded(F.col("body")), "no_body": F.isnull("body")}
            )
        )
        arrival_flags = [
            F.bool_or(F.col("attempt") == n) for n in range(1, MAX_ATTEMPTS + 1)
        ]
        requests_df = (
            deduplicate_responses(attempts_df.drop("body", "landed_at"))
            .groupBy(*REQUEST_KEY)
            .agg(
                F.count("*").alias("failures"),
                F.count_if("no_body").alias("transport_failures"),
                F.max("fetched_at").alias("last_failed_at"),
                F.bool_or("succeeded").alias("answered"),
                F.least(*arrival_flags).alias("all_landed"),
            )
        )
        return start(
            requests_df.filter("all_landed"),
            self.folder,
            self._write,
            "update",
            trigger,
        )

    def _write(self, updates_df: DataFrame, batch_id: int) -> None:
        previous_df = self.exhausted.read(updates_df.sparkSession)
        combined_df = updates_df.unionByName(previous_df, allowMissingColumns=True)
        latest_df = keep_max_per_key(combined_df, REQUEST_KEY, F.isnotnull("answered"))
        self.exhausted.write(
            latest_df.filter(~F.col("answered").eqNullSafe(True)), batch_id
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the exhausted requests as of the latest batch."""
        return self.exhausted.read(spark)


class FetchBurstsJob:
    """Sessionizes each occupation's API calls into bursts, splitting on gaps over ``gap_minutes``.

    A session window would send all calls for a heavily polled occupation to one task. To avoid
    this skew, calls are grouped into tumbling windows (``cell``) as long as the gap, so calls in
    the same window always belong to the same burst. Each batch writes the time range and count of
    its new calls per window. Reads merge the windows into bursts, processing at most 48 per
    occupation per day by default, regardless of call volume.
    """

    def __init__(self, folder: str, gap_minutes: int = 30) -> None:
        self.folder = folder
        self.gap = gap_minutes * MICROS_PER_MINUTE
        self.cells = BatchTable(f"{folder}/cells", BURST_CELLS_SCHEMA)

    def start(self, responses_df: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start or resume the stream."""
        calls_df = drop_malformed_lines(responses_df).select(
            "response_id",
            "occupation_code",
            period_number("fetched_at", self.gap).alias("cell"),
            F.col("fetched_at").alias("first_fetch"),
            F.col("fetched_at").alias("last_fetch"),
            F.lit(1).alias("responses"),
        )
        return start(
            deduplicate_responses(calls_df), self.folder, self._write, "append", trigger
        )

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        self.cells.write(self._combined(batch_df, "cell"), batch_id)

    @staticmethod
    def _combined(intervals_df: DataFrame, group_column: str) -> DataFrame:
        return intervals_df.groupBy("occupation_code", group_column).agg(
            F.min("first_fetch").alias("first_fetch"),
            F.max("last_fetch").alias("last_fetch"),
            F.sum("responses").alias("responses"),
        )

    def read(self, spark: SparkSession, min_responses: int = 4) -> DataFrame:
        """Return bursts with at least ``min_responses`` calls, including ongoing bursts."""
        window_spec = Window.partitionBy("occupation_code").orderBy("cell")
        gap_micros = F.unix_micros("first_fetch") - F.unix_micros(
            F.lag("last_fetch").over(window_spec)
        )
        sessionized_df = (
            self._combined(self.cells.read(spark), "cell")
            .withColumn("opens", gap_micros > self.gap)
            .withColumn("burst", F.count_if("opens").over(window_spec))
        )
        bursts_df = self._combined(sessionized_df, "burst").drop("burst")
        return bursts_df.filter(F.col("responses") >= min_responses)
