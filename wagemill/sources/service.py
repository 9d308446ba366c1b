"""Client for sending planned requests to the statistics API.

The Python code in these tasks is almost entirely network-bound. Response bodies are parsed
downstream, after the attempts have been written to the landing folder.
"""

import json
import math
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wagemill.domain import MAX_ATTEMPTS, REQUEST_KEY
from wagemill.folders import folder_exists, make_folder, materialize
from wagemill.functions.bodies import SUCCESS_STATUS
from wagemill.operators.sieves import prefilter_by_keys
from wagemill.schemas import RESPONSES_SCHEMA, struct_of
from wagemill.sources.landing import read_landing, write_landing

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sends one payload and returns the response body. Raises ``OSError`` if there is no response.
Transport = Callable[[str], str]

_LOTS = 2**40
_ATTEMPT_COLUMNS = (*REQUEST_KEY, "attempt", "fetched_at", "body")
_ATTEMPTS_SCHEMA = struct_of(*(RESPONSES_SCHEMA[name] for name in _ATTEMPT_COLUMNS))


@dataclass(frozen=True)
class HttpTransport:
    """Posts payloads to ``url``. The API key is added only here and is redacted from responses."""

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30.0

    def __post_init__(self) -> None:
        if not self.api_key:
            raise ValueError("the service needs an API key")

    def __call__(self, payload: str) -> str:
        data = json.dumps(
            {**json.loads(payload), "registrationKey": self.api_key}
        ).encode()
        request = urllib.request.Request(
            self.url, data, {"Content-Type": "application/json"}
        )
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return (
                response.read().decode(errors="replace").replace(self.api_key, "[key]")
            )


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses from ``replies`` to simulate a download without calling the API.

    Payloads are matched by exact string equality. If an attempt has several responses, the first
    one recorded is used. An attempt with no response is treated as a transport failure.
    """

    replies: DataFrame

    def attached_to(self, requests: DataFrame) -> DataFrame:
        """Add a ``recorded`` array column with the response body for each attempt of a request."""
        bodies = (
            F.min_by("body", F.when(F.col("attempt") == attempt, F.col("reply_id")))
            for attempt in range(1, MAX_ATTEMPTS + 1)
        )
        candidates = prefilter_by_keys(self.replies, requests.select("payload"))
        recorded = candidates.groupBy("payload").agg(F.array(*bodies).alias("recorded"))
        return requests.join(recorded, "payload", "left")


def _make_replay_transport(bodies: list[str | None] | None) -> Transport:
    remaining = iter(bodies or ())

    def replay(payload: str) -> str:
        if (body := next(remaining, None)) is None:
            raise ConnectionError("nothing came back")
        return body

    return replay


@dataclass
class RateLimitedConnection:
    """A per-task API connection that starts calls at least ``gap_seconds`` apart.

    If ``transport`` is None, responses are replayed from each request's ``recorded`` column.
    """

    transport: Transport | None
    gap_seconds: float
    failure_pause_seconds: float
    free_at: float = 0.0

    def fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send a partition's requests and yield batches with one row per attempt."""
        schema = to_arrow_schema(_ATTEMPTS_SCHEMA)
        result_schema = pa.schema(
            column for column in schema if column.name not in REQUEST_KEY
        )
        for batch in batches:
            request_indices, attempt_records = [], []
            for index, request in enumerate(
                batch.drop_columns(list(REQUEST_KEY)).to_pylist()
            ):
                for attempt in self.attempts(
                    request["payload"], request.get("recorded")
                ):
                    request_indices.append(index)
                    attempt_records.append(attempt)
            keys = batch.select(list(REQUEST_KEY)).take(
                pa.array(request_indices, pa.int64())
            )
            results = pa.RecordBatch.from_pylist(attempt_records, result_schema)
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, *results.columns], schema=schema
            )

    def attempts(
        self, payload: str, recorded: list[str | None] | None = None
    ) -> Iterator[dict]:
        """Retry a request until it succeeds or reaches ``MAX_ATTEMPTS``, yielding each attempt."""
        transport = self.transport or _make_replay_transport(recorded)
        for attempt in range(1, MAX_ATTEMPTS + 1):
            body = self._call(transport, payload)
            yield {"attempt": attempt, "fetched_at": datetime.now(UTC), "body": body}
            if _is_success_response(body):
                return

    def _call(self, transport: Transport, payload: str) -> str | None:
        if (wait_seconds := self.free_at - time.monotonic()) > 0:
            time.sleep(wait_seconds)
        self.free_at = time.monotonic() + self.gap_seconds
        try:
            return transport(payload)
        except (OSError, HTTPException):
            self.free_at = max(
                self.free_at, time.monotonic() + self.failure_pause_seconds
            )
            return None


def _is_success_response(body: str | None) -> bool:
    try:
        return json.loads(body)["status"] == SUCCESS_STATUS
    except (KeyError, TypeError, ValueError):
        return False


@dataclass(frozen=True)
class Fetcher:
    """Calls the API from ``connections`` tasks, which share ``calls_per_second`` equally.

    Retries count toward the rate limit. Keep speculative execution disabled, as it would duplicate
    calls. Attempts are written in chunks of about ``chunk_seconds`` worth of calls, so a crash
    loses at most one chunk.
    """

    transport: Transport | RecordedService
    calls_per_second: float = 2.0
    connections: int = 4
    failure_pause_seconds: float = 1.0
    chunk_seconds: float = 60.0

    def land(
        self, requests: DataFrame, folder: str, requested_at: datetime | None = None
    ) -> None:
        """Send requests (code, year range and payload) and write every attempt to ``folder``.

        Requests already in the folder with the same ``requested_at`` are skipped.
        """
        spark = requests.sparkSession
        transport = self.transport
        requested_at = requested_at or datetime.now(UTC)
        pending = requests.withColumn("requested_at", F.lit(requested_at))
        pending = pending.select(*REQUEST_KEY, "payload")
        if folder_exists(spark, folder):
            landed = read_landing(spark, folder).select(*REQUEST_KEY)
            landed = landed.filter(
                F.col("requested_at") == F.lit(requested_at)
            ).distinct()
            pending = pending.join(landed, list(REQUEST_KEY), "left_anti")
        make_folder(spark, folder)
        if isinstance(transport, RecordedService):
            pending = transport.attached_to(materialize(pending, "unsent"))
            transport = None
        # Sort by hash bucket (``lot``) so each chunk's filter can skip other chunks' row groups.
        bucketed = pending.withColumn(
            "lot", F.pmod(F.xxhash64(*REQUEST_KEY), F.lit(_LOTS))
        )
        pending = materialize(bucketed.sortWithinPartitions("lot"), "requests")

        call_interval = self.connections / self.calls_per_second
        connection = RateLimitedConnection(
            transport, call_interval, self.failure_pause_seconds
        )
        num_chunks = math.ceil(
            pending.count() / max(self.calls_per_second * self.chunk_seconds, 1)
        )
        for chunk in range(num_chunks):
            bucket_range = (
                chunk * _LOTS // num_chunks,
                (chunk + 1) * _LOTS // num_chunks - 1,
            )
            attempts = (
                pending.filter(F.col("lot").between(*bucket_range))
                .repartition(self.connections)
                .mapInArrow(connection.fetch, _ATTEMPTS_SCHEMA)
                .withColumn("response_id", F.xxhash64(*REQUEST_KEY, "attempt"))
                .withColumn("landed_at", F.col("fetched_at"))
            )
            time.sleep(call_interval if chunk else 0)
            write_landing(attempts, folder)
