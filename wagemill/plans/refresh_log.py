"""Load audit trail: a journal entry before the first write and a log row after the last."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import functions as F

from wagemill import domain, schemas
from wagemill.functions.messages import (
    MESSAGE_PREFIX,
    MESSAGE_SEPARATOR,
    REASON_SEPARATOR,
)
from wagemill.session import create_small_df
from wagemill.sources.store import JOURNAL, LOG, Store, Table

# Upper bound on the messages that fit in error_details, assuming empty names and reasons.
MAX_MESSAGES = domain.MAX_ERROR_DETAILS_BYTES // len(MESSAGE_PREFIX + REASON_SEPARATOR)

# The (year, occupation set) pair that a load targets.
Scope = tuple[int, str]


@dataclass(frozen=True)
class LogEntry:
    """A refresh log row without its id. Validated on creation; never holds credentials."""

    refresh_date: datetime
    data_year: int
    occupation_set: str
    occupations_requested: int
    occupations_successful: int
    api_calls_made: int
    refresh_duration_seconds: int | None = None
    error_count: int = 0
    error_details: str | None = None
    refresh_status: str = "success"

    def __post_init__(self) -> None:
        domain.validate_year(self.data_year)
        if self.occupation_set not in domain.OCCUPATION_SETS:
            raise ValueError(f"unknown occupation set {self.occupation_set!r}")
        if self.refresh_status not in domain.REFRESH_STATUSES:
            raise ValueError(f"unknown refresh status {self.refresh_status!r}")
        if None in (
            self.occupations_requested,
            self.occupations_successful,
            self.api_calls_made,
        ):
            raise ValueError("the requested, successful and call counts are required")


def error_details(messages: Iterable[str]) -> str | None:
    """Join whole messages, shortest first, up to the column's byte limit. Return None if empty."""
    included = []
    remaining_bytes = domain.MAX_ERROR_DETAILS_BYTES + len(MESSAGE_SEPARATOR)
    for message in sorted(messages, key=lambda text: (len(text.encode()), text)):
        remaining_bytes -= len(message.encode()) + len(MESSAGE_SEPARATOR)
        if remaining_bytes < 0:
            break
        included.append(message)
    return MESSAGE_SEPARATOR.join(included) or None


class AuditTrail:
    """A snapshot of the refresh log and load journal at the start of a load batch.

    For each category in its set, a journal entry records the expected number of log rows covering
    that year and category: the current count plus one. Appending such a row, from any load,
    therefore completes the entry in the same write. A scope with a pending entry was interrupted.
    """

    def __init__(self, store: Store) -> None:
        self._store = store
        audit_df = store.log.unionByName(store.read(JOURNAL), allowMissingColumns=True)
        scope_stats_df = audit_df.groupBy(
            "data_year", "occupation_set", "category"
        ).agg(
            F.count("id").alias("logged"),
            F.max("id").alias("last_id"),
            F.max("runs_expected").alias("expected"),
        )
        rows = (
            scope_stats_df.collect()
        )  # At most 255 years x 7 (set, nullable category) pairs
        self._covering = Counter()
        for row in rows:
            for category in domain.get_categories(row.occupation_set):
                self._covering[row.data_year, category] += row.logged
        self._next_id = 1 + max((row.last_id for row in rows if row.logged), default=0)
        self.unfinished = {
            (row.data_year, row.occupation_set)
            for row in rows
            if (row.expected or 0) > self._covering[row.data_year, row.category]
        }

    def begin(self, scopes: Iterable[Scope], run_time: datetime) -> None:
        """Append journal entries for these scopes before their loads write any data."""
        entries = [
            (
                year,
                occupation_set,
                category,
                self._covering[year, category] + 1,
                run_time,
            )
            for year, occupation_set in set(scopes)
            for category in domain.get_categories(occupation_set)
        ]
        self._append(JOURNAL, entries)

    def finish(self, entries: Sequence[LogEntry]) -> None:
        """Append log rows with sequential ids, starting after the maximum stored id."""
        columns = schemas.REFRESH_LOG_SCHEMA.names[1:]
        rows = [
            (log_id, *(getattr(entry, column, None) for column in columns))
            for log_id, entry in enumerate(entries, start=self._next_id)
        ]
        self._append(LOG, rows)

    def _append(self, table: Table, rows: list[tuple]) -> None:
        """Append rows as one file per year partition, since each load adds only one or two."""
        self._store.append(
            table, create_small_df(self._store.spark, rows, table.schema).coalesce(1)
        )
