"""Deciding what to ask the statistics service for."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemill.domain import validate_occupation_set, validate_year
from wagemill.functions.series import series_ids


@dataclass(frozen=True)
class Sweep:
    """One request per active occupation of a set, for a range of years."""

    occupation_set: str
    start_year: int
    end_year: int

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "occupation_set", validate_occupation_set(self.occupation_set)
        )
        if validate_year(self.start_year) > validate_year(self.end_year):
            raise ValueError(
                f"the years run backwards: {self.start_year} to {self.end_year}"
            )


def is_active_in_set(occupation_set: Column) -> Column:
    """Whether a catalogue row is active and belongs to the set."""
    belongs = (occupation_set == "both") | (
        F.col("occupation_category") == occupation_set
    )
    return F.col("is_active") & belongs


def select_occupations(catalog: DataFrame, occupation_set: str = "both") -> DataFrame:
    """Code and name of the active occupations of a set."""
    selected = catalog.filter(
        is_active_in_set(F.lit(validate_occupation_set(occupation_set)))
    )
    return selected.select("occupation_code", "occupation_name")


def with_payload(requests: DataFrame) -> DataFrame:
    """Add the series ids and the JSON payload to rows of a code, a start and an end year.

    The payload holds no credential: the fetcher adds that only when it sends the request.
    """
    ids = series_ids(F.col("occupation_code"))
    id_columns = {
        f"{measure}_series_id": series_id for measure, series_id in ids.items()
    }
    payload = F.struct(
        F.array(*id_columns).alias("seriesid"),
        F.col("start_year").cast("string").alias("startyear"),
        F.col("end_year").cast("string").alias("endyear"),
    )
    return requests.withColumns(id_columns).withColumn("payload", F.to_json(payload))


def plan_requests(catalog: DataFrame, sweeps: Sequence[Sweep]) -> DataFrame:
    """The requests of all sweeps from one scan. Sweeps that overlap do not ask twice."""
    if not sweeps:
        raise ValueError("there must be at least one sweep")
    ranges = [
        F.when(
            is_active_in_set(F.lit(sweep.occupation_set)),
            F.struct(
                F.lit(sweep.start_year).alias("start_year"),
                F.lit(sweep.end_year).alias("end_year"),
            ),
        )
        for sweep in sweeps
    ]
    asked = F.inline(F.array_distinct(F.array_compact(F.array(*ranges))))
    active = catalog.filter("is_active")
    return with_payload(active.select("occupation_code", asked, "occupation_name"))


def plan_gap_requests(catalog: DataFrame, facts: DataFrame, sweep: Sweep) -> DataFrame:
    """A sweep cut down to one request per unbroken run of years without an available fact.

    ``tried_years`` counts the years of the run that were loaded before and came back empty.
    """
    years = (
        facts.filter(F.col("data_year").between(sweep.start_year, sweep.end_year))
        .groupBy("occupation_code")
        .agg(
            F.collect_list("data_year").alias("stored"),
            F.collect_list(F.when(F.col("data_available"), F.col("data_year"))).alias(
                "available"
            ),
        )
    )
    wanted = F.sequence(F.lit(sweep.start_year), F.lit(sweep.end_year))
    lacking = (
        select_occupations(catalog, sweep.occupation_set)
        .join(years, "occupation_code", "left")
        .withColumn(
            "missing", F.array_except(wanted, F.coalesce("available", F.array()))
        )
    )
    starts = F.filter("missing", lambda year: ~F.array_contains("missing", year - 1))
    ends = F.filter("missing", lambda year: ~F.array_contains("missing", year + 1))
    runs = F.arrays_zip(starts.alias("start_year"), ends.alias("end_year"))
    tried = F.filter(
        "stored", lambda year: year.between(F.col("start_year"), F.col("end_year"))
    )
    return (
        lacking.select("occupation_code", "stored", F.inline(runs))
        .withColumn("tried_years", F.coalesce(F.array_size(tried), F.lit(0)))
        .drop("stored")
    )
