"""Build the records for a batch of loads and compute their effect on the stored facts."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagemill import domain
from wagemill.domain import FACT_KEY, MEASURE_COLUMNS, LINEAGE_COLUMNS
from wagemill.functions.wages import has_any_measure
from wagemill.operators.facts import with_range_reasons
from wagemill.operators.responses import (
    response_precedence,
    archived_body,
    is_candidate_response,
    filter_single_year,
    with_figures,
    with_success_flag,
)
from wagemill.operators.skew import keep_max_per_key
from wagemill.schemas import INT, TEXT, struct_of
from wagemill.session import create_small_df

_SELECTIONS_SCHEMA = struct_of(
    load_number=INT, year=INT, last_period=INT, occupation_category=TEXT
)


@dataclass(frozen=True)
class Load:
    """A load of one year and occupation set. Responses after ``landed_by``, if set, are ignored."""

    year: int = domain.DEFAULT_YEAR
    occupation_set: str = domain.DEFAULT_OCCUPATION_SET
    force: bool = False
    landed_by: datetime | None = None

    def __post_init__(self) -> None:
        domain.validate_year(self.year)
        object.__setattr__(
            self, "occupation_set", domain.validate_occupation_set(self.occupation_set)
        )
        if not isinstance(self.force, bool):
            raise ValueError(f"force must be True or False: {self.force!r}")

    @property
    def scope(self) -> tuple[int, str]:
        """The year and occupation set that identify this load in the log and the journal."""
        return self.year, self.occupation_set

    @property
    def categories(self) -> tuple[str, ...]:
        """The categories included in the occupation set."""
        return domain.get_categories(self.occupation_set)


def _get_period_cutoffs(loads: Mapping[int, Load], year: int) -> list[datetime]:
    """Return the sorted cutoffs splitting a year's responses into periods of equal visibility."""
    return sorted(
        {load.landed_by for load in loads.values() if load.year == year} - {None}
    )


def select_responses_by_period(
    responses: DataFrame, loads: Mapping[int, Load]
) -> DataFrame:
    """Select and decode the top-precedence response per occupation, year and landing ``period``.

    Each body is shuffled and decoded at most once, however many loads use it. Measure and lineage
    columns are null if the period's latest request has no accepted response.
    """
    years = sorted({load.year for load in loads.values()})
    after_cutoff_flags = (
        ((F.col("data_year") == year) & (F.col("landed_at") > F.lit(cutoff))).cast(
            "int"
        )
        for year in years
        for cutoff in _get_period_cutoffs(loads, year)
    )
    year_responses = with_success_flag(
        filter_single_year(responses.filter(F.col("start_year").isin(years)))
    )
    candidates = year_responses.withColumn("as_of", F.col("requested_at")).select(
        *FACT_KEY,
        sum(after_cutoff_flags, F.lit(0)).alias("period"),
        response_precedence().alias("precedence"),
        F.when(is_candidate_response(), F.struct("body", *LINEAGE_COLUMNS)).alias(
            "answer"
        ),
    )
    selected = keep_max_per_key(candidates, [*FACT_KEY, "period"], "precedence")
    raw_response = archived_body().alias("raw_api_response")
    decoded = with_figures(selected.select("*", "answer.*"))
    return decoded.select(
        *FACT_KEY,
        "period",
        "precedence",
        *MEASURE_COLUMNS,
        *LINEAGE_COLUMNS,
        raw_response,
    )


def build_load_records(
    catalog: DataFrame, period_responses: DataFrame, loads: Mapping[int, Load]
) -> DataFrame:
    """Build one range-checked record per load and selected occupation, without the raw response.

    Occupations with no accepted response get a record with null measures. Only the caller's list
    of loads is broadcast.
    """
    selections = [
        (
            load_number,
            load.year,
            [*_get_period_cutoffs(loads, load.year), None].index(load.landed_by),
            category,
        )
        for load_number, load in loads.items()
        for category in load.categories
    ]
    selections_df = F.broadcast(
        create_small_df(catalog.sparkSession, selections, _SELECTIONS_SCHEMA)
    )
    occupations = catalog.filter("is_active").join(selections_df, "occupation_category")
    join_condition = F.expr(
        "code = occupation_code AND year = data_year AND period <= last_period"
    )
    candidates = (
        occupations.withColumnRenamed("occupation_code", "code")
        .join(period_responses.drop("raw_api_response"), join_condition, "left")
        .withColumns({"occupation_code": F.col("code"), "data_year": F.col("year")})
    )
    columns = (
        "load_number",
        *FACT_KEY,
        "occupation_name",
        "period",
        *MEASURE_COLUMNS,
        *LINEAGE_COLUMNS,
    )
    dedup_keys = [*FACT_KEY, "load_number"]
    latest = keep_max_per_key(
        candidates.select(*columns, "precedence"), dedup_keys, "precedence"
    )
    return with_range_reasons(latest.select(*columns))


def with_raw_responses(records: DataFrame, period_responses: DataFrame) -> DataFrame:
    """Join the raw source response onto the records that will be written."""
    join_keys = [*FACT_KEY, "period"]
    return records.join(
        period_responses.select(*join_keys, "raw_api_response"), join_keys, "left"
    ).drop("period")


def count_load_records(records: DataFrame) -> DataFrame:
    """Count requested occupations, valid records with a measure, and rejected records per load."""
    return records.groupBy("load_number").agg(
        F.count("*").alias("requested"),
        F.count_if(F.isnull("reasons") & has_any_measure()).alias("successful"),
        F.count("reasons").alias("errors"),
    )


def compute_load_deltas(facts: DataFrame, valid_records: DataFrame) -> DataFrame:
    """Compute each load's change to the available and total fact counts, applying them in order."""
    existing = facts.select(
        *FACT_KEY, F.coalesce("data_available", F.lit(False)).alias("available")
    )
    incoming = valid_records.select(
        *FACT_KEY, has_any_measure().alias("available"), "load_number"
    )
    load_order_window = Window.partitionBy(*FACT_KEY).orderBy(
        F.asc_nulls_first("load_number")
    )
    return (
        existing.unionByName(incoming, allowMissingColumns=True)
        .withColumn("before", F.lag("available").over(load_order_window))
        .filter(F.isnotnull("load_number"))
        .groupBy("load_number")
        .agg(
            (F.count_if("available") - F.count_if("before")).alias("gained"),
            F.count_if(F.isnull("before")).alias("inserted"),
        )
    )
