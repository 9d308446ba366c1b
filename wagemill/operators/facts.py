"""Checking records, completing them as facts, and merging them with stored facts.

A *record* has an occupation code, a year and three unrounded figures. It may also bring other
columns of a stored fact, such as the response to archive and its origin.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill import schemas
from wagemill.domain import FACT_KEY, MEASURE_COLUMNS, LINEAGE_COLUMNS
from wagemill.functions.bodies import is_valid_json
from wagemill.functions.rules import all_violations, code_rules, range_rules
from wagemill.functions.series import MEASURE_SUFFIXES, series_ids
from wagemill.functions.wages import derived_fields, has_any_measure, rounded_figures
from wagemill.operators.reports import sort_by_avg_wage, level_summary, with_catalog
from wagemill.operators.responses import parse_responses
from wagemill.operators.skew import keep_max_per_key, get_salt_count

SERIES_ID_COLUMNS = {
    measure: f"bls_{measure}_series_id" for measure in MEASURE_SUFFIXES
}

# What a fact keeps for life, however often its figures are replaced.
IDENTITY_COLUMNS = ("id", "created_date", *SERIES_ID_COLUMNS.values())


@cache
def _derivable_fields() -> dict[str, Column]:
    ids = series_ids(F.col("occupation_code"))
    id_columns = {column: ids[measure] for measure, column in SERIES_ID_COLUMNS.items()}
    return {**derived_fields(), **id_columns}


def with_derived_fields(rows: DataFrame) -> DataFrame:
    """Add hourly wages, the mean-to-median ratio, its skew label and the three series ids."""
    return rows.withColumns(_derivable_fields())


def to_stored_schema(facts: DataFrame) -> DataFrame:
    """Give facts the stored columns that they lack: derived where possible, otherwise null."""
    derivable = _derivable_fields()
    return facts.withColumns(
        {
            field.name: derivable.get(field.name, F.lit(None).cast(field.dataType))
            for field in schemas.STORED_FACTS_SCHEMA
            if field.name not in facts.columns
        }
    )


def with_range_reasons(records: DataFrame) -> DataFrame:
    """Add ``reasons``: why the store's types cannot hold a record, or null if they can."""
    return records.withColumn("reasons", all_violations(range_rules()))


def staged_rejection_reasons(known: Column) -> Column:
    """Every rule that a staged record breaks, given whether the catalogue knows its code."""
    code = code_rules()
    archive = F.col("raw_response")
    return all_violations(
        {
            **code,
            "unknown_code": ~code["bad_code"] & ~known,
            **range_rules(),
            "bad_json": archive.isNotNull() & ~is_valid_json(archive),
        }
    )


def validate_staged(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each staged record once, with its original values and its ``reasons`` for refusal."""
    codes = catalog.select("occupation_code", F.lit(True).alias("known"))
    records = staged.dropDuplicates(["stage_id"]).join(codes, "occupation_code", "left")
    return records.select(
        *staged.columns, staged_rejection_reasons(F.isnotnull("known")).alias("reasons")
    )


def get_latest_records(accepted: DataFrame) -> DataFrame:
    """Per occupation and year, the staged record made last; on a tie, the one that came last."""
    return keep_max_per_key(accepted, FACT_KEY, "staged_at", "stage_id")


def assign_surrogate_ids(rows: DataFrame, first_id: int) -> DataFrame:
    """Give rows with distinct fact keys distinct ids from ``first_id`` up, without a global sort.

    Rows are hashed into lanes, and lane ``k`` of ``n`` hands out ``k``, ``k + n``, ``k + 2n`` and
    so on. The ids are nearly dense, and a task that is run again hands out the same ones.
    """
    lanes = get_salt_count(rows)
    lane = F.pmod(F.xxhash64(*FACT_KEY), F.lit(lanes))
    turn = (
        F.row_number().over(Window.partitionBy(lane).orderBy(*FACT_KEY)).cast("long")
        - 1
    )
    return rows.withColumn("id", turn * lanes + lane + first_id)


def _records_to_facts(records: DataFrame) -> DataFrame:
    """Accepted records as facts. Derived fields come from the figures before rounding."""
    rounded = to_stored_schema(records).withColumns(
        {**rounded_figures(), "data_available": has_any_measure()}
    )
    return rounded.selectExpr(*schemas.STORED_FACTS_SCHEMA.names)


def precedence(fact: Column) -> Column:
    """Greater for later figures, then for a lower attempt, then for a lower response id."""
    return F.struct(
        fact["as_of"].alias("as_of"),
        F.bitwise_not(fact["attempt"]).alias("attempt"),
        F.bitwise_not(fact["response_id"]).alias("response_id"),
    )


def match_records(
    records: DataFrame, facts: DataFrame, only_newer: bool = False
) -> DataFrame:
    """Add to each record the identity of the ``stored`` fact that it replaces, or null.

    With ``only_newer``, a record is dropped unless its origin takes precedence over that fact's.
    Neither the figures nor the archives of the facts are read.
    """
    stored = facts.select(
        *FACT_KEY, F.struct(*IDENTITY_COLUMNS, *LINEAGE_COLUMNS).alias("stored")
    )
    matched = records.join(stored, list(FACT_KEY), "left")
    if not only_newer:
        return matched
    return matched.filter(
        precedence(F.struct(*LINEAGE_COLUMNS)) > precedence(F.col("stored"))
    )


def build_fact_updates(matched: DataFrame) -> DataFrame:
    """The facts that records replace: all but their identity is new, even where it is null."""
    identity = {name: F.col(f"stored.{name}") for name in IDENTITY_COLUMNS}
    return _records_to_facts(
        matched.filter(F.isnotnull("stored")).withColumns(identity)
    )


def build_fact_inserts(
    matched: DataFrame, first_id: int, created: datetime
) -> DataFrame:
    """The facts that records add, with ids from ``first_id`` up."""
    new = assign_surrogate_ids(matched.filter(F.isnull("stored")), first_id)
    return _records_to_facts(new.withColumn("created_date", F.lit(created)))


def levels_from_responses(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """The pay-by-level report of the latest year, straight from landed responses.

    All years are summarised and the latest is picked afterwards, so bodies are decoded only once.
    """
    records = with_range_reasons(parse_responses(responses))
    storable = records.filter(F.col("data_available") & F.isnull("reasons"))
    summary = level_summary(catalog, storable.withColumns(rounded_figures()))
    newest_first = Window.orderBy(F.desc("data_year"))  # one row per level and year
    ranked = summary.withColumn("year_rank", F.rank().over(newest_first))
    return sort_by_avg_wage(ranked.filter(F.col("year_rank") == 1).drop("year_rank"))


def refresh_impact_preview(
    catalog: DataFrame, facts: DataFrame, responses: DataFrame
) -> DataFrame:
    """What a forced reload would do to the fact of each active occupation and requested year."""
    checked = with_range_reasons(parse_responses(responses)).withColumns(
        rounded_figures()
    )
    stored = facts.select(*FACT_KEY, F.struct(*MEASURE_COLUMNS).alias("old"))
    wiped = [
        F.isnotnull(f"old.{figure}") & F.isnull(figure) for figure in MEASURE_COLUMNS
    ]
    effect = (
        F.when(F.isnotnull("reasons"), "refused")
        .when(F.isnull("old"), "insert")
        .when(F.greatest(*wiped), "loses_data")
        .when(F.col("old") != F.struct(*MEASURE_COLUMNS), "revised")
        .otherwise("unchanged")
    )
    compared = checked.join(stored, list(FACT_KEY), "left")
    return with_catalog(compared, catalog.filter("is_active")).select(
        *FACT_KEY,
        effect.alias("effect"),
        F.col("old.median_wage").alias("old_median_wage"),
        F.when(F.isnull("reasons"), F.col("median_wage")).alias("new_median_wage"),
    )
