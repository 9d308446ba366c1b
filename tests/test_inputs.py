"""In every input format, a missing column is rejected or defaulted, never read as nulls."""

import pytest

from tests.building import RUN_TIME, occupation, staged
from tests.comparing import values
from wagemill import schemas
from wagemill.operators.catalog import with_defaults
from wagemill.sources.inputs import read_intake, read_table


@pytest.fixture(params=["parquet", "csv", "json"])
def saved(request, tmp_path):
    def save(df):
        path = str(tmp_path / f"rows.{request.param}")
        df.write.options(header=True, ignoreNullFields=False).save(path, request.param)
        return path

    return save


def test_rejects_misnamed_column(spark, make, saved):
    path = saved(
        make.staged(staged("a", 2024, 5)).withColumnRenamed("median_wage", "median")
    )
    with pytest.raises(ValueError, match="lacks the columns median_wage$"):
        read_table(spark, path, schemas.STAGED_WAGES_SCHEMA)


def test_defaults_missing_classification_column_and_preserves_explicit_null(
    spark, make, saved
):
    intake_df = make.intake(occupation("a", line_id=1, scm_function=None)).drop(
        "occupation_level"
    )
    result_df = with_defaults(read_intake(spark, saved(intake_df)), RUN_TIME)
    assert values(result_df, "line_id", "occupation_level", "scm_function") == [
        (1, "Other", None)
    ]


def test_csv_preserves_empty_strings_and_newlines_in_any_column_order(spark, tmp_path):
    path = tmp_path / "lines.csv"
    header = "occupation_name,line_id,occupation_code,occupation_category"
    path.write_text(f'{header}\n"two\nlines",1,"",\n')
    assert values(read_intake(spark, str(path))) == [(1, "", "two\nlines", None)]
