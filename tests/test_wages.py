"""Tests for derived wage fields and range validation, using exact fractions as the reference."""

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import staged
from tests.comparing import records, values
from wagemill.domain import DERIVED_FIELDS
from wagemill.functions.wages import LEFT_SKEWED, RIGHT_SKEWED, SYMMETRIC
from wagemill.operators.facts import with_derived_fields, with_range_reasons


def round_half_up(value: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def compute_derived_rows(make, wage_pairs):
    rows = [staged("a", 2024, median, mean_wage=mean) for median, mean in wage_pairs]
    derived_df = with_derived_fields(make.staged(*rows))
    return records(with_range_reasons(derived_df).orderBy("stage_id"))


def test_derived_fields_handle_boundaries_rounding_ties_and_nulls(make):
    cases = {
        (83200, 87360): ("40.00", "42.00", "1.0500", SYMMETRIC),
        (100000, 115000): ("48.08", "55.29", "1.1500", SYMMETRIC),
        (100000, 115001): ("48.08", "55.29", "1.1500", RIGHT_SKEWED),
        (100000, 85000): ("48.08", "40.87", "0.8500", SYMMETRIC),
        (100000, 84999): ("48.08", "40.86", "0.8500", LEFT_SKEWED),
        (52052, -52052): ("25.03", "-25.03", "-1.0000", LEFT_SKEWED),
        (0, 41600): ("0.00", "20.00", "None", "None"),
        (None, 41600): ("None", "20.00", "None", "None"),
        (41600, None): ("20.00", "None", "None", "None"),
        (100, 10000): ("0.05", "4.81", "None", RIGHT_SKEWED),
        ("99999800.01", "4999.99"): ("48076.83", "2.40", "0.0000", LEFT_SKEWED),
    }
    actual = [
        tuple(str(row[name]) for name in DERIVED_FIELDS)
        for row in compute_derived_rows(make, cases)
    ]
    assert actual == list(cases.values())


WAGES = st.decimals(min_value=-(10**8) + 1, max_value=10**8 - 1, places=6)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(WAGES, WAGES), min_size=40, max_size=40))
def test_quotient_rounding_matches_exact_arithmetic(make, wage_pairs):
    for row in compute_derived_rows(make, wage_pairs):
        median = Fraction(row["median_wage"])
        mean = Fraction(row["mean_wage"])
        ratio = round_half_up(mean / median, 4) if median > 0 else None
        overflows = ratio is not None and abs(ratio) >= 100
        assert row["median_hourly"] == round_half_up(median / 2080, 2)
        assert row["wage_ratio"] == (None if overflows else ratio)
        assert row["reasons"] == ("ratio_range" if overflows else None)


def test_ranges_are_validated_after_rounding(make):
    staged_df = make.staged(
        staged("fits", 1901, "99999999.994999", employment="2147483647.499999"),
        staged(
            "over", 2156, "-99999999.995", employment="-2147483648.5", mean_wage=10**8
        ),
        staged("ratio fits", 2155, 100, mean_wage="9999.994999"),
        staged("ratio over", None, 100, mean_wage="-9999.995"),
    )
    assert values(with_range_reasons(staged_df), "occupation_code", "reasons") == [
        ("fits", None),
        ("over", "bad_year,employment_range,median_range,mean_range"),
        ("ratio fits", None),
        ("ratio over", "bad_year,ratio_range"),
    ]


def test_series_ids_are_padded_but_never_truncated(make):
    staged_df = make.staged(staged("7-4-7", 2024), staged("12-345678", 2024))
    assert values(with_derived_fields(staged_df), "bls_median_wage_series_id") == [
        ("OEUN000000000000000074713",),
        ("OEUN00000000000001234567813",),
    ]
