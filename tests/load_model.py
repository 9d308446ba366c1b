"""Pure-Python reference model of the yearly load, processing one load and occupation at a time."""

import json
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

NUMBER_PATTERN = re.compile(r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *")


def _round_half_up(number, places):
    return (
        None
        if number is None
        else number.quantize(Decimal(10) ** -places, ROUND_HALF_UP)
    )


def succeeded_document(body):
    try:
        document = json.loads(body, parse_float=Decimal, parse_int=Decimal)
        return document if document["status"] == "REQUEST_SUCCEEDED" else None
    except (KeyError, TypeError, ValueError):
        return None


def _get_typed_field(obj, name, expected_type):
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, expected_type) else None


def _get_latest_measures(attempts):
    """Return employment, median and mean wage from the latest request's first successful attempt."""
    latest_requested_at = max((row["requested_at"] for row in attempts), default=None)
    sorted_attempts = sorted(
        attempts, key=lambda row: (row["attempt"], row["response_id"])
    )
    bodies = [
        r["body"]
        for r in sorted_attempts
        if r["requested_at"] == latest_requested_at and r["attempt"] <= 3
    ]
    response = next(filter(None, map(succeeded_document, bodies)), None)
    measures = {}
    for series in (
        _get_typed_field(_get_typed_field(response, "Results", dict), "series", list)
        or []
    ):
        first_point = (_get_typed_field(series, "data", list) or [None])[0]
        text = str(_get_typed_field(first_point, "value", (str, Decimal)))
        if (
            NUMBER_PATTERN.fullmatch(text)
            and abs(number := _round_half_up(Decimal(text), 6)) < 10**14
        ):
            measures[(_get_typed_field(series, "seriesID", str) or "")[-2:]] = number
    return measures.get("01"), measures.get("13"), measures.get("04")


def _to_stored_measures(employment, median, mean):
    """Round the measures to their stored scale, or return None if a range check fails."""
    rounded = (
        _round_half_up(employment, 0),
        _round_half_up(median, 2),
        _round_half_up(mean, 2),
    )
    in_range = -(2**31) <= (rounded[0] or 0) < 2**31 and all(
        abs(w or 0) < 10**8 for w in rounded[1:]
    )
    ratio = _round_half_up(mean / median, 4) if mean and median and median > 0 else 0
    return rounded if in_range and abs(ratio) < 100 else None


class ReferenceStore:
    """In-memory store; ``facts`` maps (code, year) to the availability flag and three measures."""

    def __init__(self, catalog, facts, responses):
        self.active = [row for row in catalog if row["is_active"]]
        self.facts = {
            (row["occupation_code"], row["data_year"]): (
                row["data_available"],
                row["employment"],
                row["median_wage"],
                row["mean_wage"],
            )
            for row in facts
        }
        self.attempts = defaultdict(list)
        for row in responses:
            self.attempts[
                row["occupation_code"], row["start_year"], row["end_year"]
            ].append(row)

    def load(self, year, occupation_set, force, landed_by):
        """Run one load and return its status and existing, requested, successful and error counts."""
        existing = sum(
            1 for (_, y), (flag, *_) in self.facts.items() if y == year and flag
        )
        if existing and not force:
            return "skipped", existing, None, None, None
        selected = [
            r
            for r in self.active
            if occupation_set in ("both", r["occupation_category"])
        ]
        successful = errors = 0
        for code in (row["occupation_code"] for row in selected):
            attempts = self.attempts[code, year, year]
            visible_attempts = [
                row
                for row in attempts
                if not landed_by or row["landed_at"] <= landed_by
            ]
            measures = _to_stored_measures(*_get_latest_measures(visible_attempts))
            if measures is None:
                errors += 1
                continue
            available = measures != (None, None, None)
            self.facts[code, year] = (available, *measures)
            successful += available
        status = "success" if errors == 0 else "partial" if successful else "failed"
        return status, existing, len(selected), successful, errors
