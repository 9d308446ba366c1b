"""Test the fetcher with a fake URL, API key and responses. No test makes network calls."""

import io
import json
from urllib.error import HTTPError

import pytest

from tests.building import RUN_TIME, make_success_body, occupation
from tests.comparing import values
from wagemill.operators.requests import Sweep, plan_requests
from wagemill.operators.responses import parse_responses
from wagemill.sources import service
from wagemill.sources.landing import read_landing, write_landing


class FakeClock:
    """Fake ``time`` module whose clock advances only on calls to ``sleep``."""

    now = 100.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def test_requests_are_rate_limited_and_attempted_at_most_three_times(monkeypatch):
    clock, call_times = FakeClock(), []
    bodies = iter(
        [None, "<html>", make_success_body(1), "{}", "null", "[]", make_success_body(2)]
    )
    monkeypatch.setattr(service, "time", clock)

    def transport(payload):
        call_times.append(clock.now - 100)
        if (body := next(bodies)) is None:
            raise TimeoutError
        return body

    connection = service.RateLimitedConnection(
        transport, gap_seconds=0.5, failure_pause_seconds=1
    )
    assert [len(list(connection.attempts("{}"))) for _ in range(3)] == [3, 3, 1]
    assert call_times == [0, 1, 1.5, 2, 2.5, 3, 3.5]


def test_api_key_is_sent_but_redacted_from_response_and_repr(monkeypatch):
    def raise_forbidden(request, timeout):
        api_key = json.loads(request.data)["registrationKey"]
        raise HTTPError(
            request.full_url, 403, "no", {}, io.BytesIO(f"bad {api_key}".encode())
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_forbidden)
    transport = service.HttpTransport("https://service.invalid/", "made-up-key")
    assert transport('{"seriesid":[]}') == "bad [key]"
    assert "made-up-key" not in repr(transport)
    with pytest.raises(ValueError, match="API key"):
        service.HttpTransport("https://service.invalid/", "")


def test_all_attempts_are_written_and_rerun_fetches_only_missing_requests(
    spark, make, tmp_path
):
    body = make_success_body(median=5)

    def transport(payload):
        if "00000201" in payload:
            raise ConnectionError
        return body

    fetcher = service.Fetcher(transport, 1000, 2, 0)
    path = str(tmp_path / "landing")
    for codes in ("12", "123"):
        catalog = make.catalog(*map(occupation, codes))
        fetcher.land(
            plan_requests(catalog, [Sweep("core", 2024, 2024)]), path, RUN_TIME
        )

    landing_df = read_landing(spark, path)
    assert values(landing_df, "occupation_code", "attempt", "requested_at") == [
        (code, attempt, RUN_TIME) for code, attempt in zip("12223", [1, 1, 2, 3, 1])
    ]
    assert landing_df.select("response_id").distinct().count() == 5
    assert values(parse_responses(landing_df), "median_wage") == [(None,), (5,), (5,)]


def test_crash_loses_only_the_in_flight_chunk(spark, make, tmp_path, monkeypatch):
    body = make_success_body(1)
    path = str(tmp_path / "landing")
    writes = []
    fetcher = service.Fetcher(lambda payload: body, 1000, 1, 0, chunk_seconds=0.01)
    catalog = make.catalog(*(occupation(str(i)) for i in range(30)))
    requests = plan_requests(catalog, [Sweep("core", 2024, 2024)])

    def crash_in_second_chunk(attempts, folder):
        if writes:
            raise InterruptedError
        writes.append(write_landing(attempts, folder))

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(service, "write_landing", crash_in_second_chunk)
        fetcher.land(requests, path, RUN_TIME)
    assert 0 < read_landing(spark, path).count() < 30
    fetcher.land(requests, path, RUN_TIME)
    landing_df = read_landing(spark, path)
    assert values(landing_df, "occupation_code") == values(catalog, "occupation_code")
