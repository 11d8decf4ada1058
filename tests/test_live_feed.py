"""Tests for fetching the live feed, using local files and stub URL openers."""

import io
import threading
from collections import Counter
from urllib.error import HTTPError

import pytest

from epitally.plans.feed import poll_feed, response_log_table
from epitally.schemas import STATE_GEO
from epitally.sources.live_feed import (
    Feed,
    FetchSettings,
    build_feed_requests,
    fetch,
    build_request_url,
)
from tests.building import multiset, day, make_df, collect_rows


def make_requests(spark, *states: str, template: str = "{state}"):
    requests_df = build_feed_requests(
        make_df(spark, STATE_GEO, [(state,) for state in states]), day(1), day(1)
    )
    return requests_df.withColumn("url", build_request_url(template))


def test_request_url_includes_encoded_state_and_date(spark):
    template = "/{date}?s={state}&t={timestamp}"
    requests_df = make_requests(spark, "Côte + B&C", "Côte + B&C", template=template)
    url = "/2021-10-01?s=C%C3%B4te%20%2B%20B%26C&t=2021-10-01T00:00:00.000Z"
    assert collect_rows(requests_df, "url") == multiset((url,))


def test_rejects_unknown_placeholder_and_reversed_date_range(spark):
    with pytest.raises(ValueError, match="county"):
        build_request_url("{county}")
    with pytest.raises(ValueError, match="before it starts"):
        build_feed_requests(make_df(spark, STATE_GEO, []), day(2), day(1))


def test_polling_refetches_only_empty_or_failed_dates(spark, tmp_path):
    (tmp_path / "A B-2021-10-01.json").write_text(
        '[{"state": "Côte"}]', encoding="utf-8"
    )
    (tmp_path / "A B-2021-10-02.json").write_text("[]")
    log = response_log_table(spark, f"{tmp_path}/log")
    template = tmp_path.as_uri() + "/{state}-{date}.json"
    feed = Feed(
        template,
        make_df(spark, STATE_GEO, [("A B", 1)]),
        FetchSettings(tasks=2, pause=0),
    )

    poll_feed(feed, day(1), day(3), log)
    (tmp_path / "A B-2021-10-02.json").write_text("[{}]")
    poll_feed(feed, day(1), day(1), log)

    log_df = log.read().selectExpr("feed_date", "body", "outcome", "error IS NOT NULL")
    assert collect_rows(log_df) == multiset(
        (day(1), '[{"state": "Côte"}]', "ready", False),
        (day(2), "[]", "empty", False),
        (day(2), "[{}]", "ready", False),
        (day(3), None, "failed", True),
        (day(3), None, "failed", True),
    )
    assert len(collect_rows(log.read(), "response_id")) == 5


def test_only_transient_failures_are_retried(spark):
    attempts = Counter()

    def opener(url: str, timeout: float):
        attempts[url] += 1
        if url == "garbled":
            return io.BytesIO(b"\xff")
        if url == "flaky" and attempts[url] == 3:
            return io.BytesIO(b"[]")
        raise HTTPError(
            url, 404 if url == "gone" else 503, f"try {attempts[url]}", None, None
        )

    requests_df = make_requests(spark, "flaky", "gone", "down", "garbled")
    responses = fetch(
        requests_df, FetchSettings(tasks=1, pause=0, opener=opener)
    ).collect()

    assert {row.state: row.body for row in responses if not row.error} == {
        "flaky": "[]"
    }
    errors = {row.state: row.error for row in responses}
    assert (errors["gone"], errors["down"]) == (
        "HTTP Error 404: try 1",
        "HTTP Error 503: try 3",
    )
    assert "utf-8" in errors["garbled"]


def test_single_task_sends_requests_concurrently(spark):
    barriers = {}

    def opener(url: str, timeout: float):
        barriers.setdefault("all_open", threading.Barrier(4)).wait(timeout)
        return io.BytesIO(b"[]")

    settings = FetchSettings(tasks=1, connections=4, timeout=20, opener=opener)
    responses_df = fetch(make_requests(spark, *"ABCD"), settings)
    assert collect_rows(responses_df, "body") == Counter({("[]",): 4})
