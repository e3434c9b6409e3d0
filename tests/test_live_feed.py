"""Tests for fetching live feeds. Feeds and failures are simulated, with no network access."""

import io
import json
from email.message import Message
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from riskframe.sources import feed_client
from riskframe.sources.feed_client import FeedClient, Response, http_get
from riskframe.sources.live_feed import fetch_records, fetch_responses
from tests.building import make_df, make_input_table
from tests.comparing import collect_rows

URL = "https://feed.example/events"


def simulate_attempts(*responses, page=1, **client_options):
    """Replay responses to a client in order and return its statuses, requests and retry delays."""
    requests = []
    delays = []
    response_iter = iter(responses)

    def fake_get(url, timeout):
        requests.append((url, timeout))
        response = next(response_iter)
        if isinstance(response, Exception):
            raise response
        return response

    client = FeedClient(fake_get, delays.append, **client_options)
    statuses = [response.http_status for _, response in client.attempts(URL, page)]
    return statuses, requests, delays


def test_client_respects_retry_after():
    statuses, requests, delays = simulate_attempts(
        Response(503, "", 7), Response(503), Response(200, "{}")
    )
    assert statuses == [503, 503, 200]
    assert requests == [(f"{URL}?page=1&page_size=50", 5)] * 3
    assert delays == [7, 1]


def test_client_stops_retrying_after_three_attempts():
    statuses, _, delays = simulate_attempts(
        TimeoutError(), Response(200, '{"resu'), Response(500)
    )
    assert (statuses, delays) == ([None, 200, 500], [0.5, 0.5])


@pytest.mark.parametrize("attempts", [1, 5])
def test_max_attempts_is_configurable(attempts):
    assert (
        simulate_attempts(*[Response(500)] * 9, max_attempts=attempts)[0]
        == [500] * attempts
    )


def test_health_check_is_not_retried():
    assert simulate_attempts(ConnectionRefusedError(), page=0) == (
        [None],
        [(URL, 2)],
        [],
    )


def test_http_get_returns_http_errors_as_responses(monkeypatch):
    headers = Message()
    headers["Retry-After"] = "3"

    def fake_urlopen(url, timeout):
        if url == URL:
            return addinfourl(io.BytesIO('"é"'.encode()), Message(), url, 200)
        raise HTTPError(url, 503, "busy", headers, io.BytesIO(b"later"))

    monkeypatch.setattr(feed_client, "urlopen", fake_urlopen)
    assert http_get(URL, 1) == Response(200, '"é"')
    assert http_get(f"{URL}/busy", 1) == Response(503, "later", 3)


def make_pulls(*hosts):
    return make_df(
        "pull_id bigint, url string, health_url string",
        (
            {
                "pull_id": n,
                "url": f"feed://{host}/events",
                "health_url": f"feed://{host}/health",
            }
            for n, host in enumerate(hosts, 1)
        ),
    )


@pytest.fixture
def client():
    """Return a client for fake feeds with one record per page. The host selects the scenario."""
    requested_urls = set()

    def fake_get(url, timeout):
        parts = urlsplit(url)
        host = parts.netloc
        is_retry = url in requested_urls
        requested_urls.add(url)
        if parts.path == "/health":
            return Response(500 if host == "down" else 200)
        page = int(parse_qs(parts.query)["page"][0])
        if (host == "broken" and page == 3) or (host == "flaky" and not is_retry):
            raise TimeoutError(url)
        num_pages = 130 if host == "long" else 4
        reported_pages = {"silent": None, "modest": 2, "boastful": 2_000_000_000}.get(
            host, num_pages
        )
        results = [{"event_id": f"{host} {page}"}] if page <= num_pages else []
        body = {
            "total_pages": reported_pages,
            "has_more": page < num_pages,
            "results": results,
        }
        return Response(200, json.dumps(body))

    return FeedClient(fake_get, sleep=lambda seconds: None)


@pytest.mark.usefixtures("spark")
def test_fetches_all_pages_or_falls_back_to_backup(client):
    hosts = ("flaky", "silent", "modest", "boastful", "long", "broken", "down")
    backups = make_input_table(
        "feed_snapshots", [{"body": '[{"event_id": "saved"}]'}] * len(hosts)
    )
    records = fetch_records(make_pulls(*hosts), backups, client)
    live_rows = [
        (pull_id, page, f"{host} {page}", "live")
        for pull_id, host in enumerate(hosts[:5], 1)
        for page in range(1, 131 if host == "long" else 5)
    ]
    backup_rows = [(6, 1, "saved", "backup"), (7, 1, "saved", "backup")]
    assert (
        collect_rows(records, "pull_id", "record_no", "event_id", "origin")
        == live_rows + backup_rows
    )


@pytest.mark.usefixtures("spark")
def test_fetch_makes_no_redundant_requests(client):
    responses = fetch_responses(make_pulls("sound", "down", "broken"), client)
    pages = {1: [0, 1, 2, 3, 4], 2: [0], 3: [0, 1, 2, 3, 3, 3, 4]}
    assert collect_rows(responses, "pull_id", "page") == [
        (n, page) for n in pages for page in pages[n]
    ]
