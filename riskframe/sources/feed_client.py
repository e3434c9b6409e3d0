"""HTTP client that executors use to fetch the paginated feed."""

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

from riskframe.rules import (
    ATTEMPTS_PER_PAGE,
    BUSY_WAIT_SECONDS,
    HEALTH_CHECK_PAGE,
    HEALTH_TIMEOUT_SECONDS,
    PAGE_SIZE,
    PAGE_TIMEOUT_SECONDS,
    RETRY_WAIT_SECONDS,
)


class Response(NamedTuple):
    """A feed response. ``http_status`` is None after a timeout or connection error."""

    http_status: int | None
    body: str | None = None
    retry_after: int | None = None


def http_get(url: str, timeout: float) -> Response:
    """Send a GET request. HTTP error statuses are returned rather than raised."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        retry_after = response.headers.get("Retry-After", "").strip()
        return Response(
            response.status,
            response.read().decode("utf-8-sig", errors="replace"),
            int(retry_after) if retry_after.isdecimal() else None,
        )


def _is_complete_page(response: Response) -> bool:
    if response.http_status != HTTPStatus.OK:
        return False
    try:
        return isinstance(json.loads(response.body or ""), dict)
    except ValueError:
        return False


@dataclass(frozen=True)
class FeedClient:
    """Fetches pages with timeouts and retries. Override ``get`` to add e.g. authentication."""

    get: Callable[[str, float], Response] = http_get
    sleep: Callable[[float], None] = time.sleep
    page_size: int = PAGE_SIZE
    page_timeout: float = PAGE_TIMEOUT_SECONDS
    health_timeout: float = HEALTH_TIMEOUT_SECONDS
    max_attempts: int = ATTEMPTS_PER_PAGE

    def __post_init__(self):
        if self.max_attempts < 1:
            raise ValueError("a page needs at least one attempt")

    def attempts(self, url: str, page: int) -> Iterator[tuple[datetime, Response]]:
        """Fetch a page with retries, yielding the timestamp and response of each attempt.

        For the health check, ``url`` is requested once, without pagination parameters.
        """
        if page == HEALTH_CHECK_PAGE:
            yield self._request(url, self.health_timeout)
            return
        query = urlencode({"page": page, "page_size": self.page_size})
        page_url = f"{url}{'&' if '?' in url else '?'}{query}"
        for attempts_left in reversed(range(self.max_attempts)):
            requested_at, response = self._request(page_url, self.page_timeout)
            yield requested_at, response
            if _is_complete_page(response) or not attempts_left:
                return
            self.sleep(self._wait_after(response))

    def _request(self, url: str, timeout: float) -> tuple[datetime, Response]:
        requested_at = datetime.now(timezone.utc)
        try:
            return requested_at, self.get(url, timeout)
        except (OSError, HTTPException):
            return requested_at, Response(None)

    @staticmethod
    def _wait_after(response: Response) -> float:
        if response.http_status != HTTPStatus.SERVICE_UNAVAILABLE:
            return RETRY_WAIT_SECONDS
        return (
            BUSY_WAIT_SECONDS if response.retry_after is None else response.retry_after
        )
