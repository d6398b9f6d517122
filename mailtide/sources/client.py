"""Executor-side HTTP client. Each worker (lane) sends requests sequentially over one connection, with retries."""

import http.client
import itertools
import json
import os
import re
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import urlsplit

OK, REFUSED, GAVE_UP = "ok", "refused", "gave_up"

# Live response IDs are the epoch time in microseconds times this number, plus the worker index.
MAX_WORKERS = 1_024

_JSON_WHITESPACE = " \t\n\r"
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


class Response(NamedTuple):
    """The result of one request attempt. Status and body are None after a timeout or connection error."""

    response_id: int
    fetched_at: datetime
    http_status: int | None
    body: str | None


# Takes a request and lazily yields one response per attempt.
Sender = Callable[[Mapping], Iterator[Response]]

# Takes a worker index and returns a context manager that provides the worker's sender.
Transport = Callable[[int], AbstractContextManager[Sender]]


@dataclass(frozen=True)
class FetchPolicy:
    """Concurrency and retry limits. Retries use exponential backoff with `pause_growth` as the multiplier."""

    max_in_flight: int = 15
    max_attempts: int = 3
    first_pause_seconds: float = 1.0
    pause_growth: float = 2.0

    def __post_init__(self) -> None:
        if not 1 <= self.max_in_flight <= MAX_WORKERS:
            raise ValueError(f"max_in_flight must be from 1 to {MAX_WORKERS}")
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")

    def pause_after(self, attempt: int) -> float:
        return self.first_pause_seconds * self.pause_growth ** (attempt - 1)


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _loads(text: str) -> object:
    return json.loads(text, parse_int=str, parse_constant=_reject_json_constant)


def _loads_without_recursion(text: str) -> object:
    """Parse each array and object separately, innermost first, using `[]` as a placeholder for nested ones."""
    stack, position = [([], [])], 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in ("[", "{"):
            stack[-1][0].append(text[position : token.start()] + "[]")
            stack.append(([], []))
            position = token.start()
        elif token[0] in ("]", "}") and len(stack) > 1:
            parts, children = stack.pop()
            container = _loads("".join(parts) + text[position : token.end()])
            position = token.end()
            items = (
                container.items()
                if isinstance(container, dict)
                else enumerate(container)
            )
            for key, value in zip(
                [key for key, value in items if value == []], children, strict=False
            ):
                container[key] = value
            stack[-1][1].append(container)
    (parts, values), *unclosed = stack
    if unclosed or "".join([*parts, text[position:]]).strip(_JSON_WHITESPACE) != "[]":
        raise ValueError("Not exactly one JSON value")
    return values[0]


def parse_json_object(body: str | None) -> dict | None:
    """Parse `body` as a JSON object of any depth, keeping integers as strings. Return None for any other input."""
    try:
        try:
            value = _loads(body or "")
        except RecursionError:
            value = _loads_without_recursion(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def fetch_with_retries(
    responses: Iterator[Response],
    policy: FetchPolicy,
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[str, list[Response]]:
    """Run one request with retries, and return its outcome and all responses received.

    Stops on HTTP 200 with a JSON object body, or on a non-retryable client error (any 4xx except 429).
    All other failures are retried until `policy.max_attempts` is reached.
    """
    received = []
    for attempt, response in enumerate(
        itertools.islice(responses, policy.max_attempts), start=1
    ):
        received.append(response)
        status = response.http_status
        if status == http.client.OK and parse_json_object(response.body) is not None:
            return OK, received
        if (
            status is not None
            and 400 <= status < 500
            and status != http.client.TOO_MANY_REQUESTS
        ):
            return REFUSED, received
        if attempt < policy.max_attempts:
            sleep(policy.pause_after(attempt))
    return GAVE_UP, received


@contextmanager
def replay_transport(lane: int) -> Iterator[Sender]:
    """Yield a sender that replays the responses in each request's `recorded` column.

    If only the `good` flag was recorded, a successful response gets an empty JSON object as its body.
    """

    def build_response(
        response_id: int,
        fetched_at: datetime,
        http_status: int | None,
        **fields: object,
    ) -> Response:
        return Response(
            response_id,
            fetched_at,
            http_status,
            "{}" if fields.get("good") else fields.get("body"),
        )

    yield lambda request: (
        build_response(**response) for response in request["recorded"] or ()
    )


@dataclass(frozen=True)
class HttpsTransport:
    """Sends GET requests to endpoints under `base_url` over one keep-alive connection per worker.

    The API key is read from the executor environment variable named by `key_variable`, so it never
    appears in a plan, closure, log or result. For multiple accounts, include `{account_id}` in the
    variable name. Redirects are not followed, so the key is never sent to another host.
    """

    base_url: str
    key_variable: str = "MAILTIDE_API_KEY"
    timeout_seconds: float = 30.0
    connect: Callable[..., http.client.HTTPConnection] = http.client.HTTPSConnection

    def __post_init__(self) -> None:
        if urlsplit(self.base_url).scheme != "https":
            raise ValueError("The service's address must start with https://")

    @contextmanager
    def __call__(self, lane: int) -> Iterator[Sender]:
        url = urlsplit(self.base_url)
        response_ids = _generate_response_ids(lane)
        with closing(
            self.connect(url.netloc, timeout=self.timeout_seconds)
        ) as connection:

            def send(request: Mapping) -> Iterator[Response]:
                path = f"{url.path.rstrip('/')}/{request['endpoint']}"
                while True:
                    status, body = _get(connection, path, self._api_key(request))
                    yield Response(
                        next(response_ids),
                        datetime.now(UTC).replace(tzinfo=None),
                        status,
                        body,
                    )

            yield send

    def _api_key(self, request: Mapping) -> str:
        env_var = self.key_variable.format_map(request)
        api_key = os.environ.get(env_var, "").strip()
        # Validate here because http.client would leak a malformed key in its error message.
        if not (api_key and api_key.isascii() and api_key.isprintable()):
            raise RuntimeError(
                f"The executors' environment variable {env_var} holds no usable API key"
            )
        return api_key


def _get(
    connection: http.client.HTTPConnection, path: str, api_key: str
) -> tuple[int | None, str | None]:
    try:
        connection.request(
            "GET", path, headers={"accept": "application/json", "api-key": api_key}
        )
        response = connection.getresponse()
        return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        connection.close()
        return None, None


def _generate_response_ids(lane: int) -> Iterator[int]:
    """Yield IDs that are unique across workers and increase over time, so later responses supersede earlier ones."""
    timestamp_micros = 0
    while True:
        timestamp_micros = max(timestamp_micros + 1, time.time_ns() // 1_000)
        yield timestamp_micros * MAX_WORKERS + lane
