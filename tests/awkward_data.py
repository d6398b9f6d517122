"""A small dataset in which nearly every row is an edge case.

All data, including the addresses and malformed response bodies, is synthetic.
"""

import itertools
import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta

from mailtide.sources.periods import DEFAULT_PERIODS, Period
from tests.support import (
    FETCHED_AT,
    Event,
    campaign,
    event,
    make_campaign_item,
    page,
    stats,
)

IP_ADDRESS = "192.0.2.77"
MAIL_ADDRESS = "someone@inbox.example"

TIMESTAMP_STRINGS = [
    "2022-01-01T00:30:00.000+01:00",
    "2021-12-31T22:00-04:00",
    "2022-03-13T02:30:00",
    "2022-06-30 23:59:59.999999Z",
    "2022-11-06T01:30-00:30",
    "2022-12-31",
    "2022-12-31T09:00:00.000Z",
    "2023-01-01T13:00+14:00",
    "2023-02-10T08:00:00.5Z",
    "2023-03-12",
    "2023-03-12T09:00Z",
    "2022-02-30",
    "2022-05-01T24:00",
    "2022-05-01T10:00+14:30",
    "2022-09-?? 09h30",
    "2022-05-01\n",
    "undefined",
    "",
]

SUBJECTS = [
    "News for {{ contact.VILLE }}",
    "CONTACT.ville garden news",
    "contact_VILLE garden",
    "contact.VİLLE İstanbul",
    'The "garden"\nnews {{ a\nb }} été été 🌱',
    "ÉTÉ {{ unclosed ΟΔΟΣ",
    "1 2 3",
    "",
]

LINKS = [
    "https://a.example/x",
    "HTTPS://A.example/x/?utm=1",
    "https://a.example/X#top",
    "http://a.example:8080//",
    "https://É.example",
    "https://b.example?next=/y",
    "https://b.example/y",
    "https:///empty-host",
    ' https://b.example/"q",\\z ',
    "https://b.example/line\nbreak\r\nand\rmore",
    "mailto:desk@b.example",
    "NULL",
    '"',
    "\n",
    "",
    None,
]

# Every time threshold the jobs use, tested at the exact value and one microsecond on either side.
_BOUNDARY_SECONDS = [
    0,
    2,
    4,
    10,
    1_800,
    3_600,
    86_400,
    72 * 3_600,
    168 * 3_600,
    100 * 86_400,
]
_DELAYS = [
    timedelta(seconds=boundary, microseconds=offset)
    for boundary in _BOUNDARY_SECONDS
    for offset in (-1, 0, 0, 1)
]

_BAD_RESPONSES = [
    (200, ""),
    (200, None),
    (200, '{"opened": [{"campaignId": 1'),
    (200, "{} <html>"),
    (200, "{},{}"),
    (200, "[{}]"),
    (200, "null"),
    (200, "{'count': 1}"),
    (200, '{"count": 1,}'),
    (200, '{"score": NaN}'),
    (201, "{}"),
    (403, "{}"),
    (404, '{"code": "unknown"}'),
    (429, '{"code": "slow_down"}'),
    (503, "{}"),
    (None, None),
]

CONTACTS = [-5, 0, *range(1, 24), 2**62]
MONITOR, MASS_MAILING = 1, 7


def _send_time(campaign_id: int) -> datetime:
    """Return a weekly send time at 02:30, which falls in the Los Angeles DST gap on 2022-03-13."""
    return datetime(2021, 12, 26, 2, 30) + timedelta(weeks=campaign_id % 64)


def campaigns(rng: random.Random) -> list[tuple]:
    rows = [
        campaign(
            campaign_id, f"{_send_time(campaign_id).isoformat()}Z", rng.choice(SUBJECTS)
        )
        for campaign_id in range(125)
    ]
    rows += [
        campaign(rng.randrange(135), timestamp, rng.choice(SUBJECTS), "Älter")
        for timestamp in TIMESTAMP_STRINGS * 2
    ]
    rows += [
        (3, "Letter", "2022-05-01T09:00:00Z", "News", test_sent, "classic", "sent")
        for test_sent in (None, True)
    ]
    return rows + rng.sample(rows, 8)


def mail_events(rng: random.Random) -> list[Event]:
    rows = []
    for campaign_id in range(128):
        audience = (
            CONTACTS[2 + campaign_id // 16 : 10 + campaign_id // 16]
            if campaign_id % 2
            else CONTACTS[17:23] + [rng.choice(CONTACTS)]
        )
        for contact in (
            CONTACTS if campaign_id == MASS_MAILING else {MONITOR, *audience}
        ):
            sent_at = _send_time(campaign_id) + rng.choice(_DELAYS[:4])
            if rng.random() < 0.95:
                rows.append(event("delivered", contact, campaign_id, sent_at))
            has_opens = contact == MONITOR or (
                contact % 5 and campaign_id % 64 != 40 and rng.random() < 0.9
            )
            for _ in range(rng.choice([1, 1, 3]) if has_opens else 0):
                count = rng.choice([None, 0, 1, 9])
                rows.append(
                    event(
                        "opened",
                        contact,
                        campaign_id,
                        sent_at + rng.choice(_DELAYS),
                        count=count,
                    )
                )
            delays = rng.choice([_DELAYS, _DELAYS[:16]])
            for _ in range(rng.choice([0, 0, 1, 6]) if contact % 10 else 0):
                link = rng.choice(LINKS)
                count = rng.choice([None, 0, -1, 2])
                rows.append(
                    event(
                        "clicked",
                        contact,
                        campaign_id,
                        sent_at + rng.choice(delays),
                        link,
                        count,
                    )
                )
    rows += [
        event(event_type, 50, 3, "2022-02-01")
        for event_type in ("Opened", " opened", "", "a/b=c")
    ]
    rows += [
        event("opened", 51, campaign_id, "1969-12-31T23:59:59.5", "https://a.example/x")
        for campaign_id in (0, 30, 999)
    ]
    rows += [
        event("opened", 52, campaign_id, _send_time(campaign_id))
        for campaign_id in (2, 6, 20, 24, 50)
    ]
    duplicates = rng.sample(rows, 100)
    max_event_time = datetime(2023, 7, 1)
    ages = [*_DELAYS[1::3], *[timedelta(days=28) + offset for offset in _DELAYS[:4]]]
    recent_deliveries = [
        event("delivered", 60 + n, 500 + n % 3, max_event_time - age)
        for n, age in enumerate(ages)
    ]
    return (
        rows
        + duplicates
        + recent_deliveries
        + [event("opened", 60, 500, max_event_time)]
    )


def _generate_responses(
    rng: random.Random, make_body: Callable[[], dict]
) -> list[tuple[int | None, str | None]]:
    """Generate (status, body) pairs for one request's attempts: none, successes, failures or a mix."""
    attempts = rng.choice(["", "g", "g", "g", "gg", "bg", "gb", "b", "bbbg"])
    indent = rng.choice([None, 1])
    return [
        (
            (200, f" {json.dumps(make_body(), indent=indent)}\n")
            if outcome == "g"
            else rng.choice(_BAD_RESPONSES)
        )
        for outcome in attempts
    ]


def _drop_or_null_fields(rng: random.Random, fields: dict) -> dict:
    """Return a copy of `fields` with entries randomly dropped or set to null."""
    retained_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.04
    }
    return {
        name: None if rng.random() < 0.04 else value
        for name, value in retained_fields.items()
    }


def _generate_pages(
    rng: random.Random, items_key: str, page_size: int, make_item: Callable[[], dict]
) -> list[tuple]:
    ids, rows = itertools.count(1), []
    totals = [
        None,
        0,
        -3,
        1,
        page_size,
        page_size + 1,
        3 * page_size,
        2 * page_size,
        4 * page_size,
        2 * page_size,
    ]
    for account, total in enumerate(totals):

        def make_body(total: int | None = total) -> dict:
            items = [
                _drop_or_null_fields(rng, make_item())
                for _ in range(rng.choice([0, 4, 9]))
            ]
            return _drop_or_null_fields(
                rng, {"count": total if rng.random() < 0.9 else 5, items_key: items}
            )

        for offset, limit in [
            (0, 1),
            (0, 50),
            (7, page_size),
            (-page_size, page_size),
            *[(n * page_size, page_size) for n in range(4)],
        ]:
            rows += [
                page(next(ids), account, offset, limit, body, status)
                for status, body in _generate_responses(rng, make_body)
            ]
    complete_body = {"count": 1, items_key: [make_item()]}
    rows += [
        page(next(ids), 90, 0, 1, complete_body),
        page(next(ids), 90, 0, page_size, complete_body),
        page(next(ids), 91, 0, page_size, complete_body),
    ]
    return rows + rng.sample(rows, 8)


def stats_responses(rng: random.Random, events: list[Event]) -> list[tuple]:
    def make_event_item(contact: int, event_type: str) -> dict:
        source_event = rng.choice(
            [
                row
                for row in events
                if (row.contact_id, row.event_type) == (contact, event_type)
            ]
            or events
        )
        event_time = rng.choice(
            [f"{source_event.event_time.isoformat()}Z", rng.choice(TIMESTAMP_STRINGS)]
        )
        fields = {
            "campaignId": source_event.campaign_id,
            "eventTime": event_time,
            "count": rng.choice([0, 1, 9, 12]),
        }
        return _drop_or_null_fields(
            rng, {**fields, "url": source_event.link, "ip": IP_ADDRESS, "CampaignId": 1}
        )

    ids, rows = itertools.count(1), []
    for contact in [*CONTACTS, 77]:

        def make_body(contact: int = contact) -> dict:
            duplicate_open = {"campaignId": 3, "eventTime": "2022-03-31T23:59:59Z"}
            links = [
                make_event_item(contact, "clicked")
                for _ in range(rng.choice([0, 1, 3]))
            ]
            arrays = {
                "delivered": [
                    make_event_item(contact, "delivered")
                    for _ in range(rng.randrange(3))
                ],
                "opened": [
                    duplicate_open,
                    duplicate_open,
                    *[
                        make_event_item(contact, "opened")
                        for _ in range(rng.randrange(3))
                    ],
                ],
                "clicked": [
                    _drop_or_null_fields(rng, {"campaignId": 3, "links": links}),
                    {"campaignId": 4},
                ],
                "extra": {
                    "a.b": [[{"": None}], 3],
                    "a": {"b": {}},
                    "email": MAIL_ADDRESS,
                },
            }
            return rng.choice(
                [{}, {"opened": []}, *[_drop_or_null_fields(rng, arrays)] * 4]
            )

        for period in [Period(date(2022, 12, 29), date(2023, 1, 5)), *DEFAULT_PERIODS]:
            for status, body in _generate_responses(rng, make_body):
                fetched_at = (
                    FETCHED_AT
                    + timedelta(minutes=5 * rng.randrange(9))
                    + rng.choice(_DELAYS[:4])
                )
                rows.append(stats(next(ids), contact, body, status, period, fetched_at))
    rows += [
        stats(next(ids), contact, None, status)
        for contact, status in [(2, 404), (3, 404), (3, None)]
    ]
    for offset_seconds in (0, 60, 120, 180.000001, 181):
        rows.append(
            stats(
                next(ids),
                78,
                None,
                429,
                fetched_at=FETCHED_AT + timedelta(days=1, seconds=offset_seconds),
            )
        )
    return rows + rng.sample(rows, 20)


def tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows of all six tables, keyed by table name."""
    rng = random.Random(seed)
    events = mail_events(rng)

    def make_random_campaign() -> dict:
        overrides = rng.choice(
            [
                {},
                {"status": "draft"},
                {"subject": rng.choice(SUBJECTS)},
                {"testSent": False},
            ]
        )
        date_override = rng.choice([{}, {"sentDate": rng.choice(TIMESTAMP_STRINGS)}])
        campaign_id = rng.choice([3, 4, 200, rng.randrange(140)])
        return make_campaign_item(
            campaign_id, sender=MAIL_ADDRESS, **overrides, **date_override
        )

    def make_random_contact() -> dict:
        return {"id": rng.choice(CONTACTS), "email": MAIL_ADDRESS}

    return {
        "mail_events": events,
        "campaigns": campaigns(rng),
        "extract_periods": list(DEFAULT_PERIODS),
        "contact_pages": _generate_pages(rng, "contacts", 1000, make_random_contact),
        "campaign_pages": _generate_pages(rng, "campaigns", 100, make_random_campaign),
        "stats_responses": stats_responses(rng, events),
    }
