"""Golden dataset: four hours of synthetic input with manually calculated expected results."""

import json
from pathlib import Path

from kerbflow.sources.schemas import FEEDS
from tests.builders import (
    AT_AIRPORT,
    IN_TOWN,
    NOON,
    feature,
    make_flight,
    make_rain_item,
    plane_types,
)


def _format_offset_timestamp(time_of_day: str) -> str:
    return f"2024-03-01T{time_of_day}:00+08:00"


def _format_local_timestamp(time_of_day: str) -> str:
    return f"2024-03-01T{time_of_day}.000"


DOCUMENTS = {
    "taxi": [
        [
            feature(
                _format_offset_timestamp("08:00"),
                [AT_AIRPORT, [103.99, 1.36], [103.98, 1.35], IN_TOWN],
                4,
            )
        ],
        [
            feature(
                _format_offset_timestamp("08:30"), [AT_AIRPORT, [103.985, 1.36622]], 2
            ),
            feature(_format_offset_timestamp("08:31"), [AT_AIRPORT], 1),
        ],
        [feature(_format_offset_timestamp("09:00"), [AT_AIRPORT, AT_AIRPORT], 2)],
        [feature(_format_offset_timestamp("10:00"), [AT_AIRPORT], 1)],
        [
            feature(
                _format_offset_timestamp("11:00"),
                [[103.9937, 1.35], [103.985, 1.345411]],
                2,
            )
        ],
        [],
    ],
    "rain": [
        [
            make_rain_item(
                _format_offset_timestamp("08:00"),
                S33=0.2,
                S79=0.4,
                S29=0,
                S84=0.2,
                S01=9,
            )
        ],
        [
            make_rain_item(
                _format_offset_timestamp("08:05"), S33=0.2, S79=0.2, S29=0, S84=0
            )
        ],
        [make_rain_item(_format_offset_timestamp("09:00"), S33=1, S79=1, S29=1, S84=0)],
        [make_rain_item(_format_offset_timestamp("10:00"), S33=0)],
        [make_rain_item(_format_offset_timestamp("11:00"), S84=0.6)],
    ],
    "flights": [
        [
            make_flight(
                "AA1",
                _format_local_timestamp("07:50:00"),
                status="L",
                departure_date=_format_local_timestamp("06:50:00"),
                estimated_departure=_format_local_timestamp("07:02:45"),
                gate_arrival=_format_local_timestamp("08:10:31"),
                runway_arrival=_format_local_timestamp("07:58:00"),
                block_minutes=60,
                air_minutes=45,
                terminal='2, "east"',
                plane_type="320",
                actual_type="388",
            ),
            make_flight(
                "BB2",
                _format_local_timestamp("09:05:00"),
                status="L",
                departure_date=_format_local_timestamp("05:40:00"),
                runway_arrival=_format_local_timestamp("08:40:00"),
                block_minutes=0,
                air_minutes=120,
                plane_type="77W",
                actual_type="",
            ),
        ],
        [
            make_flight(
                "CC3", _format_local_timestamp("09:15:00"), status="C", plane_type="AT7"
            ),
            make_flight(
                "DD4", _format_local_timestamp("10:05:00"), status="S", plane_type="ZZZ"
            ),
        ],
        [
            make_flight(
                "EE5",
                _format_local_timestamp("08:55:00"),
                status="L",
                published_departure=_format_local_timestamp("06:05:00"),
            ),
            make_flight(
                "FF6", _format_local_timestamp("11:20:00"), status="S", plane_type="74F"
            ),
            make_flight("GG7", None, status="S", plane_type="320"),
        ],
    ],
}

SEATS = {"AT7": 68, "74F": 368, "320": 269, "388": 425, "77W": 267}
CAPACITY_CSV = (
    "﻿iataCode,nbPassenger,name\r\nAT7,68,turboprop\r\n74F,368,freighter\r\n"
    " 320 , 269 , padded\r\niataCode,nbPassenger,name\r\n388,425,\r\n77W,267,wide-body"
)

PRICES = [
    ("2024-03-01T08", 3, 536, 5, 356),
    ("2024-03-01T09", 2, 68, 3, 34),
    ("2024-03-01T10", 1, None, 0, None),
]
PRICE_LINES = [
    "2024-03-01T08,3,536,5,356",
    "2024-03-01T09,2,68,3,34",
    "2024-03-01T10,1,,0,",
]
LANDED_LINES = [
    "carrier_code,flight_number,departure_airport,departure_time,arrival_time,duration,"
    "arrival_terminal,airplane",
    'AA,1,KUL,2024-03-01T07:02:00,2024-03-01T08:10:00,60,"2, ""east""",388',
    "BB,2,KUL,2024-03-01T05:40:00,2024-03-01T08:40:00,120,,77W",
    "EE,5,KUL,2024-03-01T06:05:00,2024-03-01T08:55:00,,,",
]


def serialize_feed_documents(feed: str) -> list[str]:
    return [
        json.dumps({FEEDS[feed].member: records}, indent=2)
        for records in DOCUMENTS[feed]
    ]


def build_golden_tables() -> dict[str, list[dict]]:
    timestamps = dict.fromkeys(
        ["slot_ts", "fetched_at", "landed_at", "received_at"], NOON
    )

    def build_feed_rows(feed: str) -> list[dict]:
        return [
            {
                "snapshot_id": n,
                "batch_id": n,
                "fleet_id": 1,
                FEEDS[feed].column: records,
            }
            | timestamps
            for n, records in enumerate(DOCUMENTS[feed])
        ]

    bodies = [
        (feed, text) for feed in FEEDS for text in serialize_feed_documents(feed)
    ] + [("taxi", "[]")]
    responses = [
        {
            "response_id": n,
            "run_id": n,
            "feed": feed,
            "http_status": 200,
            "body_text": text,
        }
        | timestamps
        for n, (feed, text) in enumerate(bodies)
    ]
    return {
        "taxi_snapshots": build_feed_rows("taxi"),
        "rain_snapshots": build_feed_rows("rain"),
        "flight_batches": build_feed_rows("flights"),
        "plane_types": plane_types(**SEATS),
        "feed_responses": [
            *responses,
            responses[0] | {"response_id": 99, "http_status": 503},
        ],
    }


def write_spool(spool_dir: Path) -> dict[str, str]:
    """Write a spool directory per feed, including deliberately malformed and non-document files."""
    for feed in FEEDS:
        texts = serialize_feed_documents(feed)
        invalid_files = {
            "empty.json": "",
            "twice.json": texts[0] * 2,
            "copy.JSON": texts[0],
            "a.csv": "a",
        }
        files = {f"slot {n}.json": text for n, text in enumerate(texts)} | invalid_files
        (spool_dir / feed / "collector").mkdir(parents=True)
        for name, text in files.items():
            (spool_dir / feed / "collector" / name).write_text(text)
    return {f"{feed}_dir": str(spool_dir / feed) for feed in FEEDS}
