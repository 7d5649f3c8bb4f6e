"""Small synthetic input tables with a high proportion of edge cases.

Values are drawn from short lists to produce duplicate keys, ties and timestamps exactly on the jobs'
boundaries. Timestamps cross midnight and extend into the DST gap of the test session's time zone.
"""

import json
import random
from datetime import datetime, timedelta

from kerbflow.functions.slots import SLOT_SECONDS
from kerbflow.sources.schemas import FEEDS
from tests.builders import feature, record, make_spool_file

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 3, 9, 22)

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    ' a,"b"\\',
    "#two\r\nlines",
    "2024-02-30T08:00:00",
    "2024-03-09T24:00:00",
    "2024-03-09T23:59:60",
    "2024-03-09 23:00:00",
    "2024-3-9T23:00:00",
    " 2024-03-09T23:00:00",
    "2024-03-09T23",
    "2024-03-09T23\n",
    "1969-12-31T23:58:30",
    "2024-04-01T00:00:00",
]
EDGE_CASE_POINTS = [
    None,
    [],
    [103.985],
    [None, 1.35],
    [0.0, 0.0],
    [0.0, 1.0],
    [-0.0, 1.0],
    [-0.0005, -0.0005],
    [0.0005, 0.0005],
    [1.35, 103.985],
    [180.0, -90.0],
    [103.98, 1.35],
    [103.9937, 1.35],
    [103.985, 1.345411],
    [103.985, 1.36622],
    [103.985, 1.35, 12.0],
    [103.6, 1.3],
    [103.75, 1.25],
]
NON_FINITE_POINTS = [[NAN, 1.35], [103.985, NAN], [INF, 1.35], [-INF, -INF]]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = ["a", "B", "é", "", "x,y", "～", "\U0001f695"]
PLANE_TYPE_CODES = ["320", "051", "51", "4E2", "77W", "NUL", "77w", " 320", "", None]
STATIONS = ["S33", "S79", "S29", "S84", "S01", "s33", " S33", None]
FEED_NAMES = [*FEEDS, *FEEDS, *FEEDS, "Taxi", "bús/1", ""]
CLOCK_TIMES = [
    "09:00",
    "9:05",
    "10:30",
    "25:10",
    "9:60",
    "100:00",
    "09:00\n",
    "",
    "noon",
    None,
]
PLACES = ["depot", "Depot", "051", "51", "v1", "v2", ""]
# Transformations that deliberately produce malformed JSON or JSON with the wrong schema.
TEXT_CORRUPTIONS = [
    lambda text: "",
    lambda text: " \t\r\n",
    lambda text: text[: len(text) // 2],
    lambda text: text + text,
    lambda text: text + "," + text,
    lambda text: text + "]",
    lambda text: f"[{text}]",
    lambda text: "<html>busy</html>",
    lambda text: "null",
    lambda text: "7",
    lambda text: '{"features": {}, "items": null, "flightStatuses": "none"}',
]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def moment(self) -> datetime:
        minutes = self.mostly(self.randrange(300), range(108, 132), 0.3)
        return START + timedelta(
            minutes=minutes, seconds=self.mostly(0, [1, 30, 59], 0.3)
        )

    def time_text(self):
        suffix = self.choice(["", "+08:00", "+08:00", "+08:00", ".250", "Z"])
        return self.mostly(
            self.moment().isoformat() + suffix, EDGE_CASE_TIMESTAMPS, 0.2
        )

    def delivery(self) -> dict:
        slot_ts = self.moment() + timedelta(microseconds=self.mostly(0, [1, 500_000]))
        lag = timedelta(
            seconds=self.choice([-5, 0, 0.5, 60, 60, 43_200, 43_200.5, 90_000])
        )
        return {"slot_ts": slot_ts, "landed_at": slot_ts + lag}

    def point(self, edge_case_points):
        city_point = [
            round(self.uniform(103.6, 104.1), 3),
            round(self.uniform(1.2, 1.5), 3),
        ]
        airport_point = [
            103.9845 + self.randrange(4) / 1000,
            1.3505 + self.randrange(2) / 500,
        ]
        return self.mostly(
            self.choice([city_point, airport_point]), edge_case_points, 0.3
        )

    def features(self, timestamp, edge_case_points=EDGE_CASE_POINTS):
        points = self.mostly(
            self.some(lambda: self.point(edge_case_points), 8), [None], 0.05
        )
        first = feature(
            timestamp, points, self.mostly(len(points or []), [None, 0, 99])
        )
        edge_cases = [
            None,
            [],
            [None, first],
            [{}],
            [first, feature(timestamp, [[103.985, 1.35]])],
        ]
        return self.mostly([first], edge_cases)

    def items(self, edge_case_values=(None, -0.0, -9.9)):
        def make_reading():
            value = self.mostly(self.choice([0, 0, 0.2, 1.4, 3]), edge_case_values)
            return self.mostly(
                {"station_id": self.choice(STATIONS), "value": value}, [None], 0.05
            )

        first = {"timestamp": self.time_text(), "readings": self.some(make_reading, 5)}
        return self.mostly([first], [None, [], [None, first], [{}], [first, first]])

    def statuses(self):
        def make_status():
            published_arrival = (
                START + timedelta(minutes=45 * self.randrange(7))
            ).isoformat() + ".000"
            fields = {
                "carrier_code": self.mostly("AA", NAMES, 0.5),
                "flight_number": self.choice(["1", "01", ""]),
                "departure_airport": self.choice(["KUL", "BKK"]),
                "status": self.mostly("L", ["S", "A", "C", "l", " L", ""], 0.5),
                "published_arrival": self.mostly(
                    published_arrival, EDGE_CASE_TIMESTAMPS
                ),
                "block_minutes": self.choice([0, 60, 400, -5]),
                "air_minutes": self.choice([0, 45]),
                "terminal": self.choice(
                    ["1", "2", "3", "4", "", " 1", 'Hall "É", east']
                ),
                "plane_type": self.choice(PLANE_TYPE_CODES),
                "actual_type": self.choice(PLANE_TYPE_CODES),
            }
            time_fields = ["gate_arrival", "runway_arrival"]
            time_fields += [
                "estimated_departure",
                "departure_date",
                "published_departure",
            ]
            fields |= {
                name: self.time_text() for name in time_fields if self.random() < 0.6
            }
            sampled_fields = {
                name: value for name, value in fields.items() if self.random() < 0.93
            }
            return self.mostly(record(**sampled_fields), [None, {}], 0.05)

        return self.mostly(self.some(make_status, 12), [None], 0.05)

    def with_copies(self, rows: list[dict], id_column: str) -> list[dict]:
        duplicates = [
            row | {id_column: -row[id_column]}
            for row in self.sample(rows, len(rows) // 10)
        ]
        all_rows = rows + duplicates + self.sample(rows, len(rows) // 10)
        return self.sample(all_rows, len(all_rows))

    def taxi_snapshots(self) -> list[dict]:
        deliveries = sorted(
            (self.delivery() for _ in range(500)), key=lambda row: row["slot_ts"]
        )
        rows, last_ts_by_fleet = [], {}
        for snapshot_id, delivery in zip(self.sample(range(1, 501), 500), deliveries):
            fleet_id = self.mostly(1, [2, 3, 4, -5], 0.4)
            last_ts_by_fleet[fleet_id] = self.mostly(
                self.time_text(), [last_ts_by_fleet.get(fleet_id)], 0.3
            )
            features = self.features(
                last_ts_by_fleet[fleet_id], EDGE_CASE_POINTS + NON_FINITE_POINTS
            )
            rows.append(
                {"snapshot_id": snapshot_id, "fleet_id": fleet_id, "features": features}
                | delivery
            )
        return self.with_copies(rows, "snapshot_id")

    def rain_snapshots(self) -> list[dict]:
        edge_case_values = (None, -0.0, -9.9, NAN, INF)
        rows = [
            {"snapshot_id": n, "rain_items": self.items(edge_case_values)}
            for n in range(1, 200)
        ]
        return self.with_copies([row | self.delivery() for row in rows], "snapshot_id")

    def flight_batches(self) -> list[dict]:
        rows = [
            {
                "batch_id": batch_id,
                "fetched_at": START + timedelta(hours=self.randrange(6)),
                "flight_statuses": self.statuses(),
            }
            for batch_id in range(1, 120)
        ]
        return self.with_copies([row | self.delivery() for row in rows], "batch_id")

    def document(self, feed: str) -> str:
        factories = {"rain": self.items, "flights": self.statuses}
        records = (
            factories[feed]() if feed in factories else self.features(self.time_text())
        )
        extra_fields = {
            "items": 5,
            "seal": {"é": [True, None]},
            "revision": self.choice([1, 1.0, "1"]),
        }
        payload = self.mostly({}, [extra_fields], 0.3) | {
            FEEDS.get(feed, FEEDS["taxi"]).member: records
        }
        text = json.dumps(payload, indent=self.choice([None, 2]), ensure_ascii=False)
        text = self.mostly(text, [text.replace("\n", "\r\n") + "\r\n"])
        return self.mostly(str, TEXT_CORRUPTIONS, 0.25)(text)

    def spool_files(self) -> list[dict]:
        files = []
        for index in range(300):
            feed = self.choice(FEED_NAMES)
            suffix = self.mostly(".json", [".JSON", ".json.tmp", ".", ""])
            path = f"{feed}/c.1/{self.choice(NAMES)}{index}{suffix}"
            files.append(
                make_spool_file(path, self.document(feed), feed, self.moment())
            )
        sizes = [524_288, 1_200_000, 300_000, 300_000]
        large_files = [
            make_spool_file(f"{n}", "x" * size, landed_at=self.moment())
            for n, size in enumerate(sizes)
        ]
        return files + large_files

    def backfills(self) -> tuple[list[dict], list[dict]]:
        runs, responses = [], []
        for run_id in range(60):
            feed = self.choice(FEED_NAMES)
            start = self.delivery()["slot_ts"]
            step = timedelta(seconds=SLOT_SECONDS.get(feed, 60))
            end = start + step * self.choice([-1, -0.5, 0, 0.5, 3, 7.5])
            runs.append(
                {"run_id": run_id, "feed": feed, "start_ts": start, "end_ts": end}
            )
            for _ in range(self.choice([0, 3, 14])):
                response_feed = self.mostly(feed, FEED_NAMES)
                response = {
                    "response_id": len(responses),
                    "run_id": self.mostly(run_id, [999], 0.03),
                    "feed": response_feed,
                    "slot_ts": start
                    + step * self.mostly(self.randrange(5), [-1, 0.1, 7, 8], 0.3),
                    "received_at": START + timedelta(seconds=self.randrange(2)),
                    "http_status": self.mostly(200, [None, 404, 503], 0.3),
                    "body_text": self.mostly(
                        self.document(response_feed), [None], 0.05
                    ),
                }
                responses.append(response)
        return runs, responses

    def rolled_files(self) -> list[dict]:
        files = []
        for agent_id in range(12):
            braces = ["{", "}"] * self.choice([1, 3])
            lines = [*braces, '  "é": {', "  }", "", "{ ", "}\r", "{}", '  "a": 1,']
            first_roll_no = self.choice([1, 985])
            for roll_no in self.sample(range(first_roll_no, first_roll_no + 30), 27):
                text = "\n".join(
                    self.some(lambda: self.choice(lines), 5)
                ) + self.mostly("\n", [""])
                feed = self.choice(FEED_NAMES)
                files.append(
                    {
                        "agent_id": agent_id,
                        "roll_no": roll_no,
                        "feed": feed,
                        "file_text": text,
                    }
                )
        return files

    def route_plan(self, plan_id: int) -> dict:
        def make_map(keys, value_factory):
            sampled_keys = self.sample(keys, self.randint(0, 5))
            entries = {
                key: self.mostly(value_factory(), [None], 0.1) for key in sampled_keys
            }
            return self.mostly(entries, [None], 0.1)

        def make_visit():
            window = {
                "start": self.choice(CLOCK_TIMES),
                "end": self.choice(CLOCK_TIMES),
            }
            demand = {
                "duration": self.choice([None, 5]),
                "load": self.choice([None, 1, 4, -1]),
            }
            return (
                {"location": self.mostly({"name": "First St"}, [None])}
                | window
                | demand
            )

        def make_vehicle():
            shift = {
                "shift_start": self.choice(CLOCK_TIMES),
                "shift_end": self.choice(CLOCK_TIMES),
            }
            depot = self.mostly({"id": "depot", "name": "Yard"}, [None])
            return {
                "start_location": depot,
                "capacity": self.choice([None, 0, 4, -1]),
            } | shift

        def make_stop():
            times = {
                "arrival_time": self.choice(CLOCK_TIMES),
                "finish_time": self.choice(CLOCK_TIMES),
            }
            location = {
                "location_id": self.choice([*PLACES, None]),
                "location_name": "Second St",
            }
            return self.mostly(location | times, [None], 0.1)

        return {
            "plan_id": plan_id,
            "visits": make_map(PLACES, make_visit),
            "fleet": make_map(NAMES, make_vehicle),
            "solution": make_map(NAMES, lambda: self.some(make_stop, 6)),
        }


def _rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve input tables, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    runs, responses = generator.backfills()
    capacity_lines = [
        " code ,seats,name\r",
        "320,180,first",
        "",
        "code,1,header again",
        "\x01 320\t, 007 ,\r",
        '051,12.5,"quoted, name"',
        "51,1234567890,too long",
        "77w,٣,not ASCII,extra",
        "NUL,90",
        ",5,no code",
        " ZZZ",
    ]
    return {
        "taxi_snapshots": generator.taxi_snapshots(),
        "rain_snapshots": generator.rain_snapshots(),
        "flight_batches": generator.flight_batches(),
        "spool_files": generator.spool_files(),
        "collection_runs": runs,
        "feed_responses": responses,
        "rolled_files": generator.rolled_files(),
        "route_plans": [generator.route_plan(plan_id) for plan_id in range(80)],
        "capacity_lines": _rows_to_dicts(
            "line_no line_text", *enumerate(capacity_lines, 3)
        )[::-1],
        "plane_types": _rows_to_dicts(
            "iata_code seats type_name",
            ("320", 180, "narrow"),
            ("051", 70, None),
            ("51", -3, ""),
            ("77W", 396, "wide"),
            ("NUL", None, "unknown"),
            ("", 9, "blank"),
        ),
        "rain_stations": _rows_to_dicts(
            "station_id longitude latitude",
            ("S33", 103.625, 1.25),
            ("S29", 103.875, 1.25),
            ("S84", 103.98, 1.36),
            ("S79", 103.98, 1.36),
            ("S01", 104.2, 1.6),
            ("far", 1e200, 0.0),
            ("A", None, 1.3),
            ("B", NAN, 1.3),
            ("C", 103.8, INF),
        ),
        "taxi_zones": _rows_to_dicts(
            "zone_id zone_name min_lon max_lon min_lat max_lat",
            (1, "Airport", 103.98, 103.9937, 1.345411, 1.36622),
            (2, None, 103.6, 104.1, 1.2, 1.5),
            (3, "Everywhere", -INF, INF, -INF, INF),
            (4, "Inverted", 104.1, 103.6, 1.2, 1.5),
            (5, "No east edge", 103.6, NAN, 1.2, 1.5),
            (6, "No south edge", 103.6, 104.1, None, 1.5),
            (7, "Origin", -1.0, 1.0, -1.0, 1.0),
            (8, "Swapped", 1.0, 2.0, 100.0, 1e300),
        ),
    }
