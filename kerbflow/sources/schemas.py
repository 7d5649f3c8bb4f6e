"""Spark DDL schemas for all documents and input tables."""

from typing import NamedTuple

TAXI_FEATURES_SCHEMA = """array<struct<
    geometry: struct<coordinates: array<array<double>>>,
    properties: struct<timestamp: string, taxi_count: bigint>>>"""

RAIN_ITEMS_SCHEMA = """array<struct<
    timestamp: string,
    readings: array<struct<station_id: string, value: double>>>>"""

FLIGHT_STATUSES_SCHEMA = """array<struct<
    carrierFsCode: string,
    flightNumber: string,
    departureAirportFsCode: string,
    status: string,
    departureDate: struct<dateLocal: string>,
    operationalTimes: struct<
        estimatedGateDeparture: struct<dateLocal: string>,
        publishedDeparture: struct<dateLocal: string>,
        actualGateArrival: struct<dateLocal: string>,
        actualRunwayArrival: struct<dateLocal: string>,
        publishedArrival: struct<dateLocal: string>>,
    flightDurations: struct<scheduledBlockMinutes: bigint, scheduledAirMinutes: bigint>,
    airportResources: struct<arrivalTerminal: string>,
    flightEquipment: struct<
        scheduledEquipmentIataCode: string, actualEquipmentIataCode: string>>>"""

VISITS_SCHEMA = """map<string, struct<
    location: struct<name: string>, start: string, end: string, duration: bigint, load: bigint>>"""

FLEET_SCHEMA = """map<string, struct<
    start_location: struct<id: string, name: string>,
    shift_start: string, shift_end: string, capacity: bigint>>"""

SOLUTION_SCHEMA = """map<string, array<struct<
    location_id: string, location_name: string, arrival_time: string, finish_time: string>>>"""


class FeedSpec(NamedTuple):
    """The JSON member name, table column name and DDL type of a feed's array."""

    member: str
    column: str
    array_type: str


FEEDS = {
    "taxi": FeedSpec("features", "features", TAXI_FEATURES_SCHEMA),
    "rain": FeedSpec("items", "rain_items", RAIN_ITEMS_SCHEMA),
    "flights": FeedSpec("flightStatuses", "flight_statuses", FLIGHT_STATUSES_SCHEMA),
}

TABLE_SCHEMAS = {
    "taxi_snapshots": f"""
        snapshot_id bigint, fleet_id bigint, slot_ts timestamp_ntz, landed_at timestamp_ntz,
        features {TAXI_FEATURES_SCHEMA}""",
    "rain_snapshots": f"""
        snapshot_id bigint, slot_ts timestamp_ntz, landed_at timestamp_ntz,
        rain_items {RAIN_ITEMS_SCHEMA}""",
    "flight_batches": f"""
        batch_id bigint, slot_ts timestamp_ntz, fetched_at timestamp_ntz, landed_at timestamp_ntz,
        flight_statuses {FLIGHT_STATUSES_SCHEMA}""",
    "plane_types": "iata_code string, seats bigint, type_name string",
    "capacity_lines": "line_no bigint, line_text string",
    "collection_runs": "run_id bigint, feed string, start_ts timestamp_ntz, end_ts timestamp_ntz",
    "feed_responses": """
        response_id bigint, run_id bigint, feed string, slot_ts timestamp_ntz,
        received_at timestamp_ntz, http_status int, body_text string""",
    "spool_files": "file_path string, feed string, landed_at timestamp_ntz, file_text string",
    "rolled_files": "agent_id bigint, roll_no bigint, feed string, file_text string",
    "route_plans": f"plan_id bigint, visits {VISITS_SCHEMA}, fleet {FLEET_SCHEMA}, solution {SOLUTION_SCHEMA}",
    "rain_stations": "station_id string, station_name string, longitude double, latitude double",
    "taxi_zones": """
        zone_id bigint, zone_name string,
        min_lon double, max_lon double, min_lat double, max_lat double""",
}

# Pruned taxi schema that omits the coordinates, which account for nearly all of the feed's size.
TAXI_PROPERTIES_SCHEMA = """features array<struct<
    properties: struct<timestamp: string, taxi_count: bigint>>>"""
