"""Helpers for building input rows and writing test tables."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.sources.flights import FIELD_PATHS
from kerbflow.sources.schemas import TABLE_SCHEMAS

NOON = datetime(2024, 3, 1, 12)
AT_AIRPORT = [103.985, 1.35]
IN_TOWN = [103.8, 1.3]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def feature(time, points, taxi_count=None) -> dict:
    return {
        "geometry": {"coordinates": points},
        "properties": {"timestamp": time, "taxi_count": taxi_count},
    }


def taxi(snapshot_id, time, points, fleet_id=1, slot_ts=NOON, landed_at=NOON) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "fleet_id": fleet_id,
        "slot_ts": slot_ts,
        "landed_at": landed_at,
        "features": [feature(time, points)],
    }


def make_rain_item(time, **station_values) -> dict:
    readings = [
        {"station_id": station, "value": value}
        for station, value in station_values.items()
    ]
    return {"timestamp": time, "readings": readings}


def rain(snapshot_id, time, landed_at=NOON, **station_values) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "slot_ts": NOON,
        "landed_at": landed_at,
        "rain_items": [make_rain_item(time, **station_values)],
    }


def record(**fields) -> dict:
    """Build a nested flight record from flattened field names."""
    nested: dict = {}
    for name, value in fields.items():
        *parents, leaf = FIELD_PATHS[name].split(".")
        node = nested
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value
    return nested


def make_flight(flight_code, published_arrival, **fields) -> dict:
    """Build a flight record with all key fields from a flight code such as ``AA1``."""
    key_fields = {
        "carrier_code": flight_code[:2],
        "flight_number": flight_code[2:],
        "departure_airport": "KUL",
    }
    return record(**key_fields | {"published_arrival": published_arrival} | fields)


def make_flight_batch(batch_id, *records, fetched_at=NOON, landed_at=NOON) -> dict:
    return {
        "batch_id": batch_id,
        "slot_ts": NOON,
        "fetched_at": fetched_at,
        "landed_at": landed_at,
        "flight_statuses": list(records),
    }


def plane_types(**seats) -> list[dict]:
    return [{"iata_code": code, "seats": count} for code, count in seats.items()]


def make_spool_file(file_path, file_text, feed="taxi", landed_at=NOON) -> dict:
    return {
        "file_path": file_path,
        "feed": feed,
        "landed_at": landed_at,
        "file_text": file_text,
    }
