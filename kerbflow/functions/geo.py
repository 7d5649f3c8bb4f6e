"""Geospatial expressions over longitude and latitude columns."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow.places import Box


class Position(NamedTuple):
    """A longitude/latitude column pair. Predicates never match null or NaN coordinates."""

    longitude: Column
    latitude: Column

    @classmethod
    def of_row(cls) -> "Position":
        """Create a position from the ``longitude`` and ``latitude`` columns."""
        return cls(F.col("longitude"), F.col("latitude"))

    @classmethod
    def of_pair(cls, pair: Column) -> "Position":
        """Create a position from GeoJSON ``[longitude, latitude]``. Missing elements are null."""
        return cls(F.get(pair, 0), F.get(pair, 1))

    def inside(self, bbox: Box) -> Column:
        """Return whether the position is strictly inside the bounding box."""
        return (
            (self.longitude > bbox.min_lon)
            & (self.longitude < bbox.max_lon)
            & (self.latitude > bbox.min_lat)
            & (self.latitude < bbox.max_lat)
        )

    def on_globe(self) -> Column:
        """Return whether both coordinates are within their valid ranges."""
        return (F.abs(self.longitude) <= 180) & (F.abs(self.latitude) <= 90)

    def is_fix(self) -> Column:
        """Return whether the position is in range and not (0, 0), which indicates no GPS fix."""
        return self.on_globe() & ((self.longitude != 0) | (self.latitude != 0))

    def cell(self, cells_per_degree: int) -> list[Column]:
        """Return the ``cell_x`` and ``cell_y`` grid indices. Coordinates must be in range."""
        return [
            F.floor(self.longitude * cells_per_degree).cast("int").alias("cell_x"),
            F.floor(self.latitude * cells_per_degree).cast("int").alias("cell_y"),
        ]

    def squared_distance(
        self, longitude: Column | float, latitude: Column | float
    ) -> Column:
        """Return the squared Euclidean distance in degrees, accurate enough near the equator."""
        delta_lon = self.longitude - longitude
        delta_lat = self.latitude - latitude
        return delta_lon * delta_lon + delta_lat * delta_lat


def count_inside(coordinates: Column, bbox: Box) -> Column:
    """Count the coordinate pairs inside the bounding box, returning 0 for a null array."""
    points_inside = F.filter(
        coordinates, lambda pair: Position.of_pair(pair).inside(bbox)
    )
    return F.coalesce(F.array_size(points_inside), F.lit(0)).cast("long")
