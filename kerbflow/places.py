"""Default bounding boxes and weather stations used by the jobs."""

from typing import NamedTuple


class Box(NamedTuple):
    """A bounding box in degrees, with exclusive bounds."""

    min_lon: float
    max_lon: float
    min_lat: float
    max_lat: float


# The airport's taxi queues, and the surrounding city.
AIRPORT = Box(min_lon=103.98, max_lon=103.9937, min_lat=1.345411, max_lat=1.36622)
CITY = Box(min_lon=103.6, max_lon=104.1, min_lat=1.2, max_lat=1.5)
GLOBE = Box(min_lon=-180, max_lon=180, min_lat=-90, max_lat=90)

# The rain gauges that represent the city's four regions.
REGIONAL_STATIONS = ("S33", "S79", "S29", "S84")
