"""Dashboard datasets: the published result, its metrics and the map data."""
