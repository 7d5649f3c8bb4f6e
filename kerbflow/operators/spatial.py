"""Spatial joins as equi-joins on grid cells, so each point is compared only with nearby shapes."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.arithmetic import is_finite
from kerbflow.functions.geo import Position
from kerbflow.operators.lookup import lookup_join
from kerbflow.places import Box

_CELL = ("grid_x", "grid_y")
_BOX_GRID_SIDE = 64
# The nearest-site search subdivides each cell's sides by these factors in turn.
_REFINEMENTS = (8, 4, 4)
# Cell padding in degrees, to cover points assigned to a cell by floating-point rounding.
_EPSILON = 1e-9


class _Axis(NamedTuple):
    """A range split into equal-width bins. Out-of-range values are clamped to the outer bins."""

    low: float
    high: float
    steps: int

    def step_of(self, value: Column) -> Column:
        scaled = (value - self.low) / (self.high - self.low) * self.steps
        return F.least(F.greatest(scaled, F.lit(0.0)), F.lit(self.steps - 1.0)).cast(
            "int"
        )

    def steps_between(self, start: Column, end: Column) -> Column:
        return F.explode(F.sequence(self.step_of(start), self.step_of(end)))

    def distances(self, bin_index: Column, value: Column) -> tuple[Column, Column]:
        """Return the minimum and maximum distance from ``value`` to any point in a bin."""
        width = (self.high - self.low) / self.steps
        to_lower = self.low + bin_index * width - _EPSILON - value
        to_upper = self.low + (bin_index + 1) * width + _EPSILON - value
        return F.greatest(to_lower, -to_upper, F.lit(0.0)), F.greatest(
            -to_lower, to_upper
        )


def points_in_boxes(points: DataFrame, boxes: DataFrame, extent: Box) -> DataFrame:
    """Join each point to every bounding box that strictly contains it.

    ``boxes`` has the columns of a ``Box``; those with null, NaN or inverted bounds never match.
    ``extent`` should cover most points. It only tunes the grid: points outside it can still match.
    """
    x_axis, y_axis = _axes(extent, _BOX_GRID_SIDE)
    box = Box(*map(F.col, Box._fields))
    has_ordered_bounds = (box.min_lon < box.max_lon) & (box.min_lat < box.max_lat)
    box_cells = (
        boxes.where(has_ordered_bounds & ~F.isnan(box.max_lon) & ~F.isnan(box.max_lat))
        .withColumn("grid_x", x_axis.steps_between(box.min_lon, box.max_lon))
        .withColumn("grid_y", y_axis.steps_between(box.min_lat, box.max_lat))
    )
    candidates = lookup_join(_with_cell(points, x_axis, y_axis), box_cells, _CELL)
    return candidates.where(Position.of_row().inside(box)).drop(*_CELL, *Box._fields)


def with_nearest_site(
    points: DataFrame, sites: DataFrame, site_id: str, extent: Box
) -> DataFrame:
    """Add the ``site_id`` of each point's nearest site, breaking ties by lowest ID.

    The points must lie in ``extent``. Sites may lie anywhere, but need finite coordinates.
    """
    candidates, grid_size = _candidate_sites(sites, site_id, extent)
    position = Position.of_row()
    cell_sites = F.col("candidates")

    def sort_key(site: Column) -> Column:
        distance = position.squared_distance(site["longitude"], site["latitude"])
        return F.struct(distance, site[site_id].alias(site_id))

    nearest = F.when(F.array_size(cell_sites) == 1, cell_sites[0][site_id]).otherwise(
        F.array_min(F.transform(cell_sites, sort_key))[site_id]
    )
    joined = lookup_join(
        _with_cell(points, *_axes(extent, grid_size)), candidates, _CELL
    )
    return joined.select(*points.columns, nearest.alias(site_id))


def _candidate_sites(
    sites: DataFrame, site_id: str, extent: Box
) -> tuple[DataFrame, int]:
    """Return each cell's nearest-site candidates and the number of cells per grid side.

    A site is pruned when its minimum distance to the cell exceeds another site's maximum distance.
    Only the remaining candidates of a coarse cell are evaluated in its subcells.
    """
    site = Position.of_row()
    candidates = sites.where(
        is_finite(site.longitude) & is_finite(site.latitude)
    ).select(site_id, *site, *[F.lit(0).alias(name) for name in _CELL])
    grid_size = 1
    for factor in _REFINEMENTS:
        grid_size *= factor
        for name in _CELL:
            start = F.col(name) * factor
            candidates = candidates.withColumn(
                name, F.explode(F.sequence(start, start + factor - 1))
            )
        x_axis, y_axis = _axes(extent, grid_size)
        min_dx, max_dx = x_axis.distances(F.col("grid_x"), site.longitude)
        min_dy, max_dy = y_axis.distances(F.col("grid_y"), site.latitude)
        upper_bound = F.min(max_dx * max_dx + max_dy * max_dy).over(
            Window.partitionBy(*_CELL)
        )
        is_candidate = min_dx * min_dx + min_dy * min_dy <= upper_bound
        candidates = candidates.withColumn("possible", is_candidate).where("possible")
    cell_sites = F.collect_list(F.struct(site_id, *site)).alias("candidates")
    return candidates.groupBy(*_CELL).agg(cell_sites), grid_size


def _axes(extent: Box, bins: int) -> tuple[_Axis, _Axis]:
    return _Axis(extent.min_lon, extent.max_lon, bins), _Axis(
        extent.min_lat, extent.max_lat, bins
    )


def _with_cell(points: DataFrame, x_axis: _Axis, y_axis: _Axis) -> DataFrame:
    position = Position.of_row()
    return points.withColumns(
        {
            "grid_x": x_axis.step_of(position.longitude),
            "grid_y": y_axis.step_of(position.latitude),
        }
    )
