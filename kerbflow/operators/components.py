"""Connected-component labelling of grid cells."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.reuse import checkpointed
from kerbflow.operators.workers import register_module_by_value

register_module_by_value(__name__)

# Edges are undirected, so only four of a cell's eight neighbours need to be checked.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
# First-level tiles are 2**6 cells wide, and each later level merges 2**3 by 2**3 tiles.
_FIRST_TILE_BITS = 6
_BITS_PER_LEVEL = 3
_UNSIGNED_OFFSET = 2**31


def connected_cells(cells: DataFrame) -> DataFrame:
    """Add ``area_x`` and ``area_y``, the minimum cell of each cell's 8-connected component (area).

    Cells are distinct integer pairs of ``cell_x`` and ``cell_y``. Areas are merged within small
    tiles, then across tile boundaries at increasingly coarse levels. A task sees only one tile's
    edges for a level. The number of passes is logarithmic in the grid width and doesn't depend on
    component diameter.
    """
    cell_id = _cell_id(F.col("cell_x"), F.col("cell_y"))
    labelled = checkpointed(cells.withColumns({"cell": cell_id, "area": cell_id}))
    edges = checkpointed(_build_edges(labelled))
    for (level,) in sorted(edges.select("level").distinct().collect()):
        labelled = checkpointed(
            _merge_areas(labelled, edges.where(F.col("level") == level))
        )
    area_x = F.shiftright("area", 32)
    area_y = F.col("area") - F.shiftleft(area_x, 32) - _UNSIGNED_OFFSET
    return labelled.select(
        *cells.columns,
        area_x.cast("int").alias("area_x"),
        area_y.cast("int").alias("area_y")
    )


def _cell_id(x: Column, y: Column) -> Column:
    """Pack ``(x, y)`` into a single long that preserves the pair's sort order."""
    return F.shiftleft(x.cast("long"), 32) + (y.cast("long") + _UNSIGNED_OFFSET)


def _build_edges(cells: DataFrame) -> DataFrame:
    """Return adjacent cell pairs, with the smallest ``tile`` containing both and its ``level``."""
    x = F.col("cell_x").cast("long")
    y = F.col("cell_y").cast("long")
    neighbours = [
        F.struct((x + dx).alias("to_x"), (y + dy).alias("to_y"))
        for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
    ]
    to_x, to_y = F.col("to_x"), F.col("to_y")
    differing_bits = F.greatest(
        F.length(F.bin((x + _UNSIGNED_OFFSET).bitwiseXOR(to_x + _UNSIGNED_OFFSET))),
        F.length(F.bin((y + _UNSIGNED_OFFSET).bitwiseXOR(to_y + _UNSIGNED_OFFSET))),
        F.lit(_FIRST_TILE_BITS),
    )
    level = F.ceil(differing_bits / _BITS_PER_LEVEL)
    tile_width = F.pow(2.0, level * _BITS_PER_LEVEL)
    edges = cells.select("*", F.inline(F.array(*neighbours))).select(
        "cell",
        _cell_id(to_x, to_y).alias("neighbour"),
        level.alias("level"),
        _cell_id(
            F.floor((x + _UNSIGNED_OFFSET) / tile_width),
            F.floor((y + _UNSIGNED_OFFSET) / tile_width),
        ).alias("tile"),
    )
    return edges.join(
        cells.select(F.col("cell").alias("neighbour")), "neighbour", "left_semi"
    )


def _merge_areas(labelled: DataFrame, edges: DataFrame) -> DataFrame:
    areas = labelled.select("cell", "area")
    adjacent_areas = (
        edges.join(areas, "cell")
        .join(areas.toDF("neighbour", "other"), "neighbour")
        .select("tile", "area", "other")
        .distinct()
    )
    label_mapping = adjacent_areas.groupBy("tile").applyInArrow(
        _union_find, "area long, least long"
    )
    joined = labelled.join(label_mapping, "area", "left")
    return joined.withColumn("area", F.coalesce("least", "area")).drop("least")


def _union_find(touching: pa.Table) -> pa.Table:
    """Run union-find on one tile, mapping each merged area to the smallest id in its component."""
    parent: dict[int, int] = {}

    def find_root(area: int) -> int:
        while area in parent:
            parent[area] = parent.get(parent[area], parent[area])
            area = parent[area]
        return area

    for pair in zip(touching["area"].to_pylist(), touching["other"].to_pylist()):
        min_root, max_root = sorted(map(find_root, pair))
        if min_root != max_root:
            parent[max_root] = min_root
    merged = list(parent)
    columns = {"area": merged, "least": [find_root(area) for area in merged]}
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
