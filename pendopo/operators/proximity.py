"""Edges between nearby geographic points, without an all-pairs comparison in dense areas.

Points are indexed on a 3D grid, which needs no special case for the poles or the date line. Cells
are small enough that all points in one are within the linking radius of each other, so each point
is linked to its cell's anchor, and two cells need only one edge between them. Most cell pairs are
resolved by their anchors or bounding boxes. The rest are compared point by point if they are
sparse, or subdivided and checked again if they are dense.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    lit,
    radians,
    shiftright,
    sin,
    struct,
)

from pendopo.operators.joins import lookup_join
from pendopo.sources.scratch import keeping_only_its_result, materialize

EARTH_RADIUS_KM = 6371.0
MAX_DIRECT_COMPARISONS = 1024

# The linking radius in cell widths: longer than a cell's diagonal, shorter than two cells.
_SCALED_RADIUS = 1.75
_AXES = ("x", "y", "z")
_MAX_SUBDIVISIONS = 40


@keeping_only_its_result
def links_within(
    points: DataFrame, group: str, distance_km: float, few: int = MAX_DIRECT_COMPARISONS
) -> DataFrame:
    """Return edges (`src`, `dst`) that connect each group's points within `distance_km`.

    The edges give the same connected components as linking every such pair. `points` has the
    columns `node`, `longitude` and `latitude`, and is read several times. Points with a missing
    coordinate get no edges. A cell pair is sparse if it needs at most `few` point comparisons.
    """
    projected = points.dropna(subset=["longitude", "latitude"]).select(
        col(group).alias("group"),
        struct("node", *_scaled_coordinates(distance_km)).alias("point"),
    )
    members, cells = _build_grid(projected, 0)
    cells = materialize(cells)
    edge_sets = [
        lookup_join(members, cells, ["cell"], "inner").select(
            "anchor.node", "point.node"
        )
    ]
    pairs = _find_neighbour_cells(cells)
    for level in range(1, _MAX_SUBDIVISIONS + 1):
        pairs = materialize(pairs.filter(_boxes_within_radius()))
        resolved = pairs.filter(_points_within_radius("a.anchor", "b.anchor"))
        unresolved = pairs.join(
            resolved.select("origin").distinct(), "origin", "left_anti"
        )
        is_sparse = (col("a.size") <= few / col("b.size")) | lit(
            level == _MAX_SUBDIVISIONS
        )
        edge_sets.append(resolved.select("a.anchor.node", "b.anchor.node"))
        edge_sets.append(_compare_members(unresolved.filter(is_sparse), members))
        if pairs.filter(
            ~is_sparse & ~_points_within_radius("a.anchor", "b.anchor")
        ).isEmpty():
            break
        members, cells = _build_grid(projected, level)
        pairs = _subdivide_pairs(unresolved.filter(~is_sparse), cells)
    return reduce(DataFrame.union, [edges.toDF("src", "dst") for edges in edge_sets])


def _scaled_coordinates(distance_km: float) -> list[Column]:
    """Return Cartesian coordinates, scaled so the chord of `distance_km` is `_SCALED_RADIUS` long."""
    radius = _SCALED_RADIUS / (
        2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    lon = radians("longitude")
    lat = radians("latitude")
    unit_vector = (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    return [(coord * radius).alias(axis) for axis, coord in zip(_AXES, unit_vector)]


def _cell(group: Column, indexes: list[Column]) -> Column:
    return struct(
        group.alias("group"), *[i.alias(axis) for axis, i in zip(_AXES, indexes)]
    )


def _ancestor_cell(cell: Column, levels_up: int) -> Column:
    return _cell(cell["group"], [shiftright(cell[axis], levels_up) for axis in _AXES])


def _build_grid(projected: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Return each point's cell, and each non-empty cell's size, anchor and bounding box."""
    point = col("point")
    cell = _cell(col("group"), [floor(point[axis] * 2.0**level) for axis in _AXES])
    members = projected.select(cell.alias("cell"), "point")
    cells = members.groupBy("cell").agg(
        count("*").alias("size"),
        F.min(point).alias("anchor"),
        struct(*[F.min(point[axis]).alias(axis) for axis in _AXES]).alias("low"),
        struct(*[F.max(point[axis]).alias(axis) for axis in _AXES]).alias("high"),
    )
    return members, cells


def _find_neighbour_cells(cells: DataFrame) -> DataFrame:
    """Return cell pairs (`a`, `b`) that may be within the radius: at most 512 neighbours per cell.

    A span of two cells in each direction along an axis overlaps exactly two four-cell blocks.
    """
    a, b = col("a.cell"), col("b.cell")
    left = cells.select(struct("*").alias("a"))
    for axis in _AXES:
        blocks = array(shiftright(a[axis] - 2, 2), shiftright(a[axis] + 2, 2))
        left = left.withColumn(axis, explode(blocks))
    left = left.select("a", _cell(a["group"], list(map(col, _AXES))).alias("block"))
    right = cells.select(struct("*").alias("b")).withColumn(
        "block", _ancestor_cell(b, 2)
    )
    pairs = left.join(right, "block").filter(a < b)
    return pairs.select(array(a, b).alias("origin"), "a", "b")


def _subdivide_pairs(pairs: DataFrame, finer_cells: DataFrame) -> DataFrame:
    """Expand each cell pair into at most 64 pairs of non-empty child cells."""
    for side in ("a", "b"):
        children = finer_cells.select(
            _ancestor_cell(col("cell"), 1).alias("cell"), struct("*").alias(side)
        )
        keyed_pairs = pairs.withColumn("cell", col(f"{side}.cell")).drop(side)
        pairs = keyed_pairs.join(children, "cell").drop("cell")
    return pairs


def _compare_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return one edge for each pair of sparse cells that has points within the radius.

    These cells' members are filtered and materialized first, to keep other points out of the joins.
    """
    paired_cells = pairs.select(
        explode(array("a.cell", "b.cell")).alias("cell")
    ).distinct()
    members = materialize(lookup_join(members, paired_cells, ["cell"], "left_semi"))
    for side in ("a", "b"):
        keyed_pairs = pairs.withColumn("cell", col(f"{side}.cell")).drop(side)
        pairs = keyed_pairs.join(members.withColumnRenamed("point", side), "cell").drop(
            "cell"
        )
    matches = pairs.filter(_points_within_radius("a", "b")).groupBy("origin")
    return matches.agg(F.min(struct("a", "b")).alias("link")).select(
        "link.a.node", "link.b.node"
    )


def _gaps_within_radius(gaps: list[Column]) -> Column:
    return sum(gap * gap for gap in gaps) <= _SCALED_RADIUS**2


def _points_within_radius(left_col: str, right_col: str) -> Column:
    return _gaps_within_radius(
        [col(left_col)[axis] - col(right_col)[axis] for axis in _AXES]
    )


def _boxes_within_radius() -> Column:
    a, b = col("a"), col("b")
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in _AXES
    ]
    return _gaps_within_radius(gaps)
