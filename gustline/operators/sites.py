"""Group stations into sites: the connected components of a distance-threshold graph.

A station-level self-join is avoided because a third of the stations may share one location.
Instead, space is divided into cubic grid cells small enough that all stations in a cell are linked.
Only links between neighbouring cells need testing, and each cell has a fixed number of neighbours.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count, product

from pyspark.sql import DataFrame

from gustline.functions.physics import EARTH_RADIUS_KM
from gustline.functions.sql import assign, literal, to_aliased_columns
from gustline.operators.components import connected_components
from gustline.operators.joins import join_lookup
from gustline.session import materialize

SITE_RADIUS_KM = 0.3

_AXES = ("x", "y", "z")
# Coordinates are in cell widths. The link radius slightly exceeds the cell diagonal, sqrt(3).
_LINK_RADIUS_CELLS = 1.75
# A link spans at most two cells per axis. Links are symmetric, so half of the offsets suffice.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
]
_SUBDIVISIONS_PER_AXIS = 4


def group_colocated_stations(
    master: DataFrame, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Return each station with its site's id (the minimum station id), size and year range.

    Two stations are linked when their great-circle distance is at most ``radius_km``.
    """
    points = materialize(_to_cartesian(master, radius_km))
    components = connected_components(_find_linked_cells(points)).withColumnRenamed(
        "node", "cube"
    )
    members = materialize(
        join_lookup(
            points, materialize(components), "cube", "station_id", "left"
        ).selectExpr(
            "station_id", "begin_year", "end_year", "coalesce(component, cube) AS site"
        )
    )
    sites = members.groupBy("site").agg(
        *to_aliased_columns(
            site_id="min(station_id)",
            site_size="count(*)",
            site_begin_year="min(begin_year)",
            site_end_year="max(end_year)",
        )
    )
    station_sites = join_lookup(
        members.select("station_id", "site"), sites, "site", "station_id"
    )
    return station_sites.drop("site")


def _to_cartesian(master: DataFrame, radius_km: float) -> DataFrame:
    """Convert station positions to Cartesian coordinates and assign grid cells.

    Euclidean distance between points on a sphere is monotonic in great-circle distance.
    """
    chord = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
    sphere_radius = literal(_LINK_RADIUS_CELLS / chord)
    points = master.selectExpr(
        "station_id",
        "begin_year",
        "end_year",
        f"{sphere_radius} * cos(radians(latitude)) * cos(radians(longitude)) AS x",
        f"{sphere_radius} * cos(radians(latitude)) * sin(radians(longitude)) AS y",
        f"{sphere_radius} * sin(radians(latitude)) AS z",
    )
    return assign(points, cube=_grid_cell_expr(0))


def _find_linked_cells(points: DataFrame) -> DataFrame:
    """Find the cell pairs ``(a, b)`` connected by at least one pair of linked stations.

    A pair is accepted if its representative points are linked, and pruned if its bounding boxes
    are too far apart. Remaining pairs are subdivided and tested again. The two tests agree once
    each cell holds a single position, so the loop terminates with an exact result.
    """
    boxes = _compute_bounding_boxes(points, 0)
    offsets = ", ".join(f"array{offset}" for offset in _NEIGHBOUR_OFFSETS)
    neighbour_fields = ", ".join(
        f"'{axis}', cube.{axis} + step[{i}]" for i, axis in enumerate(_AXES)
    )
    pairs = (
        boxes.selectExpr("cube", "box", f"explode(array({offsets})) AS step")
        .selectExpr(
            "cube AS a", f"named_struct({neighbour_fields}) AS b", "box AS box_a"
        )
        .join(boxes.selectExpr("cube AS b", "box AS box_b"), "b")
    )
    edge_dfs = []
    for depth in count(1):
        candidates = materialize(_prune_candidate_pairs(pairs))
        edge_dfs.append(candidates.filter("linked").select("a", "b"))
        unresolved = candidates.filter("NOT linked").join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            break
        child_boxes = _compute_bounding_boxes(points, depth)
        pairs = (
            unresolved.select("a", "b", "cube_a", "cube_b")
            .join(child_boxes.selectExpr("parent AS cube_a", "box AS box_a"), "cube_a")
            .join(child_boxes.selectExpr("parent AS cube_b", "box AS box_b"), "cube_b")
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _grid_cell_expr(depth: int) -> str:
    """Return SQL for a point's grid cell at ``depth``. Scaling by a power of two is exact."""
    scale = literal(float(_SUBDIVISIONS_PER_AXIS**depth))
    return "named_struct({})".format(
        ", ".join(f"'{a}', floor({a} * {scale})" for a in _AXES)
    )


def _compute_bounding_boxes(points: DataFrame, depth: int) -> DataFrame:
    """Return each occupied cell with its parent, station bounding box and representative point."""
    bounds = [
        f"'{agg_func}_{axis}', {agg_func}({axis})"
        for axis in _AXES
        for agg_func in ("min", "max")
    ]
    box = f"named_struct('cube', cube, 'chosen', min(struct(x, y, z)), {', '.join(bounds)})"
    gridded_points = assign(
        points, parent=_grid_cell_expr(max(depth - 1, 0)), cube=_grid_cell_expr(depth)
    )
    return gridded_points.groupBy("parent", "cube").agg(*to_aliased_columns(box=box))


def _prune_candidate_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose bounding boxes are too far apart, and flag confirmed links."""

    def within_radius_expr(delta_template: str) -> str:
        squared_distance = " + ".join(
            f"pow({delta_template.format(axis)}, 2)" for axis in _AXES
        )
        return f"{squared_distance} <= {literal(_LINK_RADIUS_CELLS**2)}"

    box_gap = (
        "greatest(0D, box_a.min_{0} - box_b.max_{0}, box_b.min_{0} - box_a.max_{0})"
    )
    return pairs.filter(within_radius_expr(box_gap)).selectExpr(
        "a",
        "b",
        "box_a.cube AS cube_a",
        "box_b.cube AS cube_b",
        f"{within_radius_expr('box_a.chosen.{0} - box_b.chosen.{0}')} AS linked",
    )
