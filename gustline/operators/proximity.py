"""Distance joins between sites, using a grid index over 3D Cartesian coordinates.

Sites are rows with a valid `lat` and `lon`. Callers deduplicate rows to one site per position.
"""

import math
from functools import reduce
from itertools import count
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.geo import EARTH_RADIUS_M, cartesian, chord_m, distance_m
from gustline.operators.components import with_component
from gustline.session import checkpoint_to_shared_folder

_AXES = ("x", "y", "z")
_ROUNDING_MARGIN = 1 + 1e-6
_RADIUS_GROWTH_FACTOR = 4
_DENSE_CELL_THRESHOLD = 256
_BITS_PER_AXIS = 21


def join_within_radius(
    probes: DataFrame, sites: DataFrame, radius_m: float
) -> DataFrame:
    """Join each probe to every site within `radius_m`, adding the struct `other` and `distance_m`.

    A probe is compared only with the sites in the few grid cells that its search radius overlaps.
    """
    padded_radius = radius_m * _ROUNDING_MARGIN
    point = cartesian("lat", "lon")
    targets = sites.select(
        F.struct("*").alias("other"), _cell(point, 2 * padded_radius).alias("_cell")
    )
    candidates = (
        _explode_nearby_cells(probes, point, padded_radius)
        .join(targets, "_cell")
        .drop("_cell")
    )
    distance = distance_m(
        F.col("lat"), F.col("lon"), F.col("other.lat"), F.col("other.lon")
    )
    return candidates.withColumn("distance_m", distance).filter(
        F.col("distance_m") <= radius_m
    )


def find_nearest_sites(sites: DataFrame, k: int, max_distance_m: int) -> DataFrame:
    """Find each `site_id`'s `k` nearest neighbours: 1-based `place`, `neighbour_id`, `distance_m`.

    Distances are rounded to whole metres, and ties go to the lower id. The search starts with a
    radius sized for the densest area and expands only for sites with fewer than `k` neighbours,
    which avoids an all-pairs comparison within dense clusters.
    """
    sites = checkpoint_to_shared_folder(sites)
    *smaller_radii, max_radius = _search_radii(sites, max_distance_m)
    pending, results = sites, []
    for radius in smaller_radii:
        nearest = _nearest_within(pending, sites, k, radius)
        with_counts = nearest.withColumn(
            "n_found", F.count("*").over(Window.partitionBy("site_id"))
        )
        resolved = checkpoint_to_shared_folder(
            with_counts.filter(F.col("n_found") == k).drop("n_found")
        )
        results.append(resolved)
        pending = pending.join(
            resolved.filter(F.col("place") == 1), "site_id", "left_anti"
        )
    return reduce(
        DataFrame.unionByName, results, _nearest_within(pending, sites, k, max_radius)
    )


def with_cluster(sites: DataFrame, link_m: float) -> DataFrame:
    """Add a `cluster` id using single-linkage clustering with a maximum link distance of `link_m`.

    Grid cells are small enough that all sites in a cell are linked. The graph uses cells as nodes,
    so its size depends on the area covered rather than on site density.
    """
    max_chord = chord_m(link_m)
    cell_size = max_chord / math.sqrt(3) / _ROUNDING_MARGIN
    if EARTH_RADIUS_M >= cell_size * (2 ** (_BITS_PER_AXIS - 1) - 1):
        raise ValueError(
            f"A link distance of {link_m} m is finer than the grid can number."
        )
    cell = grid_cell(cell_size)
    node_id = reduce(
        lambda acc, axis: acc * 2**_BITS_PER_AXIS + cell[axis], _AXES, F.lit(0)
    )
    indexed = sites.withColumn("node", node_id)
    points = checkpoint_to_shared_folder(
        indexed.select("node", cartesian("lat", "lon").alias("point"))
    )
    clustered = with_component(
        indexed, _find_linked_cells(points, cell_size, max_chord)
    )
    return clustered.withColumnRenamed("component", "cluster").drop("node")


def grid_cell(cell_size_m: float) -> Column:
    """Return the cubic grid cell, with edge length `cell_size_m`, that contains the site."""
    return _cell(cartesian("lat", "lon"), cell_size_m)


def _cell(point: Column, cell_size: float) -> Column:
    return F.struct(*(F.floor(point[axis] / cell_size).alias(axis) for axis in _AXES))


def _explode_nearby_cells(df: DataFrame, point: Column, radius: float) -> DataFrame:
    """Explode each row into the eight cells of size `2 * radius` that cover its search radius."""
    min_cell = F.struct(
        *(F.floor(point[axis] / (2 * radius) - 0.5).alias(axis) for axis in _AXES)
    )
    corners = df.withColumn("_cell", min_cell).withColumn(
        "_corner", F.explode(F.lit([*range(8)]))
    )
    cell = F.struct(
        *(
            (F.col("_cell")[axis] + F.bit_get("_corner", F.lit(bit))).alias(axis)
            for bit, axis in enumerate(_AXES)
        )
    )
    return corners.withColumn("_cell", cell).drop("_corner")


def _search_radii(sites: DataFrame, max_distance_m: int) -> list[int]:
    """Return ascending radii up to the maximum, starting at the largest with no dense grid cell."""
    radii = [max_distance_m]
    while radii[0] > 0:
        cell_counts = sites.groupBy(grid_cell(2.0 * radii[0])).count()
        max_count = cell_counts.agg(F.max("count")).first()[0] or 0
        if max_count <= _DENSE_CELL_THRESHOLD:
            break
        # Skip recounting at radii where cells would stay dense even with uniformly distributed sites.
        while max_count > _DENSE_CELL_THRESHOLD and radii[0] > 0:
            radii.insert(0, radii[0] // _RADIUS_GROWTH_FACTOR)
            max_count /= _RADIUS_GROWTH_FACTOR**2
    return radii


def _nearest_within(
    probes: DataFrame, sites: DataFrame, k: int, radius_m: int
) -> DataFrame:
    pairs = join_within_radius(probes, sites, radius_m + 0.5).select(
        "site_id",
        F.col("other.site_id").alias("neighbour_id"),
        F.floor(F.col("distance_m") + 0.5).alias("distance_m"),
    )
    neighbours = pairs.filter(
        (F.col("site_id") != F.col("neighbour_id")) & (F.col("distance_m") <= radius_m)
    )
    distance_window = Window.partitionBy("site_id").orderBy(
        "distance_m", "neighbour_id"
    )
    ranked = neighbours.withColumn("place", F.row_number().over(distance_window))
    nearest = ranked.filter(F.col("place") <= k)
    return nearest.select("site_id", "place", "neighbour_id", "distance_m")


def _find_linked_cells(
    points: DataFrame, cell_size: float, max_chord: float
) -> DataFrame:
    """Return the cell pairs `a`, `b` whose closest points are at most `max_chord` apart.

    One sample point from each cell can confirm a link, and the bounding boxes can rule it out.
    The few unresolved pairs are subdivided and checked again, down to individual points if
    necessary.
    """
    cells = _summarize_cells(points, cell_size)
    radius = 3 * max_chord * _ROUNDING_MARGIN
    probes = _explode_nearby_cells(
        cells.select(F.col("part").alias("a")), F.col("a.sample"), radius
    )
    targets = cells.select(
        F.col("part").alias("b"), _cell(F.col("part.sample"), 2 * radius).alias("_cell")
    )
    pairs = probes.join(targets, "_cell").filter(F.col("a.node") < F.col("b.node"))

    a = F.col("a")
    b = F.col("b")
    node_cols = ["node_a", "node_b"]
    box_distance_sq = _squared_box_distance(a["low"], a["high"], b["low"], b["high"])
    sample_distance_sq = _squared_box_distance(
        a["sample"], a["sample"], b["sample"], b["sample"]
    )
    edges = []
    for depth in count(1):
        candidates = pairs.filter(box_distance_sq <= max_chord**2).select(
            a["node"].alias("node_a"),
            b["node"].alias("node_b"),
            a["cell"].alias("cell_a"),
            b["cell"].alias("cell_b"),
            (sample_distance_sq <= max_chord**2).alias("proven"),
        )
        candidates = checkpoint_to_shared_folder(candidates)
        edges.append(candidates.filter("proven").select(*node_cols).distinct())
        unresolved = candidates.filter(~F.col("proven")).join(
            edges[-1], node_cols, "left_anti"
        )
        if unresolved.isEmpty():
            break
        pending_nodes = unresolved.select(
            F.explode(F.array(*node_cols)).alias("node")
        ).distinct()
        subcells = _summarize_cells(
            points.join(pending_nodes, "node", "left_semi"),
            cell_size / _RADIUS_GROWTH_FACTOR**depth,
        )
        pairs = unresolved.join(subcells.toDF("cell_a", "a"), "cell_a")
        pairs = pairs.join(subcells.toDF("cell_b", "b"), "cell_b")
    return reduce(DataFrame.union, edges).toDF("a", "b")


def _summarize_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Return each cell's bounding box and sample point as `part`, along with its `parent` cell."""
    point = F.col("point")
    by_cell = points.groupBy(
        "node",
        _cell(point, cell_size * _RADIUS_GROWTH_FACTOR).alias("parent"),
        _cell(point, cell_size).alias("cell"),
    )
    bounding_boxes = by_cell.agg(
        F.struct(*(F.min(point[axis]).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(point[axis]).alias(axis) for axis in _AXES)).alias("high"),
        F.min(point).alias("sample"),
    )
    return bounding_boxes.select(
        "parent", F.struct("node", "cell", "low", "high", "sample").alias("part")
    )


def _squared_box_distance(
    low_a: Column, high_a: Column, low_b: Column, high_b: Column
) -> Column:
    gaps = [
        F.greatest(low_a[axis] - high_b[axis], low_b[axis] - high_a[axis], F.lit(0.0))
        for axis in _AXES
    ]
    return reduce(add, (gap * gap for gap in gaps))
