"""Service areas: decoding, bounds, usability, and locating points in areas.

Locating points uses a grid-cell index.  A cell lists the areas that cover it
whole, which need no further test, and those with an edge through it, with the
few edges that decide about points there; a point looks up its own cell with an
equi-join.  The index is broadcast only when its number of edges is under a
checked bound; beyond that the planner picks a shuffle join, and AQE splits cells
that hold many points.  There is no cross join and no (point, area) pair
explosion: each point meets one index row.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.geometry import boundary_distance, decode_wkb_hex, edges_of, edges_touched, exactly_on_line, strictly_inside
from orderlake.workspace import materialize

CITY_AREA_ID = 0
# Edges over all grid cells that the broadcast side of a join may have; 48 bytes each.
MAX_BROADCAST_EDGES = 2_000_000
# Cells along the longest side of an area: at least so many, more for areas with many edges.
CELLS_PER_SIDE, MOST_CELLS_PER_SIDE = 16, 256

_AREA_COLUMNS = ["area_id", "postal_code", "area_name"]


def decoded_areas(areas: DataFrame) -> DataFrame:
    """Areas with `g` = decoded geometry (kind, error, flat vertices, area)."""
    return areas.withColumn("g", decode_wkb_hex(F.col("geometry")))


def decode_area_geometry(areas: DataFrame) -> DataFrame:
    """One row per vertex of every decodable area, other columns kept."""
    ok = decoded_areas(areas).where(F.col("g.error").isNull())
    zipped = F.arrays_zip(F.col("g.part"), F.col("g.ring"), F.col("g.vertex"), F.col("g.x"), F.col("g.y"))
    return ok.select(*_AREA_COLUMNS, F.explode(zipped).alias("v")).select(
        *_AREA_COLUMNS,
        F.col("v.part").alias("part"),
        F.col("v.ring").alias("ring"),
        F.col("v.vertex").alias("vertex"),
        F.col("v.x").alias("x"),
        F.col("v.y").alias("y"),
    )


def select_area(areas: DataFrame, area_id: int = CITY_AREA_ID) -> DataFrame:
    """The decoded rings of one area; an absent or undecodable area is an error."""
    rows = decode_area_geometry(areas.where(F.col("area_id") == area_id))
    if rows.isEmpty():
        problems = invalid_area_geometries(areas.where(F.col("area_id") == area_id)).collect()
        reason = problems[0]["reason"] if problems else "absent"
        raise ValueError(f"area {area_id} cannot be selected: {reason}")
    return rows.select("area_id", "part", "ring", "vertex", "x", "y")


def area_bounds(areas: DataFrame) -> DataFrame:
    """Bounding box of every decodable area."""
    ok = decoded_areas(areas).where(F.col("g.error").isNull())
    return ok.select(
        "area_id",
        F.array_min("g.x").alias("min_x"),
        F.array_min("g.y").alias("min_y"),
        F.array_max("g.x").alias("max_x"),
        F.array_max("g.y").alias("max_y"),
    )


def invalid_area_geometries(areas: DataFrame) -> DataFrame:
    """Areas that cannot serve as an area: null, undecodable, not_polygon, zero_area."""
    d = decoded_areas(areas)
    reason = F.coalesce(F.col("g.error"), F.when(~(F.col("g.area") > 0), F.lit("zero_area")))
    return d.select("area_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def usable_areas(areas: DataFrame) -> DataFrame:
    """Decodable polygons and multipolygons of positive area, as edge lists.

    The result is checkpointed: it is small, and every later use (index
    building, broadcasts, generation) then reads it without re-running the
    decoder.
    """
    d = decoded_areas(areas).where(F.col("g.error").isNull() & (F.col("g.area") > 0))
    return materialize(d.select(
        "area_id",
        F.array_min("g.x").alias("min_x"),
        F.array_min("g.y").alias("min_y"),
        F.array_max("g.x").alias("max_x"),
        F.array_max("g.y").alias("max_y"),
        F.col("g.area").alias("plane_area"),
        edges_of(F.col("g")).alias("edges"),
    ))


def zones(areas: DataFrame) -> DataFrame:
    """Usable areas other than the city limit: the postal zones."""
    return usable_areas(areas).where(F.col("area_id") != CITY_AREA_ID)


def _listed_in_cells(usable: DataFrame, cell: float) -> DataFrame:
    """Each area `a` with each grid cell that it covers or has an edge through.

    Containment follows a ray towards +x, so only edges at a cell's height and
    not left of it count there.  Where no edge passes, the cell's centre decides
    for the whole cell: `a.whole` is set and no edge is kept.
    """
    # A little wider than the cells, for rounding.
    margin = cell * 1e-6
    low = lambda column: F.col(column) * F.lit(cell) - margin
    high = lambda column: (F.col(column) + 1) * F.lit(cell) + margin
    across = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / cell), F.floor(F.col(high) / cell)))
    level = lambda e: (F.greatest(e["y1"], e["y2"]) >= low("cell_y")) & (F.least(e["y1"], e["y2"]) <= high("cell_y"))
    onward = lambda e: F.greatest(e["x1"], e["x2"]) >= low("cell_x")
    # Unlike a plain column, an exploded one isn't computed again wherever it is used.
    once = lambda column: F.explode(F.array(column))
    rows = usable.withColumn("cell_y", across("min_y", "max_y")).withColumn("edges", once(F.filter("edges", level)))
    cells = rows.withColumn("cell_x", across("min_x", "max_x")).withColumn("edges", once(F.filter("edges", onward)))
    passed = F.exists("edges", lambda e: F.least(e["x1"], e["x2"]) <= high("cell_x"))
    centre = ((F.col("cell_x") + 0.5) * cell, (F.col("cell_y") + 0.5) * cell)
    covered = F.when(F.col("passed"), False).otherwise(strictly_inside(F.col("edges"), *centre))
    marked = cells.withColumn("passed", once(passed)).withColumn("whole", once(covered)).where(F.col("passed") | F.col("whole"))
    kept = F.when(F.col("whole"), F.slice("edges", 1, 0)).otherwise(F.col("edges")).alias("edges")
    return marked.select("cell_x", "cell_y", F.struct("area_id", "whole", "min_x", "min_y", "max_x", "max_y", kept).alias("a"))


class AreaIndex:
    """Grid-cell index over a set of usable areas."""

    def __init__(self, usable: DataFrame, cells_per_side: int = CELLS_PER_SIDE):
        size = usable.agg(
            F.max(F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))).alias("extent"), F.max(F.size("edges")).alias("edges")
        ).first()
        side = max(cells_per_side, min(math.isqrt(size["edges"] or 0), MOST_CELLS_PER_SIDE))
        self.cell = (size["extent"] / side) if size["extent"] else 1.0
        listed = _listed_in_cells(usable, self.cell)
        index = materialize(listed.groupBy("cell_x", "cell_y").agg(F.collect_list("a").alias("areas")))
        edges = F.aggregate("areas", F.lit(0), lambda n, a: n + F.size(a["edges"]))
        small = (index.agg(F.sum(edges)).first()[0] or 0) <= MAX_BROADCAST_EDGES
        self.table = F.broadcast(index) if small else index

    def with_areas(self, points: DataFrame, x: str = "longitude", y: str = "latitude") -> DataFrame:
        """`points` plus `areas`: those that cover the point's grid cell or have an edge through it."""
        cell = F.lit(self.cell)
        keyed = points.withColumn("_cx", F.floor(F.col(x) / cell)).withColumn("_cy", F.floor(F.col(y) / cell))
        table = self.table.withColumnRenamed("cell_x", "_cx").withColumnRenamed("cell_y", "_cy")
        return keyed.join(table, ["_cx", "_cy"], "left").drop("_cx", "_cy")

    def locate(self, points: DataFrame, x: str = "longitude", y: str = "latitude", out: str = "area_id") -> DataFrame:
        """`points` plus `out`: the smallest area_id strictly containing (x, y), or null."""
        return self.with_areas(points, x, y).withColumn(out, self.containing(F.col(x), F.col(y))).drop("areas")

    @staticmethod
    def containing(px: Column, py: Column) -> Column:
        """The smallest area_id among `areas` that strictly contains the point."""
        hits = F.filter(
            F.col("areas"),
            lambda a: a["whole"] | (px.between(a["min_x"], a["max_x"]) & py.between(a["min_y"], a["max_y"]) & strictly_inside(a["edges"], px, py)),
        )
        return F.array_min(F.transform(hits, lambda a: a["area_id"]))


def orders_within_area(orders: DataFrame, areas: DataFrame, area_id: int = CITY_AREA_ID) -> DataFrame:
    """Orders whose point lies strictly inside area `area_id` (edges, holes outside).

    The area's bounding box becomes a literal filter on the coordinates, which
    Parquet scans push down to skip row groups.
    """
    area = usable_areas(areas.where(F.col("area_id") == area_id))
    box = area.select("min_x", "min_y", "max_x", "max_y").first()
    if box is None:
        raise ValueError(f"area {area_id} is absent or not usable")
    candidates = orders.where(
        F.col("longitude").between(box["min_x"], box["max_x"]) & F.col("latitude").between(box["min_y"], box["max_y"])
    )
    located = AreaIndex(area).locate(candidates, out="_in_area")
    return located.where(F.col("_in_area").isNotNull()).drop("_in_area")


def assign_zones(silver: DataFrame, areas: DataFrame) -> DataFrame:
    """Silver orders plus `area_id`: the smallest zone strictly containing the point."""
    return AreaIndex(zones(areas)).locate(silver)


def boundary_orders(silver: DataFrame, areas: DataFrame) -> DataFrame:
    """Orders in no zone that lie on an edge or vertex of one, with each such zone.

    Coordinates count as exact numbers.  Edges that a point may lie on are
    found with ordinary arithmetic; only these few are checked with fractions.
    """
    px, py = F.col("longitude"), F.col("latitude")
    index = AreaIndex(zones(areas))
    outside = index.with_areas(silver.select("order_key", "longitude", "latitude")).where(index.containing(px, py).isNull())
    touched = F.filter(F.transform("areas", lambda a: F.struct(a["area_id"].alias("area_id"), edges_touched(a["edges"], px, py).alias("edges"))),
                       lambda a: F.size(a["edges"]) > 0)
    pairs = outside.select("order_key", "longitude", "latitude", F.inline(touched)).withColumn("e", F.explode("edges"))
    at_vertex = ((px == F.col("e.x1")) & (py == F.col("e.y1"))) | ((px == F.col("e.x2")) & (py == F.col("e.y2")))
    found = pairs.where(exactly_on_line(px, py, F.col("e"))).groupBy("order_key", "area_id").agg(F.max(at_vertex).alias("at_vertex"))
    return found.withColumn("zones", F.count(F.lit(1)).over(Window.partitionBy("order_key")).cast("int"))


def _near_edges(cells: DataFrame, edges: DataFrame, cell: float, size: float) -> tuple[DataFrame, DataFrame]:
    """The edges that can be the nearest of some point in each cell, and the cells that are still open.

    Cells and edges meet in squares of width `size`: each cell looks at the
    nine squares around its centre, which hold every edge less than `size`
    away.  With its nearest edge at distance d from the centre, all nearest
    edges of its points are at most d plus the cell's diagonal away.
    """
    square = lambda value: F.floor(value / F.lit(size))
    around = lambda value: F.sequence(square(value) - 1, square(value) + 1)
    across = lambda a, b: F.sequence(square(F.least(a, b)), square(F.greatest(a, b)))
    x, y = (F.col("_cx") + 0.5) * cell, (F.col("_cy") + 0.5) * cell
    looking = cells.withColumn("sx", F.explode(around(x))).withColumn("sy", F.explode(around(y)))
    listed = edges.withColumn("sx", F.explode(across(F.col("e.x1"), F.col("e.x2"))))
    listed = listed.withColumn("sy", F.explode(across(F.col("e.y1"), F.col("e.y2"))))
    met = looking.join(listed, ["sx", "sy"]).select("_cx", "_cy", "area_id", "e", boundary_distance(F.array("e"), x, y).alias("d"))
    # A little more than the diagonal, for rounding.
    reach = F.col("nearest") * (1 + 1e-9) + 1.4143 * cell
    settled = materialize(met.groupBy("_cx", "_cy").agg(F.min("d").alias("nearest")).where(reach < size))
    near = met.join(settled, ["_cx", "_cy"]).where(F.col("d") <= reach).groupBy("_cx", "_cy")
    found = materialize(near.agg(F.collect_set(F.struct("area_id", "e")).alias("near")))
    return found, materialize(cells.join(settled, ["_cx", "_cy"], "left_anti"))


def nearest_zone(outside: DataFrame, areas: DataFrame) -> DataFrame:
    """For each point, the zone with the smallest boundary distance (smallest id on ties).

    Points are grouped by grid cell.  For each cell with points, the edges that
    matter are searched in squares that grow until none nearer can exist; each
    point is then measured against the few edges of its cell.  Without any
    zone, both results are null.
    """
    edges = materialize(zones(areas).select("area_id", F.explode("edges").alias("e")))
    extent = edges.agg(
        F.count(F.lit(1)).alias("n"), F.min("e.x1").alias("x1"), F.max("e.x1").alias("x2"), F.min("e.y1").alias("y1"), F.max("e.y1").alias("y2")
    ).first()
    if not extent["n"]:
        return outside.select("order_key", F.lit(None).cast("bigint").alias("area_id"), F.lit(None).cast("double").alias("distance"))
    width = max(extent["x2"] - extent["x1"], extent["y2"] - extent["y1"])
    cell = width / math.ceil(math.sqrt(extent["n"]))
    px, py = F.col("longitude"), F.col("latitude")
    # Kept, as each search below would otherwise compute the points again.
    points = materialize(
        outside.select("order_key", "longitude", "latitude", F.floor(px / cell).alias("_cx"), F.floor(py / cell).alias("_cy"))
    )
    cells = materialize(points.select("_cx", "_cy").distinct())
    off = lambda column, low: F.abs(F.col(column) * cell - F.lit(low))
    farthest = cells.agg(F.max(F.greatest(off("_cx", extent["x1"]), off("_cy", extent["y1"])))).first()[0] or 0.0

    size, found = 4 * cell, []
    while not cells.isEmpty():
        near, cells = _near_edges(cells, edges, cell, size)
        found.append(near)
        # Beyond the extent of all zones, the next squares reach the farthest point.
        size = 4 * size if size < width else 4 * (farthest + 2 * width)
    if not found:
        found = [_near_edges(cells, edges, cell, size)[0]]
    scored = F.transform(
        F.col("near"), lambda n: F.struct(boundary_distance(F.array(n["e"]), px, py).alias("distance"), n["area_id"].alias("area_id"))
    )
    best = F.array_min(scored)
    joined = points.join(reduce(DataFrame.unionByName, found), ["_cx", "_cy"])
    return joined.select("order_key", best["area_id"].alias("area_id"), best["distance"].alias("distance"))
