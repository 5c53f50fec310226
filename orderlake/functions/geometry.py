"""Planar geometry for service areas: WKB decoding and point predicates.

Python runs in two steps, both pandas UDFs: decoding WKB, over the area table
alone, and exact arithmetic for the few orders that seem to lie on an edge.
Everything else applied to orders -- bounding boxes, strict containment,
distances -- is a built-in higher-order expression over an area's edge array,
so it stays in the JVM next to the scan.

Strict containment: a point is inside when a ray from it towards +x crosses an
odd number of edges over all rings of some part, and it lies on no edge of it.  The
crossing test uses the sign of a cross product, which needs no division and
handles horizontal edges.
"""

from __future__ import annotations

import struct
import sys
from fractions import Fraction
from itertools import groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WKB_POINT, WKB_POLYGON, WKB_MULTIPOLYGON = 1, 3, 6

DECODED_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("part", T.ArrayType(T.IntegerType())),
        T.StructField("ring", T.ArrayType(T.IntegerType())),
        T.StructField("vertex", T.ArrayType(T.IntegerType())),
        T.StructField("x", T.ArrayType(T.DoubleType())),
        T.StructField("y", T.ArrayType(T.DoubleType())),
        T.StructField("area", T.DoubleType()),
    ]
)

_KIND_NAMES = {1: "point", 2: "linestring", 3: "polygon", 4: "multipoint", 5: "multilinestring", 6: "multipolygon", 7: "geometrycollection"}


class WkbError(ValueError):
    pass


class _Reader:
    def __init__(self, data: bytes):
        self.data, self.pos = data, 0

    def take(self, fmt: str, size: int):
        if self.pos + size > len(self.data):
            raise WkbError("truncated WKB")
        out = struct.unpack_from(fmt, self.data, self.pos)
        self.pos += size
        return out

    def header(self) -> tuple[str, int]:
        (order,) = self.take("B", 1)
        if order not in (0, 1):
            raise WkbError(f"bad byte order {order}")
        endian = "<" if order == 1 else ">"
        (kind,) = self.take(endian + "I", 4)
        return endian, kind


def _polygon(reader: _Reader, endian: str, part: int, out: list) -> None:
    (rings,) = reader.take(endian + "I", 4)
    for ring in range(rings):
        (points,) = reader.take(endian + "I", 4)
        for vertex in range(points):
            x, y = reader.take(endian + "dd", 16)
            out.append((part, ring, vertex, x, y))


def ring_areas(vertices: list) -> float:
    """Plane area: |outer rings| minus |holes|, shoelace per ring.

    Coordinates count from each ring's first vertex.  An area within the
    rounding error of the coordinates is zero.
    """
    total = 0.0
    for (_, ring), points in groupby(vertices, key=lambda v: v[:2]):
        xy = [v[3:] for v in points]
        x0, y0 = xy[0]
        own = abs(sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) for (x1, y1), (x2, y2) in zip(xy, xy[1:]))) / 2
        extent = max(max(abs(x - x0), abs(y - y0)) for x, y in xy)
        error = 4 * len(xy) * extent * sys.float_info.epsilon * max(max(abs(x), abs(y)) for x, y in xy)
        if own > error:
            total += own if ring == 0 else -own
    return total


def _skip_shape(reader: _Reader, endian: str, kind: int) -> None:
    """Read over a point, a line or a collection, so that a truncated one is noticed."""
    if kind == 1:
        reader.take(endian + "dd", 16)
        return
    (count,) = reader.take(endian + "I", 4)
    for _ in range(count):
        if kind == 2:
            reader.take(endian + "dd", 16)
        else:
            inner_endian, inner_kind = reader.header()
            if inner_kind == WKB_POLYGON:
                _polygon(reader, inner_endian, 0, [])
            else:
                _skip_shape(reader, inner_endian, inner_kind)


def decode_wkb(data: bytes | None) -> tuple[str | None, str | None, list]:
    """(kind, error, [(part, ring, vertex, x, y), ...]) for one 2D WKB value."""
    if data is None:
        return None, "null", []
    reader = _Reader(data)
    vertices: list = []
    try:
        endian, kind = reader.header()
        if kind == WKB_POLYGON:
            _polygon(reader, endian, 0, vertices)
        elif kind == WKB_MULTIPOLYGON:
            (parts,) = reader.take(endian + "I", 4)
            for part in range(parts):
                inner_endian, inner_kind = reader.header()
                if inner_kind != WKB_POLYGON:
                    raise WkbError("multipolygon part is not a polygon")
                _polygon(reader, inner_endian, part, vertices)
        else:
            if kind in _KIND_NAMES:
                _skip_shape(reader, endian, kind)
            if kind in _KIND_NAMES and reader.pos != len(data):
                raise WkbError("trailing bytes")
            return _KIND_NAMES.get(kind, f"type {kind}"), "not_polygon", []
        if reader.pos != len(data):
            raise WkbError("trailing bytes")
    except (WkbError, struct.error):
        return None, "undecodable", []
    return ("polygon" if kind == WKB_POLYGON else "multipolygon"), None, vertices


def _hex_to_bytes(text: str | None) -> bytes | None:
    if text is None:
        return None
    try:
        return bytes.fromhex(text.strip())
    except ValueError:
        return b""


def _decode_batch(hex_text: pd.Series) -> pd.DataFrame:
    """Decode hex WKB text (either case, either byte order) into flat vertex arrays."""
    rows = []
    for text in hex_text:
        data = _hex_to_bytes(text)
        kind, error, verts = decode_wkb(data) if data != b"" else (None, "undecodable", [])
        rows.append(
            {
                "kind": kind,
                "error": error,
                "part": [v[0] for v in verts],
                "ring": [v[1] for v in verts],
                "vertex": [v[2] for v in verts],
                "x": [v[3] for v in verts],
                "y": [v[4] for v in verts],
                "area": ring_areas(verts) if error is None else None,
            }
        )
    return pd.DataFrame(rows, columns=[f.name for f in DECODED_TYPE.fields])


def decode_wkb_hex(hex_text: Column) -> Column:
    """Column expression decoding hex WKB with a vectorised pandas UDF."""
    return F.pandas_udf(_decode_batch, DECODED_TYPE)(hex_text)


# --- expressions over decoded areas -----------------------------------------

EDGE_TYPE = "array<struct<part:int,ring:int,x1:double,y1:double,x2:double,y2:double>>"


def edges_of(decoded: Column) -> Column:
    """Edges between consecutive vertices of the same ring, from flat vertex arrays."""
    n = F.size(decoded["x"])
    idx = F.when(n >= 2, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))
    same_ring = F.filter(
        idx,
        lambda i: (F.get(decoded["part"], i) == F.get(decoded["part"], i + 1))
        & (F.get(decoded["ring"], i) == F.get(decoded["ring"], i + 1)),
    )
    return F.transform(
        same_ring,
        lambda i: F.struct(
            F.get(decoded["part"], i).alias("part"),
            F.get(decoded["ring"], i).alias("ring"),
            F.get(decoded["x"], i).alias("x1"),
            F.get(decoded["y"], i).alias("y1"),
            F.get(decoded["x"], i + 1).alias("x2"),
            F.get(decoded["y"], i + 1).alias("y2"),
        ),
    )


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (e["y2"] - e["y1"]) * (px - e["x1"])


def on_boundary(edges: Column, px: Column, py: Column) -> Column:
    """True when the point lies on some edge (vertices included)."""
    return F.exists(
        edges,
        lambda e: (_cross(e, px, py) == 0)
        & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
        & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])),
    )


def edges_touched(edges: Column, px: Column, py: Column) -> Column:
    """The edges that the point may lie on: all that it does lie on, and some that it misses by rounding."""
    def close(e: Column) -> Column:
        size = F.abs((e["x2"] - e["x1"]) * (py - e["y1"])) + F.abs((e["y2"] - e["y1"]) * (px - e["x1"]))
        return (
            (F.abs(_cross(e, px, py)) <= size * 1e-14)
            & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
            & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))
        )

    return F.filter(edges, close)


def _on_line(x: float, y: float, x1: float, y1: float, x2: float, y2: float) -> bool:
    px, py, ax, ay, bx, by = map(Fraction, (x, y, x1, y1, x2, y2))
    return (bx - ax) * (py - ay) == (by - ay) * (px - ax)


def exactly_on_line(px: Column, py: Column, edge: Column) -> Column:
    """Whether the point lies on the edge's line, computed with fractions; for the few pairs that are close."""
    def check(points: pd.DataFrame) -> pd.Series:
        return pd.Series([_on_line(*p) for p in points.itertuples(index=False)], dtype=bool)

    point = F.struct(px.alias("x"), py.alias("y"), edge["x1"].alias("x1"), edge["y1"].alias("y1"), edge["x2"].alias("x2"), edge["y2"].alias("y2"))
    return F.pandas_udf(check, "boolean")(point)


def crossings(edges: Column, px: Column, py: Column) -> Column:
    """Edges crossed by the ray from the point towards +x."""
    def crosses(e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        upward = e["y2"] > e["y1"]
        return straddles & ((_cross(e, px, py) > 0) == upward)

    return F.size(F.filter(edges, crosses))


def strictly_inside(edges: Column, px: Column, py: Column) -> Column:
    """Strict containment in some part; null coordinates give false.

    Edges come in the order of their parts.  Only areas of several parts are
    taken apart.
    """
    last = F.try_element_at(edges, F.lit(-1))["part"]
    in_part = lambda part: _inside_part(F.filter(edges, lambda e: e["part"] == part), px, py)
    return F.when(last > 0, F.exists(F.sequence(F.lit(0), last), in_part)).otherwise(_inside_part(edges, px, py))


def _inside_part(edges: Column, px: Column, py: Column) -> Column:
    """Strict containment in one part.

    The edge walk for the on-boundary test runs only for points with an odd
    crossing count (CASE WHEN evaluates lazily): points outside skip it.
    """
    odd = F.pmod(crossings(edges, px, py), F.lit(2)) == 1
    inside = F.when(odd, ~on_boundary(edges, px, py)).otherwise(F.lit(False))
    return F.when(px.isNull() | py.isNull(), F.lit(False)).otherwise(F.coalesce(inside, F.lit(False)))


def _segment_distance(e: Column, px: Column, py: Column) -> Column:
    dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
    length2 = dx * dx + dy * dy
    t = F.when(length2 > 0, ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / length2).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    return F.hypot(px - (e["x1"] + t * dx), py - (e["y1"] + t * dy))


def boundary_distance(edges: Column, px: Column, py: Column) -> Column:
    """Smallest planar distance from the point to any edge (0 on an edge)."""
    return F.array_min(F.transform(edges, lambda e: _segment_distance(e, px, py)))


_SIDE = "struct<x1:double,y1:double,x2:double,y2:double>"
_TRAPEZOID = f"y1:double,y2:double,left1:double,left2:double,right1:double,right2:double,left:{_SIDE},right:{_SIDE}"

#: Trapezoids with what a draw needs: the slot's own one counts with chance `share`, else number `other`.
SLOTS_TYPE = f"array<struct<share:double,other:int,{_TRAPEZOID}>>"


def _cut_part(edges: list[tuple]) -> list[tuple]:
    """A part cut into trapezoids with level sides, each with its plane area first.

    Between the heights of two vertices that follow each other edges don't
    meet, and every second gap between them is inside.  A gap between the same
    two edges over several heights is one trapezoid.
    """
    def at(e: tuple, y: float) -> float:
        x1, y1, x2, y2 = e
        share = (y - y1) / (y2 - y1)
        return x2 if share == 1 else x1 + share * (x2 - x1)

    found, spanning, since = [], [], {}
    rising = sorted((e for e in edges if e[1] != e[3]), key=lambda e: min(e[1], e[3]), reverse=True)
    heights = sorted({e[1] for e in edges})
    for low, high in zip(heights, [*heights[1:], None]):
        spanning = [e for e in spanning if max(e[1], e[3]) > low]
        while rising and min(rising[-1][1], rising[-1][3]) <= low:
            spanning.append(rising.pop())
        middle = low if high is None else (low + high) / 2
        sides = sorted(spanning, key=lambda e: at(e, middle))
        gaps = {pair: since.get(pair, low) for pair in zip(sides[::2], sides[1::2])}
        for (left, right), start in since.items():
            if (left, right) not in gaps:
                corners = at(left, start), at(left, low), at(right, start), at(right, low)
                if (area := (corners[2] - corners[0] + corners[3] - corners[1]) / 2 * (low - start)) > 0:
                    found.append((area, start, low, *corners, left, right))
        since = gaps
    return found


def _aliases(weights: list[float]) -> list[tuple[float, int]]:
    """For each slot the share of its own item and the item that fills the rest, so that slots are equally likely."""
    mean = sum(weights) / len(weights) if weights else 0
    left = [w / mean for w in weights]
    out = [(1.0, i) for i in range(len(weights))]
    small, large = [i for i, w in enumerate(left) if w < 1], [i for i, w in enumerate(left) if w >= 1]
    while small and large:
        i, k = small.pop(), large[-1]
        out[i] = left[i], k
        left[k] -= 1 - left[i]
        if left[k] < 1:
            small.append(large.pop())
    return out


def _slots(areas: pd.Series) -> pd.Series:
    names = [part.split(":")[0] for part in _TRAPEZOID.replace(_SIDE, "").split(",")]
    side = lambda e: dict(zip(("x1", "y1", "x2", "y2"), e))
    out = []
    for edges in areas:
        parts = {}
        for e in edges:
            parts.setdefault(e["part"], []).append((e["x1"], e["y1"], e["x2"], e["y2"]))
        cut = [t for part in parts.values() for t in _cut_part(part)]
        shapes = [dict(zip(names, (*t[1:7], side(t[7]), side(t[8])))) for t in cut]
        out.append([{"share": share, "other": other, **t} for (share, other), t in zip(_aliases([t[0] for t in cut]), shapes)])
    return pd.Series(out)


def trapezoid_slots(edges: Column) -> Column:
    """An area cut into trapezoids, as an alias table: one of equally likely slots and one more number choose a trapezoid by its size."""
    return F.pandas_udf(_slots, SLOTS_TYPE)(edges)


def between_sides(t: Column, px: Column, py: Column) -> Column:
    """Whether a point lies strictly between the heights and the two edges that bound a trapezoid."""
    left, right = _cross(t["left"], px, py), _cross(t["right"], px, py)
    rises = lambda e: e["y2"] > e["y1"]
    beside = (left != 0) & (right != 0) & ((left < 0) == rises(t["left"])) & ((right > 0) == rises(t["right"]))
    return (py > t["y1"]) & (py < t["y2"]) & beside


def point_in_trapezoid(t: Column, up: Column, along: Column) -> Column:
    """The point of a trapezoid for two numbers from 0 to 1; uniform if they are."""
    lower, upper = t["right1"] - t["left1"], t["right2"] - t["left2"]
    # Height at which `up` of the area lies below.
    root = F.sqrt(lower * lower + (upper * upper - lower * lower) * up)
    height = F.when(lower + root > 0, (lower + upper) * up / (lower + root)).otherwise(up)
    left = t["left1"] + (t["left2"] - t["left1"]) * height
    right = t["right1"] + (t["right2"] - t["right1"]) * height
    return F.struct((left + (right - left) * along).alias("x"), (t["y1"] + (t["y2"] - t["y1"]) * height).alias("y"))
