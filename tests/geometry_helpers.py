"""Plain-Python WKB encoding and exact point-in-polygon, for checking the Spark side."""

from __future__ import annotations

import struct
from fractions import Fraction


def polygon_wkb(rings, big_endian: bool = False) -> bytes:
    e = ">" if big_endian else "<"
    out = struct.pack("B", 0 if big_endian else 1) + struct.pack(e + "I", 3) + struct.pack(e + "I", len(rings))
    for ring in rings:
        out += struct.pack(e + "I", len(ring))
        for x, y in ring:
            out += struct.pack(e + "dd", x, y)
    return out


def multipolygon_wkb(polygons, big_endian: bool = False) -> bytes:
    e = ">" if big_endian else "<"
    out = struct.pack("B", 0 if big_endian else 1) + struct.pack(e + "I", 6) + struct.pack(e + "I", len(polygons))
    for rings in polygons:
        out += polygon_wkb(rings, big_endian)
    return out


def point_wkb(x: float, y: float) -> bytes:
    return struct.pack("<BIdd", 1, 1, x, y)


def _on_segment(p, a, b) -> bool:
    (px, py), (ax, ay), (bx, by) = p, a, b
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def strictly_inside(polygons, x: float, y: float) -> bool:
    """Exact even-odd test with rational arithmetic; boundary points are outside."""
    p = (Fraction(x), Fraction(y))
    crossings = 0
    for rings in polygons:
        for ring in rings:
            pts = [(Fraction(a), Fraction(b)) for a, b in ring]
            for a, b in zip(pts, pts[1:]):
                if _on_segment(p, a, b):
                    return False
                if (a[1] > p[1]) != (b[1] > p[1]):
                    x_cross = a[0] + (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1])
                    if p[0] < x_cross:
                        crossings += 1
    return crossings % 2 == 1
