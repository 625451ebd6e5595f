"""Geometry helpers: bounding boxes of hex WKB and WKB for points and footprints.

Spark has no built-in WKB reader, so the parsing runs in a pandas UDF: one
Arrow batch per call, a small pure-Python reader per value.  Everything
around it (filtering, joining, defaults) stays in Catalyst expressions.
"""

from __future__ import annotations

import re
import struct

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType

from tidepool.session import ship_code

# Box used for resources without an extent: the whole globe in lon/lat.
DEFAULT_BBOX = (-180.0, -90.0, 180.0, 90.0)

_EWKB_Z, _EWKB_M, _EWKB_SRID = 0x80000000, 0x40000000, 0x20000000


class _Reader:
    def __init__(self, data: bytes):
        self.data, self.pos = data, 0

    def take(self, fmt: str):
        size = struct.calcsize(fmt)
        if self.pos + size > len(self.data):
            raise ValueError("truncated WKB")
        out = struct.unpack_from(fmt, self.data, self.pos)
        self.pos += size
        return out


def _read_geometry(r: _Reader, xs: list, ys: list) -> None:
    (order,) = r.take("B")
    if order not in (0, 1):
        raise ValueError("bad byte order")
    e = "<" if order == 1 else ">"
    (code,) = r.take(e + "I")
    has_z = bool(code & _EWKB_Z)
    has_m = bool(code & _EWKB_M)
    if code & _EWKB_SRID:
        r.take(e + "I")
    code &= 0x0FFFFFFF
    # ISO WKB adds 1000 (Z), 2000 (M) or 3000 (ZM) to the type code.
    iso, kind = divmod(code, 1000)
    has_z = has_z or iso in (1, 3)
    has_m = has_m or iso in (2, 3)
    dims = 2 + has_z + has_m
    point = e + "d" * dims

    def points(n):
        for _ in range(n):
            p = r.take(point)
            xs.append(p[0])
            ys.append(p[1])

    if kind == 1:
        p = r.take(point)
        if not (p[0] != p[0] and p[1] != p[1]):  # NaN coordinates mark an empty point
            xs.append(p[0])
            ys.append(p[1])
    elif kind == 2:
        points(r.take(e + "I")[0])
    elif kind == 3:
        for _ in range(r.take(e + "I")[0]):
            points(r.take(e + "I")[0])
    elif kind in (4, 5, 6, 7):
        for _ in range(r.take(e + "I")[0]):
            _read_geometry(r, xs, ys)
    else:
        raise ValueError(f"unsupported geometry type {kind}")


def wkb_bbox(data: bytes) -> list[float] | None:
    """[xmin, ymin, xmax, ymax] of a WKB or EWKB geometry, None if unreadable or empty."""
    xs: list[float] = []
    ys: list[float] = []
    try:
        _read_geometry(_Reader(data), xs, ys)
    except (ValueError, struct.error):
        return None
    if not xs:
        return None
    return [min(xs), min(ys), max(xs), max(ys)]


def hex_wkb_bbox_value(text: str | None) -> list[float] | None:
    if text is None:
        return None
    try:
        data = bytes.fromhex(text)
    except ValueError:
        return None
    return wkb_bbox(data)


@pandas_udf(ArrayType(DoubleType()))
def _hex_wkb_bbox(texts: pd.Series) -> pd.Series:
    return texts.map(hex_wkb_bbox_value, na_action="ignore")


def bbox(extent: Column, default: tuple[float, float, float, float] | None = DEFAULT_BBOX) -> Column:
    """Bounding box of a hex WKB column; ``default`` when the extent is null,
    null when it cannot be read."""
    ship_code()
    parsed = _hex_wkb_bbox(extent)
    if default is None:
        return parsed
    return F.when(extent.isNull(), F.array(*[F.lit(float(v)) for v in default])).otherwise(parsed)


def point_wkb_value(x: float, y: float, srid: int | None = None) -> bytes:
    """Little-endian (E)WKB of a point."""
    if srid is None:
        return struct.pack("<BIdd", 1, 1, x, y)
    return struct.pack("<BIIdd", 1, 1 | _EWKB_SRID, srid, x, y)


# --------------------------------------------------------------------------
# WKT and points to WKB
# --------------------------------------------------------------------------

_WKT_TYPES = {"POINT": 1, "LINESTRING": 2, "POLYGON": 3, "MULTIPOINT": 4, "MULTILINESTRING": 5,
              "MULTIPOLYGON": 6}


def _coords(text: str) -> list[tuple[float, float]]:
    out = []
    for pair in text.split(","):
        parts = pair.strip().strip("()").split()
        out.append((float(parts[0]), float(parts[1])))
    return out


def _split_top(body: str) -> list[str]:
    """Split '(a),(b)' at commas outside parentheses, returning inner texts."""
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(body):
        if ch == "(":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == ")":
            depth -= 1
            if depth == 0:
                parts.append(body[start:i])
    return parts


def wkt_to_wkb_value(text: str | None) -> bytes | None:
    """Little-endian 2D WKB of a WKT point, line, polygon or multi-geometry; None if unreadable.

    Z and M values are dropped."""
    if text is None:
        return None
    try:
        head, _, rest = text.strip().partition("(")
        kind = _WKT_TYPES[re.sub(r"\s*(Z|M|ZM)$", "", head.strip().upper())]
        body = "(" + rest

        def points(pts):
            return struct.pack("<I", len(pts)) + b"".join(struct.pack("<dd", x, y) for x, y in pts)

        def polygon(inner):
            rings = _split_top(inner)
            return struct.pack("<I", len(rings)) + b"".join(points(_coords(r)) for r in rings)

        inner = _split_top(body)[0]
        if kind == 1:
            (x, y), = _coords(inner)
            return struct.pack("<BIdd", 1, 1, x, y)
        if kind == 2:
            return struct.pack("<BI", 1, 2) + points(_coords(inner))
        if kind == 3:
            return struct.pack("<BI", 1, 3) + polygon(inner)
        if kind == 4:
            pts = _coords(inner)
            return struct.pack("<BII", 1, 4, len(pts)) + b"".join(struct.pack("<BIdd", 1, 1, x, y) for x, y in pts)
        if kind == 5:
            lines = _split_top(inner)
            return struct.pack("<BII", 1, 5, len(lines)) + b"".join(
                struct.pack("<BI", 1, 2) + points(_coords(ln)) for ln in lines)
        polys = _split_top(inner)
        return struct.pack("<BII", 1, 6, len(polys)) + b"".join(struct.pack("<BI", 1, 3) + polygon(p) for p in polys)
    except (KeyError, ValueError, IndexError, struct.error):
        return None


@pandas_udf(BinaryType())
def _footprint_or_point(wkt: pd.Series, lon: pd.Series, lat: pd.Series) -> pd.Series:
    out = []
    for w, x, y in zip(wkt, lon, lat):
        g = wkt_to_wkb_value(w) if isinstance(w, str) and w.strip() else None
        if g is None and x is not None and y is not None and x == x and y == y:
            g = struct.pack("<BIdd", 1, 1, float(x), float(y))
        out.append(g)
    return pd.Series(out, dtype=object)


def geometry_wkb(footprint_wkt: Column, lon: Column, lat: Column) -> Column:
    """WKB of the footprint when it is readable WKT, else of the point (lon, lat)."""
    ship_code()
    return _footprint_or_point(footprint_wkt, lon.try_cast("double"), lat.try_cast("double"))
