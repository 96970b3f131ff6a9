"""Bounding boxes, square grids and hexagonal binning on unprojected latitude/longitude coordinates."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wherewhen.settings import BoundingBox

METRES_PER_DEGREE = 111_195


def in_box(lat: Column, lon: Column, box: BoundingBox) -> Column:
    """Check whether a point is inside the box, boundary included. Null coordinates return false."""
    return F.coalesce(
        lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max),
        F.lit(False),
    )


def distance_metres(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the distance between two points using the equirectangular approximation, which is valid at city scale."""
    return (
        F.hypot(lat - other_lat, (lon - other_lon) * F.cos(F.radians(lat)))
        * METRES_PER_DEGREE
    )


def grid_index(degrees: Column, step: float | Column) -> Column:
    """Return the index of the nearest grid line, rounding half to even."""
    return F.rint(degrees / step).try_cast("bigint")


def grid_degrees(index: Column, step: float | Column) -> Column:
    """Convert a grid index to degrees, rounded to five decimal places."""
    return F.bround(index * step, 5)


class HexLattice(NamedTuple):
    """A hexagonal lattice with centres at the nodes and cell midpoints of a rectangular grid.

    A hexagon's ID is twice its centre's grid position, so both coordinates have the same parity.
    """

    across: int
    middle_lon: float
    degrees_per_column: float
    bottom_lat: float
    rows_per_degree: float

    @classmethod
    def over(cls, box: BoundingBox, n_columns: int) -> "HexLattice":
        """Build a lattice over `box` that is `n_columns` hexagons wide, padded on each side by 1e-9 of the width."""
        width = round(box.lon_max - box.lon_min, 10)
        height = round(box.lat_max - box.lat_min, 10)
        return cls(
            across=n_columns,
            middle_lon=round(box.lon_min + width / 2, 10),
            degrees_per_column=round(width * (1 + 2e-9) / n_columns, 15),
            bottom_lat=box.lat_min,
            rows_per_degree=round(max(1, int(n_columns / math.sqrt(3))) / height, 10),
        )

    def position(self, lat: Column, lon: Column) -> tuple[Column, Column]:
        """Convert a point to fractional (column, row) grid coordinates."""
        u = (lon - self.middle_lon) / self.degrees_per_column + self.across / 2
        return u, (lat - self.bottom_lat) * self.rows_per_degree

    def centre(self, hex_x: Column, hex_y: Column) -> tuple[Column, Column]:
        """Return the latitude and longitude of a hexagon's centre."""
        lon = (hex_x - self.across) / 2 * self.degrees_per_column + self.middle_lon
        return hex_y / 2 / self.rows_per_degree + self.bottom_lat, lon


def nearest_hexagon(u: Column, v: Column) -> Column:
    """Return the (hex_x, hex_y) struct of the hexagon that contains a lattice position."""

    def build_candidate(x: Column, y: Column) -> tuple[Column, Column]:
        du, dv = u - x, v - y
        hex_id = F.struct(
            (x * 2).cast("int").alias("hex_x"), (y * 2).cast("int").alias("hex_y")
        )
        return du * du + dv * dv * 3, hex_id

    node_sq_dist, node_hex = build_candidate(F.rint(u), F.rint(v))
    midpoint_sq_dist, midpoint_hex = build_candidate(F.ceil(u) - 0.5, F.floor(v) + 0.5)
    return F.when(node_sq_dist < midpoint_sq_dist, node_hex).otherwise(midpoint_hex)
