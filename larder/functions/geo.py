"""Great-circle distance and the grid that turns a radius search into an equi-join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0
DEFAULT_CELL_DEG = 0.25
_MARGIN_DEG = 1e-6


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Spherical law of cosines on degrees, R = 6371 km, cosine clamped to [-1, 1]."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    c = F.cos(p1) * F.cos(p2) * F.cos(dl) + F.sin(p1) * F.sin(p2)
    return F.lit(EARTH_RADIUS_KM) * F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c)))


def point_cell(lat: Column, lon: Column, cell_deg: float = DEFAULT_CELL_DEG) -> tuple[Column, Column]:
    """Grid row and column of a point; columns wrap around the antimeridian."""
    cols = int(round(360 / cell_deg))
    row = F.floor(lat.cast("double") / cell_deg).cast("bigint")
    col = F.pmod(F.floor(lon.cast("double") / cell_deg).cast("bigint"), F.lit(cols))
    return row, col


def covering_cells(
    df: DataFrame, lat: str, lon: str, radius_km: str, cell_deg: float = DEFAULT_CELL_DEG
) -> DataFrame:
    """One row per (input row, grid cell) for every cell that meets the row's circle.

    The circle's bounding box is exact on the sphere: latitude +- r/R, and
    longitude +- asin(sin(r/R) / cos(lat)); a circle that reaches a pole takes
    every longitude. Adds ``cell_row`` and ``cell_col``.
    """
    cols = int(round(360 / cell_deg))
    la = F.col(lat).cast("double")
    lo = F.col(lon).cast("double")
    ang = F.col(radius_km).cast("double") / F.lit(EARTH_RADIUS_KM)
    dlat = F.degrees(ang) + _MARGIN_DEG
    s = F.sin(ang) / F.cos(F.radians(la))
    polar = (F.abs(la) + dlat >= 90) | (s >= 1)
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), s))) + _MARGIN_DEG
    row_lo = F.floor(F.greatest(F.lit(-90.0), la - dlat) / cell_deg).cast("bigint")
    row_hi = F.floor(F.least(F.lit(90.0), la + dlat) / cell_deg).cast("bigint")
    col_lo = F.when(polar, F.lit(0)).otherwise(F.floor((lo - dlon) / cell_deg)).cast("bigint")
    col_hi = F.when(polar, F.lit(cols - 1)).otherwise(F.floor((lo + dlon) / cell_deg)).cast("bigint")
    # A box wider than the globe is capped, so columns never repeat after wrapping.
    col_hi = F.least(col_hi, col_lo + F.lit(cols - 1))
    return (
        df.withColumn("cell_row", F.explode(F.sequence(row_lo, row_hi)))
        .withColumn("_c", F.explode(F.sequence(col_lo, col_hi)))
        .withColumn("cell_col", F.pmod(F.col("_c"), F.lit(cols)))
        .drop("_c")
    )
