"""Conversion between Dutch RD New metres (EPSG:28992) and WGS 84 degrees (EPSG:4326).

Uses the polynomial approximation of Schreutelkamp and Strang van Hees (Geodesia, 2001).
It returns a value for any coordinate but is only accurate in and near the Netherlands.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grid origin (Amersfoort) in both coordinate systems.
X0, Y0 = 155000.0, 463000.0
LAT0, LON0 = 52.15517440, 5.38720621

# Each term (p, q, c) represents c * a^p * b^q. RD to WGS 84: offsets from the origin in arc seconds.
LAT_TERMS = (
    (0, 1, 3235.65389),
    (2, 0, -32.58297),
    (0, 2, -0.24750),
    (2, 1, -0.84978),
    (0, 3, -0.06550),
    (2, 2, -0.01709),
    (1, 0, -0.00738),
    (4, 0, 0.00530),
    (2, 3, -0.00039),
    (4, 1, 0.00033),
    (1, 1, -0.00012),
)
LON_TERMS = (
    (1, 0, 5260.52916),
    (1, 1, 105.94684),
    (1, 2, 2.45656),
    (3, 0, -0.81885),
    (1, 3, 0.05594),
    (3, 1, -0.05607),
    (0, 1, 0.01199),
    (3, 2, -0.00256),
    (1, 4, 0.00128),
    (0, 2, 0.00022),
    (2, 0, -0.00022),
    (5, 0, 0.00026),
)
# WGS 84 to RD: offsets from the origin in metres.
X_TERMS = (
    (0, 1, 190094.945),
    (1, 1, -11832.228),
    (2, 1, -114.221),
    (0, 3, -32.391),
    (1, 0, -0.705),
    (3, 1, -2.340),
    (1, 3, -0.608),
    (0, 2, -0.008),
    (2, 3, 0.148),
)
Y_TERMS = (
    (1, 0, 309056.544),
    (0, 2, 3638.893),
    (2, 0, 73.077),
    (1, 2, -157.984),
    (3, 0, 59.788),
    (0, 1, 0.433),
    (2, 2, -6.439),
    (1, 1, -0.032),
    (0, 4, 0.092),
    (1, 4, -0.054),
)


def rd_to_wgs84(x_col: str, y_col: str) -> dict[str, Column]:
    """Convert the named RD columns to ``lat`` and ``lon`` expressions for ``withColumns``."""
    a = f"((`{x_col}` - {X0}D) / 1e5)"
    b = f"((`{y_col}` - {Y0}D) / 1e5)"
    return {
        "lat": LAT0 + _build_polynomial_expr(LAT_TERMS, a, b) / 3600,
        "lon": LON0 + _build_polynomial_expr(LON_TERMS, a, b) / 3600,
    }


def wgs84_to_rd(lat_col: str, lon_col: str) -> dict[str, Column]:
    """Convert the named WGS 84 columns to ``x`` and ``y`` expressions for ``withColumns``."""
    a = f"(0.36D * (`{lat_col}` - {LAT0}D))"
    b = f"(0.36D * (`{lon_col}` - {LON0}D))"
    return {
        "x": X0 + _build_polynomial_expr(X_TERMS, a, b),
        "y": Y0 + _build_polynomial_expr(Y_TERMS, a, b),
    }


def _build_polynomial_expr(
    terms: tuple[tuple[int, int, float], ...], a: str, b: str
) -> Column:
    """Build the polynomial as a SQL string, which takes one JVM call instead of one per factor."""
    return F.expr(
        " + ".join(" * ".join([f"{c}D", *[a] * p, *[b] * q]) for p, q, c in terms)
    )
