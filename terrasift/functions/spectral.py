"""Per-point coordinate and spectral expressions.

Bands are cast to double before any arithmetic, so integer or small-integer bands
never overflow and brightness is not rounded to a decimal. A NULL operand gives
NULL; only NDVI has an exact zero guard, the other ratios add EPSILON to the
denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the chromaticity and near-infrared denominators.
EPSILON = 1e-6


def band(name: str) -> Column:
    return F.col(name).cast("double")


def coordinates(xyz: str = "xyz") -> dict[str, Column]:
    """x, y and z from the coordinate array; a missing element is NULL, never an error."""
    arr = F.col(xyz)
    return {"x": F.get(arr, 0), "y": F.get(arr, 1), "z": F.get(arr, 2)}


def ndvi(nir: str = "Infrared", red: str = "Red") -> Column:
    """(N - R) / (N + R), exactly 0 when N + R = 0, NULL when a band is NULL."""
    n, r = band(nir), band(red)
    return F.when(n + r == 0, F.lit(0.0)).otherwise((n - r) / (n + r))


def excess_green(red: str = "Red", green: str = "Green", blue: str = "Blue") -> Column:
    """2G - R - B on raw bands."""
    return F.lit(2.0) * band(green) - band(red) - band(blue)


def brightness(red: str = "Red", green: str = "Green", blue: str = "Blue") -> Column:
    """Mean of the visible bands, in double arithmetic."""
    return (band(red) + band(green) + band(blue)) / F.lit(3.0)


def chromaticity(red: str = "Red", green: str = "Green", blue: str = "Blue") -> dict[str, Column]:
    """Each visible band over the visible total plus EPSILON."""
    total = band(red) + band(green) + band(blue) + F.lit(EPSILON)
    return {
        "red_norm": band(red) / total,
        "green_norm": band(green) / total,
        "blue_norm": band(blue) / total,
    }


def nir_ratio(nir: str = "Infrared", intensity: Column | None = None) -> Column:
    """Near-infrared over visible brightness plus EPSILON."""
    base = brightness() if intensity is None else intensity
    return band(nir) / (base + F.lit(EPSILON))


def spectral_columns() -> dict[str, Column]:
    """All seven spectral features, keyed by output name, in output order."""
    cols = {"ndvi": ndvi(), "exg": excess_green(), "color_intensity": brightness()}
    cols.update(chromaticity())
    cols["nir_ratio"] = nir_ratio()
    return cols
