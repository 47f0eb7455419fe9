"""Grid-cell column builders.

A cell id packs a square cell as ``X * 10^8 + Y * 100 + z * 10`` where X and Y are
the south-west corner's longitude and latitude in units of 0.0001 degree and z is the
level code. Every function here returns a Spark ``Column`` so that the arithmetic stays
inside whole-stage code generation; nothing is evaluated row by row in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Level code -> cell step in 0.0001 degree, and its nominal size in metres.
LEVEL_STEPS = {1: 10, 2: 20, 4: 50, 5: 100, 6: 200, 8: 500, 9: 1000}
NOMINAL_METRES = {1: 100, 2: 200, 4: 500, 5: 1000, 6: 2000, 8: 5000, 9: 10000}
# Valid level codes from finest to coarsest; 0, 3 and 7 are reserved.
LEVELS = [1, 2, 4, 5, 6, 8, 9]
DEFAULT_LEVEL = 4

#: Holds every digit of a coordinate, so that nothing is rounded before it is placed in a cell.
EXACT_DEGREES = "decimal(27,17)"

_X_FACTOR = 100_000_000
_Y_FACTOR = 100


def check_level(level: int) -> int:
    """Return ``level`` if it is a valid level code, else raise ``ValueError``."""
    if level not in LEVEL_STEPS:
        raise ValueError(f"grid level must be one of {LEVELS}, got {level!r}")
    return level


def resolve_level(level_or_metres: int) -> int:
    """A level code from either a level code (1-9) or a nominal cell size in metres."""
    if level_or_metres in LEVEL_STEPS:
        return level_or_metres
    if level_or_metres >= 100:
        return level_for_metres(level_or_metres)
    return check_level(level_or_metres)


def level_for_metres(metres: int) -> int:
    """Level code whose nominal cell size is ``metres``."""
    for code, size in NOMINAL_METRES.items():
        if size == metres:
            return code
    raise ValueError(f"no grid level of {metres} m; sizes are {sorted(NOMINAL_METRES.values())}")


def _lookup(level: Column, table: dict[int, int]) -> Column:
    expr = None
    for code, value in table.items():
        expr = F.when(level == code, F.lit(value)) if expr is None else expr.when(level == code, F.lit(value))
    return expr


def cell_x(grid_id: Column) -> Column:
    """South-west longitude of a cell in 0.0001 degree."""
    return F.floor(grid_id / _X_FACTOR).cast("long")


def cell_y(grid_id: Column) -> Column:
    """South-west latitude of a cell in 0.0001 degree."""
    return F.pmod(F.floor(grid_id / _Y_FACTOR), F.lit(1_000_000)).cast("long")


def cell_level(grid_id: Column) -> Column:
    """Level code: the tens digit of the id."""
    return F.floor(F.pmod(grid_id, F.lit(100)) / 10).cast("int")


def level_step(level: Column) -> Column:
    """Cell step (0.0001 degree) of a level code column; null for an invalid code."""
    return _lookup(level, LEVEL_STEPS)


def level_nominal_metres(level: Column) -> Column:
    return _lookup(level, NOMINAL_METRES)


def is_valid_cell_id(grid_id: Column) -> Column:
    """True when the level digit is a valid code and the last digit is 0."""
    return cell_level(grid_id).isin(LEVELS) & (F.pmod(grid_id, F.lit(10)) == 0)


def cell_center(grid_id: Column) -> tuple[Column, Column]:
    """(longitude, latitude) of a cell's centre in degrees."""
    step = level_step(cell_level(grid_id))
    half = (step / 2).cast("long")
    lon = (cell_x(grid_id) + half) / F.lit(10_000.0)
    lat = (cell_y(grid_id) + half) / F.lit(10_000.0)
    return lon, lat


def encode_cell_id(x: Column, y: Column, level: int | Column) -> Column:
    """Pack corner units and a level code into a cell id (as a long)."""
    z = F.lit(level) if isinstance(level, int) else level
    return x.cast("long") * F.lit(_X_FACTOR) + y.cast("long") * F.lit(_Y_FACTOR) + z.cast("long") * F.lit(10)


def corner_units(degrees: Column, step: int | Column) -> Column:
    """Snap a coordinate in degrees down to a multiple of ``step`` (0.0001 degree units).

    The coordinate is scaled through its exact decimal form, so a point lying exactly on
    a cell edge belongs to the cell that starts there (32.035 -> 320350, not 320349). Null if the number is too large.
    """
    step_col = F.lit(step) if isinstance(step, int) else step
    units = F.floor(degrees.try_cast(EXACT_DEGREES) * F.lit(10_000)).cast("long")
    return F.floor(units / step_col).cast("long") * step_col


def point_to_cell(lon: Column, lat: Column, level: int) -> Column:
    """Cell id at ``level`` holding the point; null unless both coordinates are from 0 to 360."""
    step = LEVEL_STEPS[check_level(level)]
    ok = lon.between(0, 360) & lat.between(0, 360)
    return F.when(ok, encode_cell_id(corner_units(lon, step), corner_units(lat, step), level))


def rollup_cell(grid_id: Column, target_level: int) -> Column:
    """Cell at ``target_level`` holding the south-west corner of ``grid_id``, in integers."""
    step = LEVEL_STEPS[check_level(target_level)]
    x = cell_x(grid_id)
    y = cell_y(grid_id)
    return encode_cell_id(x - F.pmod(x, F.lit(step)), y - F.pmod(y, F.lit(step)), target_level)
