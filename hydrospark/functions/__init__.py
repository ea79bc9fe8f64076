"""Column helpers shared by the operators: rounding, ramps, keyed draws,
latest-row selection, value cleaning and CSV field parsing."""

from hydrospark.functions.numeric import ramp, rnd
from hydrospark.functions.readings import (
    ORDER_COLUMNS,
    clean_measures,
    latest_struct,
)

__all__ = [
    "ORDER_COLUMNS",
    "clean_measures",
    "latest_struct",
    "ramp",
    "rnd",
]
