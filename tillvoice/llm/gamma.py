"""The log-gamma function, which neither Spark nor NumPy provides."""

import math
from collections.abc import Callable
from typing import TypeVar

Values = TypeVar("Values")


def log_gamma(x: Values, log: Callable[[Values], Values]) -> Values:
    """Approximate log-gamma with Stirling's series, evaluated at x + 6 for ten-digit accuracy when x >= 1/2.

    ``x`` is a Column or an array of floats, and ``log`` is the natural logarithm function for that type.
    """
    y = x + 6
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * y * y)) / (y * y)) / (y * y)
    ) / y
    shift_correction = log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    return (
        (y - 0.5) * log(y) - y + math.log(2 * math.pi) / 2 + series - shift_correction
    )
