"""Validation and conversion of numeric CSV cells that arrive as text.

Two cell kinds exist in the exports:

* integer cells: an optional ``+`` or ``-`` followed by ASCII digits, nothing else (no
  padding), whose value fits a 32-bit signed integer; leading zeros do not change the value;
* decimal cells: after trimming surrounding white space, a signed decimal number with an
  optional fraction and exponent (``1.2E3``), or ``NaN`` / ``Infinity``.

An empty (null) cell is invalid for both kinds. Each conversion is one anchored regular
expression guarding one built-in cast, so the value is null exactly when the cell is
invalid and the expression stays small enough for whole-stage code generation. Nothing
raises: callers decide whether to quarantine the record or to fail the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# an integer cell: sign and ASCII digits only
INT_CELL = r"^[+-]?[0-9]+\z"
# a decimal cell, with the white space that may surround it
DECIMAL_CELL = r"^\s*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_cell_value(c: Column | str) -> Column:
    """The cell as ``int``; null when it is not sign-and-digits or falls outside 32 bits.

    The cast reads any number of leading zeros and returns null on overflow.
    """
    c = _col(c)
    return F.when(c.rlike(INT_CELL), c.try_cast("int"))


def int_cell_valid(c: Column | str) -> Column:
    """True when the cell is a valid 32-bit integer cell; never null."""
    return int_cell_value(c).isNotNull()


def decimal_cell_value(c: Column | str) -> Column:
    """The cell as ``double`` (padding ignored, ``1.2E3`` is 1200.0, NaN kept); null when invalid.

    The cast trims white space and reads ``NaN`` and signed ``Infinity`` itself.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_CELL), c.try_cast("double"))


def decimal_cell_valid(c: Column | str) -> Column:
    """True when the cell is a valid decimal cell; never null."""
    return decimal_cell_value(c).isNotNull()


def money(value: Column | str, precision: int = 15, scale: int = 4) -> Column:
    """A double as ``decimal(precision, scale)``, rounded half away from zero.

    NaN, infinities and values with too many integer digits become null instead of
    failing, whatever the session's ANSI setting.
    """
    return _col(value).try_cast(f"decimal({precision},{scale})")
