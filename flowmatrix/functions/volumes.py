"""Column expressions over byte counts: sampling correction and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmatrix import defaults

TERA = 10 ** 12
GIGA = 10 ** 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_sampled(byte_count: Column | str, rate: int = defaults.SAMPLING_RATE) -> Column:
    """Undo 1-in-``rate`` packet sampling; an exact long multiplication.

    Under ANSI mode an overflow raises instead of wrapping silently.
    """
    return _col(byte_count) * F.lit(rate).cast("long")


def format_volume(byte_count: Column | str, unit: str = "TB") -> Column:
    """Decimal volume with one decimal place, halves rounded up: ``1234.5TB``.

    The division and rounding are exact decimal arithmetic, so 250e9 bytes
    gives ``0.3TB`` and no binary floating-point tie is lost. The operands
    are cast to the narrowest decimals that hold them (a long has at most 19
    digits) so the quotient keeps every digit; wider operands would make
    Spark cut the quotient to 6 decimals and round it before the final rounding.
    """
    divisor = {"TB": TERA, "GB": GIGA}[unit]
    exact = (_col(byte_count).cast("decimal(20,0)")
             / F.lit(divisor).cast(f"decimal({len(str(divisor))},0)"))
    rounded = F.round(exact, 1).cast("decimal(38,1)")
    return F.concat(rounded.cast("string"), F.lit(unit))
