"""Text formatting for alert and report messages.

Numbers are rounded half to even on two decimals and printed in their
shortest decimal form with at least one decimal (``10.0``, ``66.67``), never
in exponent notation.  Text is built from decimals, not from doubles, so a
large value prints as ``12345678.0`` rather than ``1.2345678E7``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x, places: int = 2) -> Column:
    """Round a double to ``places`` decimals: scale, then round ties to even.

    This is NumPy's rule: 2.675 scales to exactly 267.5 and gives 2.68.
    """
    scale = 10 ** places
    return F.rint(_col(x) * scale) / scale


def decimal_text(x, places: int = 2) -> Column:
    """Rounded value in shortest decimal form with at least one decimal."""
    rounded = round_half_even(x, places).cast(f"decimal(38,{places})").cast("string")
    # Drop trailing zeros of the fraction but keep one digit after the point.
    return F.regexp_replace(rounded, r"(\.\d*?[0-9])0+$", "$1")


def count_text(x) -> Column:
    """An integer count as plain digits."""
    return _col(x).cast("bigint").cast("string")


def percent_change_text(value, base) -> Column:
    """``(value / base - 1) * 100`` as signed text: ``+10.0%``, ``-66.67%``, ``0.0%``.

    ``n/a`` when either side is NULL or the base is 0.
    """
    v, b = _col(value).cast("double"), _col(base).cast("double")
    pct = round_half_even((v / b - 1) * 100, 2)
    text = decimal_text(pct, 2)
    signed = F.when(pct > 0, F.concat(F.lit("+"), text)).otherwise(text)
    return (F.when(v.isNull() | b.isNull() | (b == 0), F.lit("n/a"))
            .otherwise(F.concat(signed, F.lit("%"))))
