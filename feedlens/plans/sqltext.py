"""Rendering of the reference SQL kept beside the jobs."""

from __future__ import annotations

import datetime as dt

from feedlens.functions.time import as_date, as_timestamp


def day_bounds(start_day, end_day) -> dict[str, str]:
    """Literal bounds for ``start <= time < end + 1 day`` in DuckDB SQL."""
    start = as_date(start_day)
    end_next = as_date(end_day) + dt.timedelta(days=1)
    return {"start": f"TIMESTAMP '{start.isoformat()} 00:00:00'",
            "end_next": f"TIMESTAMP '{end_next.isoformat()} 00:00:00'",
            "start_date": f"DATE '{start.isoformat()}'",
            "end_date": f"DATE '{as_date(end_day).isoformat()}'"}


def ts_literal(value) -> str:
    return f"TIMESTAMP '{as_timestamp(value).isoformat(sep=' ')}'"


def date_literal(value) -> str:
    return f"DATE '{as_date(value).isoformat()}'"
