"""Invoice-time parsing and calendar parts, independent of the session time zone.

Invoice times arrive as text.  Only ``YYYY-MM-DD HH:MM`` and ``YYYY-MM-DD HH:MM:SS``
naming a real date and time are accepted; anything else becomes NULL so that the row
survives with empty calendar parts.  Parsing gives a ``timestamp_ntz``, so no session zone or
daylight-saving gap can shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted invoice time layouts: date, hour and minute, with optional seconds.
INVOICE_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2}))?\z"


def parse_invoice_time(text: Column) -> Column:
    """Parse invoice time text into ``timestamp_ntz``; NULL for anything not well formed.

    Spark's cast reads both layouts, and others too, so a regular expression checks the layout.
    """
    return F.when(text.rlike(INVOICE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Date and calendar parts of a timestamp; dayofweek runs 1 = Sunday .. 7 = Saturday."""
    return {
        "order_date": F.to_date(ts),
        "year": F.year(ts),
        "month": F.month(ts),
        "quarter": F.quarter(ts),
        "dayofweek": F.dayofweek(ts),
        "hour": F.hour(ts),
    }


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that month differences are plain subtraction."""
    return year * 12 + month - 1
