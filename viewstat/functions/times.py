"""Times without a time zone as whole microseconds, and back.

The log's write times have no zone.  Casting them to ``timestamp`` would move
them by the session's zone and fold an hour twice a year, so they are turned
into numbers field by field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_micros(time: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to ``time`` on the same clock."""
    time = F.col(time) if isinstance(time, str) else time
    whole = F.unix_date(time.cast("date")).cast("long") * DAY + F.hour(time).cast("long") * HOUR + F.minute(time).cast("long") * MINUTE
    return whole + (F.date_part(F.lit("SECOND"), time) * SECOND).cast("long")


def from_micros(micros: Column | str) -> Column:
    """The time without a zone that lies ``micros`` after 1970-01-01 00:00."""
    micros = F.col(micros) if isinstance(micros, str) else micros
    seconds = (micros.cast("decimal(20,0)") / F.lit(SECOND)).cast("decimal(18,6)")
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
