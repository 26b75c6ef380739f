"""The classified event stream every profile job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewstat.functions.dates import log_date
from viewstat.functions.durations import parse_duration
from viewstat.sources.catalog import with_category
from viewstat.sources.tables import payload_rows


def classify_events(
    events: DataFrame,
    catalog: DataFrame | None = None,
    strict: bool = False,
    with_date: bool = False,
) -> DataFrame:
    """Add ``category`` (content category or ``Error``) and ``duration`` (parsed double).

    ``events`` has the payload fields as columns.  No row is removed.
    """
    out = with_category(events, catalog).withColumn(
        "duration", parse_duration("TotalDuration", strict=strict)
    )
    if with_date:
        out = out.withColumn("log_date", log_date("log_file"))
    return out


def log_events(
    view_log: DataFrame,
    catalog: DataFrame | None = None,
    *extra: str,
    with_date: bool = False,
) -> DataFrame:
    """Payload rows of ``view_log`` with category and parsed duration."""
    return classify_events(payload_rows(view_log, *extra), catalog, with_date=with_date)
