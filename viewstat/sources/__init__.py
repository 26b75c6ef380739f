"""Sources: the parquet tables, daily JSON log files and the app catalog."""

from viewstat.sources.tables import read_table, payload_rows, PAYLOAD_FIELDS
from viewstat.sources.json_logs import (
    PAYLOAD_SCHEMA,
    LOG_SCHEMA,
    scan_json,
    scan_date_range,
    scan_file_list,
    scan_skip_missing,
    unnest_source,
    daily_files,
    ScanResult,
)
from viewstat.sources.catalog import with_category, fixed_taxonomy_category

__all__ = [
    "read_table",
    "payload_rows",
    "PAYLOAD_FIELDS",
    "PAYLOAD_SCHEMA",
    "LOG_SCHEMA",
    "scan_json",
    "scan_date_range",
    "scan_file_list",
    "scan_skip_missing",
    "unnest_source",
    "daily_files",
    "ScanResult",
    "with_category",
    "fixed_taxonomy_category",
]
