"""Dates of the daily log files.

A daily file is named ``yyyyMMdd.json``; the date in its name is the only
date the profile jobs use.  When Spark writes a day as a folder of part
files, the folder carries that name instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FILE_PATTERN = r"([0-9]{8}[.]json)"


def log_date(c: Column | str = "log_file") -> Column:
    """Date of a ``yyyyMMdd.json`` file name; null if the name has no such date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.regexp_extract(col, r"^([0-9]{8})", 1), "yyyyMMdd")


def day_file_name(path: Column) -> Column:
    """The ``yyyyMMdd.json`` name of the day a file path belongs to.

    Works for a plain daily file (``.../20240301.json``) and for a part file
    inside a day folder (``.../20240301.json/part-0000.json``).
    """
    return F.regexp_extract(path, DAY_FILE_PATTERN + r"(/[^/]*)?$", 1)
