"""Sinks for profiles: CSV files and JDBC tables."""

from viewstat.sinks.files import write_csv, write_jdbc, SinkReport

__all__ = ["write_csv", "write_jdbc", "SinkReport"]
