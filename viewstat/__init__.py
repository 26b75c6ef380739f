"""viewstat: viewing-log analytics on Spark.

Turns daily JSON viewing logs of set-top boxes and apps into one profile per
customer contract (viewing time per content category, device activity, the
most-watched category and a taste label), plus the reports, data-quality
checks, sketches and streaming jobs built around that profile.

Every job is a ``DataFrame -> DataFrame`` composition of built-in Spark
operators; callers supply the session and the paths.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "sinks"]
