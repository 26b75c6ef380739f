"""Shared fragments of the SQL (DuckDB dialect) that states what the jobs return.

The SQL runs over the tables registered as views under their own names.
"""

# Duration text -> DOUBLE: trimmed decimal number (sign, point, exponent) or 'NaN'.
DURATION_SQL = """CASE
    WHEN regexp_full_match(regexp_replace({t}, '^\\s+|\\s+$', '', 'g'),
                           '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
      THEN CAST(regexp_replace({t}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)
    WHEN regexp_replace({t}, '^\\s+|\\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE)
  END"""

# Payload rows with their category (app_catalog, else 'Error') and parsed duration.
EVENTS_SQL = (
    """SELECT v.log_file,
         strptime(substr(v.log_file, 1, 8), '%Y%m%d')::DATE AS log_date,
         v._id, v.ingest_ts,
         v._source.Contract AS Contract, v._source.Mac AS Mac,
         v._source.AppName AS AppName, v._source.TotalDuration AS TotalDuration,
         COALESCE(c.category, 'Error') AS category,
         """
    + DURATION_SQL.format(t="v._source.TotalDuration")
    + """ AS duration
  FROM view_log v LEFT JOIN app_catalog c ON c.app_code = v._source.AppName
  WHERE v._source IS NOT NULL"""
)

# Usable duration: neither null nor NaN.
USABLE = "CASE WHEN NOT isnan(duration) THEN duration END"

MOST_WATCHED_SQL = """CASE greatest("Truyền Hình", "Phim Truyện", "Giải Trí", "Thiếu Nhi", "Thể Thao")
      WHEN "Truyền Hình" THEN 'Truyền Hình' WHEN "Phim Truyện" THEN 'Phim Truyện'
      WHEN "Giải Trí" THEN 'Giải Trí' WHEN "Thiếu Nhi" THEN 'Thiếu Nhi'
      WHEN "Thể Thao" THEN 'Thể Thao' ELSE 'Error' END"""

TASTE_SQL = """CASE WHEN "Giải Trí" > 0 THEN 'Giải Trí' WHEN "Thiếu Nhi" > 0 THEN 'Thiếu Nhi'
      WHEN "Thể Thao" > 0 THEN 'Thể Thao' WHEN "Truyền Hình" > 0 THEN 'Truyền Hình'
      WHEN "Phim Truyện" > 0 THEN 'Phim Truyện' ELSE 'Error' END"""

# Per-category zero-filled sums: NaN anywhere zeroes the total.
def _filled(cat: str) -> str:
    return (
        f"""COALESCE(CASE WHEN isnan(sum(CASE WHEN category = '{cat}' THEN duration END))"""
        f""" THEN 0 ELSE sum(CASE WHEN category = '{cat}' THEN duration END) END, 0)::DOUBLE AS "{cat}\""""
    )


FILLED_SUMS_SQL = ",\n         ".join(
    _filled(c) for c in ("Truyền Hình", "Phim Truyện", "Giải Trí", "Thiếu Nhi", "Thể Thao")
)
