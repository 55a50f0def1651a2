"""Shared DuckDB SQL fragments for the oracle statements beside each analysis.

The statements restate each result in plain SQL over the same tables
(registered as views under their table names) and are used by the tests to
check the Spark plans.  ``READINGS_CALENDAR`` derives the UTC date, year,
US week, weekday and month of every reading with an AQI value.
"""

# Readings with an AQI value plus their UTC calendar fields (DuckDB's
# dayofweek counts Sunday as 0, so the week's Saturday is d + (6 - dayofweek)).
READINGS_CALENDAR = """
  SELECT county, aqi, epoch_ms, d,
         CAST(year(d) AS INTEGER) AS year,
         CAST((dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) + 6) // 7 AS INTEGER) AS week,
         upper(dayname(d)) AS weekday,
         upper(monthname(d)) AS month,
         CAST(month(d) AS INTEGER) AS month_no
  FROM (SELECT county, aqi, epoch_ms,
               CAST(DATE '1970-01-01' + CAST(floor(epoch_ms / 86400000) AS INTEGER) AS DATE) AS d
        FROM readings WHERE aqi IS NOT NULL)
"""

# Weekly means per (county, year, week).
WEEKLY = f"""
  SELECT county, year, week, count(*) AS n, avg(aqi) AS mean_aqi
  FROM ({READINGS_CALENDAR}) GROUP BY county, year, week
"""
