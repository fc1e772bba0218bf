"""webtally: web-analytics reports as Spark jobs.

Tracker hits and CSV exports become a keyed visit log; daily and all-time
reports (users, new users, page views, sessions, audience breakdowns) are
DataFrame plans over that log, runnable as batch jobs, backfills or
Structured Streaming jobs.
"""

__version__ = "0.1.0"
