"""Column expressions: built-in Spark SQL only, so they stay inside codegen."""

from webtally.functions.time import day_bounds, day_start, epoch_seconds, stamp_time
from webtally.functions.csv_fields import split_csv_line
from webtally.functions.session_math import gap_duration, start_flag

__all__ = [
    "day_start", "epoch_seconds", "day_bounds", "stamp_time", "split_csv_line",
     "gap_duration", "start_flag",
]
