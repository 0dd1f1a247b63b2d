"""Column expressions shared by every job: clock parsing, zones, minutes, rounding."""

from kitchenlens.functions.rounding import (
    hundredths,
    mean_of_hundredths,
    percent_2dp,
    round_half_even_2dp,
    round_ratio_half_even,
    zero_fill_count,
)
from kitchenlens.functions.timeparse import (
    DEFAULT_ZONE,
    KITCHEN_TIME_PATTERN,
    duration_minutes,
    epoch_seconds,
    kitchen_fields,
    kitchen_time_outcome,
    parse_kitchen_utc,
    previous_business_date,
    report_name,
    utc_from_fields,
    utc_to_local,
    wall_clock,
)

__all__ = [
    "DEFAULT_ZONE",
    "KITCHEN_TIME_PATTERN",
    "duration_minutes",
    "epoch_seconds",
    "hundredths",
    "kitchen_fields",
    "kitchen_time_outcome",
    "mean_of_hundredths",
    "parse_kitchen_utc",
    "percent_2dp",
    "previous_business_date",
    "report_name",
    "round_half_even_2dp",
    "round_ratio_half_even",
    "utc_from_fields",
    "utc_to_local",
    "wall_clock",
    "zero_fill_count",
]
