"""Column expressions shared by the operators.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from blotter.functions.categories import (
    ACCEPTED_PRIMARY_TYPES,
    PROPERTY_TYPES,
    VIOLENT_TYPES,
    severity,
)
from blotter.functions.geo import (
    EARTH_RADIUS_M,
    great_circle_m,
    in_city_box,
    in_signed_city_box,
    is_present,
)
from blotter.functions.rates import percent_half_up
from blotter.functions.text import block_key, case_key, strip_space, title_case, type_key
from blotter.functions.timefmt import (
    FEED_TIME_FORMAT,
    parse_feed_time,
    parse_feed_time_lenient,
    parse_log_time,
)

__all__ = [
    "ACCEPTED_PRIMARY_TYPES",
    "EARTH_RADIUS_M",
    "FEED_TIME_FORMAT",
    "PROPERTY_TYPES",
    "VIOLENT_TYPES",
    "block_key",
    "case_key",
    "great_circle_m",
    "in_city_box",
    "in_signed_city_box",
    "is_present",
    "parse_feed_time",
    "parse_feed_time_lenient",
    "parse_log_time",
    "percent_half_up",
    "severity",
    "strip_space",
    "title_case",
    "type_key",
]
