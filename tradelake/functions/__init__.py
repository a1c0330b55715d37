"""Column expressions shared by the operators; all are built-in Spark functions."""

from tradelake.functions.json import is_json_text, json_object
from tradelake.functions.numeric import round_half_up, round_sum, safe_divide
from tradelake.functions.time import parse_wire_timestamp, run_time, utc_date, utc_hour, utc_minute

__all__ = [
    "is_json_text",
    "json_object",
    "parse_wire_timestamp",
    "round_half_up",
    "round_sum",
    "run_time",
    "safe_divide",
    "utc_date",
    "utc_hour",
    "utc_minute",
]
