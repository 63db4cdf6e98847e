"""Column expressions shared by every job.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and are pruned away by Catalyst when a query does not read the
column they produce. That pruning is what makes a damaged field fail only the
jobs that actually read it.
"""

from checkin_analytics.functions.fields import (
    field,
    has_key,
    hour_label,
    hour_of_text,
    parse_double,
    parse_instant,
    parse_long,
    report_line,
    require_hour,
    require_long,
    split_fields,
)

__all__ = [
    "field",
    "has_key",
    "hour_label",
    "hour_of_text",
    "parse_double",
    "parse_instant",
    "parse_long",
    "report_line",
    "require_hour",
    "require_long",
    "split_fields",
]
