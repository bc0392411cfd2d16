"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; the only Python helper is the Unicode name folding, which
runs on distinct names after aggregation.
"""

from recitalytics.functions.expressions import (
    day_of,
    hours_between,
    iso_timestamp_text,
    month_start,
    timestamp_literal,
    to_date_value,
    week_start,
    whole_number,
    whole_number_from_text,
)
