"""Column expressions: parsing, rounding and business measures (all built-in Spark functions)."""

from aidmart.functions.measures import (
    AGE_AS_OF,
    CALENDAR_START,
    LATE_THRESHOLD_DAYS,
    MAX_VALID_DATE,
    OPEN_END,
    age_in_365_day_years,
    business_id,
    date_key,
    delay_days,
    fiscal_year,
    is_late,
    month_start,
    ntz_literal,
    raw_delay_days,
)
from aidmart.functions.parsing import parse_date, parse_flag, parse_key, parse_number
from aidmart.functions.rounding import cents, half_up_decimal, half_up_ratio, percent_of, scaled_half_up
from aidmart.functions.text import double_text, is_blank, raw_text, strip_ws

__all__ = [
    "AGE_AS_OF", "CALENDAR_START", "LATE_THRESHOLD_DAYS", "MAX_VALID_DATE", "OPEN_END",
    "age_in_365_day_years", "business_id", "cents", "date_key", "delay_days", "double_text",
    "fiscal_year", "half_up_decimal", "half_up_ratio", "is_blank", "is_late",
    "month_start", "ntz_literal", "parse_date", "parse_flag", "parse_key", "parse_number", "percent_of",
    "raw_delay_days", "raw_text", "scaled_half_up", "strip_ws",
]
