"""Number and date parsing for raw field text.

Raw feeds keep every field as typed. These parsers decide, per value, whether the
text is a usable number or date; they never raise, so one bad cell cannot fail a job.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmart.functions.text import raw_text, strip_ws

# A plain ASCII decimal: optional sign, digits with an optional point and fraction
# (or a point and digits), optional exponent. Spark's own cast would also accept
# forms such as '1d', 'NaN' or 'Infinity', which are not valid field values.
NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Year (four digits), month and day (one or two digits each), nothing around them.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

NON_NUMERIC = "non_numeric"
NEGATIVE_VALUE = "negative_value"


def number_text(raw: Column) -> Column:
    """The text a number is read from: missing read as empty, all commas removed, outer spaces stripped."""
    return strip_ws(F.regexp_replace(raw_text(raw), ",", ""))


def parse_number(raw: Column) -> tuple[Column, Column]:
    """Parse raw text into ``(value, error)``.

    ``value`` is a finite, non-negative double or NULL; ``error`` is NULL,
    ``'non_numeric'`` or ``'negative_value'``. ``-0`` reads as 0.
    """
    text = number_text(raw)
    parsed = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    finite = parsed.isNotNull() & (F.abs(parsed) != F.lit(float("inf")))
    error = (
        F.when(~finite, F.lit(NON_NUMERIC))
        .when(parsed < 0, F.lit(NEGATIVE_VALUE))
        .otherwise(F.lit(None).cast("string"))
    )
    value = F.when(error.isNull(), F.when(parsed == 0, F.lit(0.0)).otherwise(parsed))
    return value, error


def parse_date(raw: Column) -> Column:
    """Parse ``yyyy-M-d`` text (month and day may be unpadded) into a date, else NULL.

    Outer spaces, other layouts, year 0000 and days that do not exist in the month
    all give NULL.
    """
    shaped = raw.rlike(DATE_PATTERN) & ~raw.startswith("0000")
    return F.when(shaped, F.try_to_date(raw, "yyyy-M-d"))


def parse_flag(raw: Column) -> Column:
    """'1' is true, '0' is false, anything else is NULL."""
    return F.when(raw == "1", F.lit(True)).when(raw == "0", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def parse_key(raw: Column) -> Column:
    """A surrogate key written as trimmed ASCII digits, as bigint; NULL otherwise."""
    text = strip_ws(raw)
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def with_parsed_numbers(df: DataFrame, fields: dict[str, str], prefix: str = "_p_") -> DataFrame:
    """Add ``<prefix><name>_val`` and ``<prefix><name>_err`` for each raw column, as :func:`parse_number` would.

    Each field is parsed once, in its own projection, so rules and messages that
    read the value several times reuse it instead of repeating the whole parse
    (which keeps the generated code small).
    """
    texts, numbers, parts = _number_stages(tuple(fields.items()), prefix)
    df = df.withColumns(texts).withColumns(numbers).withColumns(parts)
    return df.drop(*[f"{prefix}{n}_txt" for n in fields], *[f"{prefix}{n}_num" for n in fields])


@lru_cache(maxsize=None)
def _number_stages(fields: tuple[tuple[str, str], ...], prefix: str) -> tuple[dict, dict, dict]:
    """The three projections of :func:`with_parsed_numbers`, built once per field list (they refer to columns by name)."""
    texts = {f"{prefix}{n}_txt": number_text(F.col(c)) for n, c in fields}
    numbers = {}
    for n, _ in fields:
        t = F.col(f"{prefix}{n}_txt")
        numbers[f"{prefix}{n}_num"] = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    parts = {}
    for n, _ in fields:
        num = F.col(f"{prefix}{n}_num")
        error = (
            F.when(num.isNull() | (F.abs(num) == F.lit(float("inf"))), F.lit(NON_NUMERIC))
            .when(num < 0, F.lit(NEGATIVE_VALUE))
            .otherwise(F.lit(None).cast("string"))
        )
        parts[f"{prefix}{n}_err"] = error
        parts[f"{prefix}{n}_val"] = F.when(error.isNull(), F.when(num == 0, F.lit(0.0)).otherwise(num))
    return texts, numbers, parts


def with_parsed_dates(df: DataFrame, fields: dict[str, str], prefix: str = "_p_") -> DataFrame:
    """Add ``<prefix><name>`` holding :func:`parse_date` of each raw column, parsed once."""
    return df.withColumns({f"{prefix}{n}": parse_date(F.col(c)) for n, c in fields.items()})
