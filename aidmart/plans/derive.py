"""Per-row derived columns for the warehouse tables.

All of these are narrow projections: no shuffle, one pass, whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmart.functions import (
    AGE_AS_OF,
    CALENDAR_START,
    LATE_THRESHOLD_DAYS,
    age_in_365_day_years,
    business_id,
    date_key,
    delay_days,
    fiscal_year,
    is_late,
)
from aidmart.plans.reports import funding_rate

# Standard unit cost in USD of each aid type, used to price deliveries.
STANDARD_UNIT_COST_USD = {
    "Food Ration": 45,
    "Cash Transfer": 100,
    "NFI Kit": 85,
    "Medical Supplies": 120,
    "Shelter Kit": 250,
    "WASH Kit": 60,
    "Education Kit": 35,
    "Winterization Kit": 75,
}


def calendar_dimension(spark: SparkSession, start: dt.date, end: dt.date, key_start: dt.date = CALENDAR_START) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, with the calendar attributes of the time dimension.

    ``time_sk`` counts days from ``key_start`` (the key origin the facts use), so fact
    keys join to it whatever span the calendar covers.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d, key_start).alias("time_sk"),
        d,
        F.dayofmonth(d).cast("smallint").alias("day"),
        F.month(d).cast("smallint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).cast("smallint").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).cast("smallint").alias("year"),
        fiscal_year(d).alias("fiscal_year"),
        F.weekofyear(d).cast("smallint").alias("week_number"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        (d == F.last_day(d)).alias("is_month_end"),
    )


def calendar_for_dates(aid: DataFrame, date_col: str = "planned_date") -> DataFrame:
    """The calendar covering every whole year in which ``date_col`` falls (one row per day).

    Only the earliest and latest dates reach the driver; the days are then generated
    from that span.
    """
    span = aid.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
    if span["lo"] is None:
        return calendar_dimension(aid.sparkSession, CALENDAR_START, CALENDAR_START).limit(0)
    return calendar_dimension(aid.sparkSession, dt.date(span["lo"].year, 1, 1), dt.date(span["hi"].year, 12, 31))


def aid_date_keys(aid: DataFrame, start: dt.date = CALENDAR_START) -> DataFrame:
    """Calendar key and fiscal year of each delivery's planned date."""
    return aid.select(
        "distribution_sk",
        date_key(F.col("planned_date"), start).alias("time_sk"),
        fiscal_year(F.col("planned_date")).alias("fiscal_year"),
    )


def distribution_business_ids(aid: DataFrame) -> DataFrame:
    """The standard id derived from each delivery's surrogate key, and whether the recorded id equals it."""
    expected = business_id("DIST", F.col("distribution_sk"), 6)
    return aid.select(
        "distribution_sk",
        expected.alias("expected_id"),
        F.coalesce(F.col("distribution_id") == expected, F.lit(False)).alias("id_matches"),
    )


def beneficiary_age(beneficiaries: DataFrame, as_of: dt.date = AGE_AS_OF) -> DataFrame:
    """Age of each beneficiary version at ``as_of`` in whole 365-day years."""
    return beneficiaries.select("beneficiary_sk", age_in_365_day_years(F.col("date_of_birth"), as_of).alias("age"))


def standard_unit_cost(aid_type: F.Column) -> F.Column:
    """The standard unit cost of an aid type (exact name), NULL for any other value."""
    prices = F.create_map(*[x for name, cost in STANDARD_UNIT_COST_USD.items() for x in (F.lit(name), F.lit(cost))])
    return F.when(aid_type.isNotNull(), F.try_element_at(prices, aid_type)).cast("decimal(10,2)")


def standard_aid_cost(aid: DataFrame) -> DataFrame:
    """Each delivery priced at the standard unit cost of its aid type, against its recorded cost."""
    unit = standard_unit_cost(F.col("aid_type"))
    standard_total = (F.col("quantity_distributed").cast("decimal(10,0)") * unit).cast("decimal(18,2)")
    return aid.select(
        "distribution_sk",
        unit.alias("standard_unit_cost_usd"),
        standard_total.alias("standard_total_usd"),
        (F.col("total_cost_usd") - standard_total).alias("cost_variance_usd"),
    )


def delivery_delays(aid: DataFrame, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Each delivery's delay in days (floored at 0) and whether it breaches the threshold."""
    delay = delay_days(F.col("actual_date"), F.col("planned_date"))
    return aid.select("distribution_sk", delay.alias("delay_days"), is_late(delay, threshold).alias("is_late"))


def funding_measures(funding: DataFrame) -> DataFrame:
    """Balance, utilisation rate and fiscal year of every funding record."""
    return funding.select(
        "funding_sk",
        (F.col("received_amount_usd") - F.col("utilised_amount_usd")).alias("balance_usd"),
        funding_rate(F.col("utilised_amount_usd"), F.col("received_amount_usd")).alias("utilisation_rate_pct"),
        fiscal_year(F.col("pledge_date")).alias("fiscal_year"),
    )


def malnutrition(condition: F.Column) -> F.Column:
    """True when the diagnosis names malnutrition with a capital M; NULL gives false."""
    return F.coalesce(condition.contains("Malnutrition"), F.lit(False))


def health_indicators(health: DataFrame) -> DataFrame:
    """Referral and malnutrition flags of each visit; arm circumference kept only for malnutrition visits."""
    flag = malnutrition(F.col("condition_diagnosed"))
    return health.select(
        "health_sk",
        F.coalesce(F.col("outcome") == "Referred", F.lit(False)).alias("referred_out"),
        flag.alias("malnutrition_flag"),
        F.when(flag, F.col("muac_cm")).alias("muac_cm"),
    )
