"""Reports for donors and managers: care per person, funds per program and data extracts per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmart.functions.measures import fiscal_year
from aidmart.plans.reports import GLOBAL_ADMIN

# Each fact's amount column and whether its rows name a person.
EXTRACTED_FACTS = {
    "aid_distributions": ("total_cost_usd", True),
    "health_visits": ("cost_per_patient_usd", True),
    "funding_records": ("received_amount_usd", False),
}


def _total(column: str, as_type: str = "decimal(28,2)") -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(as_type).alias(column)


def beneficiary_service_history(beneficiaries: DataFrame, aid: DataFrame, health: DataFrame) -> DataFrame:
    """Aid and care received by each person, with the longest gap between two days of service.

    Services are first reduced to one row per version key and day, so a person with very many
    deliveries costs no more than the days they span.
    """
    delivered = aid.where("actual_date is not null").groupBy("beneficiary_sk", F.col("actual_date").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("total_cost_usd").alias("aid_usd"), F.lit(0).cast("bigint").alias("visits")
    )
    visited = health.groupBy("beneficiary_sk", F.col("visit_date").alias("day")).agg(
        F.lit(0).cast("bigint").alias("deliveries"), F.lit(None).cast("decimal(28,2)").alias("aid_usd"), F.count(F.lit(1)).alias("visits")
    )
    people = beneficiaries.select("beneficiary_sk", "beneficiary_id")
    days = people.join(delivered.unionByName(visited), "beneficiary_sk", "left").groupBy("beneficiary_id", "day").agg(
        *[F.sum(c).alias(c) for c in ("deliveries", "aid_usd", "visits")]
    )
    earlier = F.lag("day").over(Window.partitionBy("beneficiary_id").orderBy("day"))
    return days.withColumn("gap", F.datediff("day", earlier)).groupBy("beneficiary_id").agg(
        _total("deliveries", "bigint"), _total("aid_usd"), _total("visits", "bigint"),
        F.min("day").alias("first_service"), F.max("day").alias("last_service"), F.max("gap").alias("longest_gap_days"),
    )


def program_fund_balance(funding: DataFrame, aid: DataFrame, health: DataFrame, programs: DataFrame) -> DataFrame:
    """Funds received and reported as used against recorded costs, per program and fiscal year, with the balance carried forward."""
    measures = ("received_usd", "reported_used_usd", "aid_cost_usd", "health_cost_usd")

    def by_year(fact: DataFrame, date: str, amounts: dict[str, str]) -> DataFrame:
        sums = [(F.sum(amounts[m]) if m in amounts else F.lit(None)).cast("decimal(28,2)").alias(m) for m in measures]
        return fact.groupBy("program_sk", fiscal_year(F.col(date)).alias("fiscal_year")).agg(*sums)

    rows = (
        by_year(funding, "pledge_date", {"received_usd": "received_amount_usd", "reported_used_usd": "utilised_amount_usd"})
        .unionByName(by_year(aid, "planned_date", {"aid_cost_usd": "total_cost_usd"}))
        .unionByName(by_year(health, "visit_date", {"health_cost_usd": "cost_per_patient_usd"}))
        .groupBy("program_sk", "fiscal_year").agg(*[_total(m) for m in measures])
    )
    so_far = Window.partitionBy("program_sk").orderBy("fiscal_year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum(F.col("received_usd") - F.col("aid_cost_usd") - F.col("health_cost_usd")).over(so_far)
    unexplained = F.col("reported_used_usd") - F.col("aid_cost_usd") - F.col("health_cost_usd")
    return rows.join(programs.select("program_sk", "program_name"), "program_sk", "left").select(
        "program_sk", "program_name", "fiscal_year", *measures,
        unexplained.cast("decimal(30,2)").alias("unexplained_usd"), balance.cast("decimal(38,2)").alias("closing_balance_usd"),
    )


def country_extracts(facts: dict[str, DataFrame], camps: DataFrame, out_dir: str, principal: str | None = None) -> DataFrame:
    """Write the rows of each fact as one dataset per country, and list the datasets with their size.

    An extract is the folder ``<out_dir>/<fact>/country=<name>`` and holds all columns of its fact.
    ``principal`` (the session's user by default) receives the extracts of the country of that name;
    ``GlobalAdmin`` receives all, and those of rows without a known site.
    """
    if principal is None:
        principal = camps.sparkSession.range(1).select(F.current_user()).first()[0]
    listed = []
    for name, fact in facts.items():
        amount, names_people = EXTRACTED_FACTS[name]
        placed = fact.join(camps.select("location_sk", "country"), "location_sk", "left").select(*[fact[c] for c in fact.columns], "country")
        if principal != GLOBAL_ADMIN:
            placed = placed.where(F.col("country") == F.lit(principal))
        placed.write.partitionBy("country").parquet(f"{out_dir.rstrip('/')}/{name}")
        person = F.col("beneficiary_sk") if names_people else F.lit(None).cast("bigint")
        # One row per person first, so that a country with most of the rows is counted by many tasks.
        per_person = placed.groupBy("country", person.alias("person")).agg(F.count(F.lit(1)).alias("row_count"), F.sum(amount).alias("amount_usd"))
        people = F.count("person") if names_people else F.lit(None).cast("bigint")
        listed.append(per_person.groupBy("country").agg(
            F.sum("row_count").alias("row_count"), people.alias("people"), F.sum("amount_usd").cast("decimal(28,2)").alias("amount_usd")
        ).select("country", F.lit(name).alias("table_name"), "row_count", "people", "amount_usd"))
    extracts = listed[0]
    for more in listed[1:]:
        extracts = extracts.unionByName(more)
    return extracts
