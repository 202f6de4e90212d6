"""Dashboard tables and alerts over the warehouse.

Like the reports, each table aggregates a fact before any window, and joins the
small dimensions through Spark's size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aidmart.functions import (
    LATE_THRESHOLD_DAYS,
    cents,
    delay_days,
    half_up_ratio,
    is_blank,
    month_start,
    ntz_literal,
    percent_of,
    raw_delay_days,
)
from aidmart.plans.derive import malnutrition

# Reference time for freshness checks, and how old a load may be before it is stale.
FRESHNESS_NOW = dt.datetime(2025, 1, 1)
MAX_AGE_HOURS = 48


def data_freshness(facts: dict[str, DataFrame], now: dt.datetime = FRESHNESS_NOW, max_age_hours: float = MAX_AGE_HOURS) -> DataFrame:
    """Row count, latest load time, its age in hours and a stale flag per fact table."""
    rows = []
    for name, fact in facts.items():
        summary = fact.agg(F.count(F.lit(1)).alias("row_count"), F.max("inserted_at").alias("last_loaded_at"))
        age = F.timestamp_diff("MICROSECOND", F.col("last_loaded_at"), ntz_literal(now)).cast("double") / F.lit(3.6e9)
        rows.append(
            summary.select(
                F.lit(name).alias("table_name"),
                "row_count",
                "last_loaded_at",
                age.alias("age_hours"),
            ).withColumn(
                "is_stale",
                (F.col("row_count") == 0) | F.coalesce(F.col("age_hours") > F.lit(float(max_age_hours)), F.lit(True)),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), rows)


def _with_overall_row(rolled: DataFrame, **keys: int | None) -> DataFrame:
    """``rolled`` with a row for these keys also when its facts are empty; ``keys`` names all key columns."""
    row = rolled.sparkSession.range(1).select(*[F.lit(keys.get(f.name)).cast(f.dataType).alias(f.name) for f in rolled.schema])
    return rolled.unionByName(row).groupBy(*keys).agg(*[F.max(c).alias(c) for c in rolled.columns if c not in keys])


def _with_first_rows(rows: DataFrame, person: str, keys: list[str], **grains: int) -> DataFrame:
    """``rows`` with a flag per grain: 1 on the first row of a person in each group of the grain, else 0.

    A grain is named by the number of leading ``keys`` that form its groups, so the sum of its
    flag counts distinct people. A NULL person is nobody and is never counted. One sort per
    person serves all grains; the rows are not repeated for each of them.
    """
    previous = F.lag(F.struct(*keys)).over(Window.partitionBy(person).orderBy(*keys))

    def is_first(n_keys: int) -> F.Column:
        same_group = [F.col("_previous")[k].eqNullSafe(F.col(k)) for k in keys[:n_keys]]
        repeated = reduce(lambda a, b: a & b, same_group, F.col("_previous").isNotNull())
        return (F.col(person).isNotNull() & ~repeated).cast("int")

    return rows.withColumn("_previous", previous).withColumns({name: is_first(n) for name, n in grains.items()}).drop("_previous")


def executive_kpis(aid: DataFrame, beneficiaries: DataFrame, funding: DataFrame) -> DataFrame:
    """People reached, aid spend and funding received against utilised, per year and overall (year NULL).

    People are counted by ``beneficiary_id`` (versions of one person count once).
    Each fact is rolled up on its own (partial aggregates, one shuffle each) and the
    per-year rows are joined NULL-safely on year and roll-up level.
    """
    people = beneficiaries.select("beneficiary_sk", "beneficiary_id")
    # Spend per (year, person) first, then per year, so the roll-up sees a few rows whatever the number of people.
    per_person_year = (
        aid.select("beneficiary_sk", "total_cost_usd", F.year("planned_date").alias("year"))
        .join(people, "beneficiary_sk", "left")
        .groupBy("year", "beneficiary_id")
        .agg(F.sum("total_cost_usd").alias("spend"))
    )
    per_year = (
        _with_first_rows(per_person_year, "beneficiary_id", ["year"], in_all=0, in_year=1)
        .groupBy("year")
        .agg(*[F.sum(c).alias(c) for c in ("in_all", "in_year", "spend")])
    )
    aid_by_year = per_year.rollup("year").agg(
        F.when(F.grouping("year") == 1, F.sum("in_all")).otherwise(F.sum("in_year")).alias("people_reached"),
        F.sum("spend").cast("decimal(28,2)").alias("aid_spend_usd"),
        F.grouping("year").alias("overall"),
    )
    funding_by_year = (
        funding.select(F.year("pledge_date").alias("year"), "received_amount_usd", "utilised_amount_usd")
        .rollup("year")
        .agg(
            F.sum("received_amount_usd").alias("funding_received_usd"),
            F.sum("utilised_amount_usd").alias("funding_utilised_usd"),
            F.grouping("year").alias("overall"),
        )
    )
    def keyed(rolled: DataFrame) -> DataFrame:
        # The overall row gets key -1; rows of facts without a date have no year and are left out.
        kept = rolled.where((F.col("overall") == 1) | F.col("year").isNotNull())
        return kept.withColumn("_year_key", F.when(F.col("overall") == 1, F.lit(-1)).otherwise(F.col("year"))).drop("year", "overall")

    joined = _with_overall_row(keyed(aid_by_year), _year_key=-1).join(keyed(funding_by_year), "_year_key", "full")
    return joined.select(
        F.when(F.col("_year_key") >= 0, F.col("_year_key")).cast("int").alias("year"),
        F.coalesce(F.col("people_reached"), F.lit(0)).cast("bigint").alias("people_reached"),
        "aid_spend_usd",
        "funding_received_usd",
        "funding_utilised_usd",
        percent_of(cents(F.col("funding_utilised_usd")), cents(F.col("funding_received_usd"))).alias("utilisation_pct"),
    ).orderBy(F.col("year").asc_nulls_last())


def delivery_timeline(aid: DataFrame) -> DataFrame:
    """Deliveries, mean delay and undelivered count by planned month and status."""
    delay = delay_days(F.col("actual_date"), F.col("planned_date"))
    return (
        aid.groupBy(month_start(F.col("planned_date")).alias("planned_month"), "delivery_status")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            (F.sum(delay).cast("double") / F.count(delay)).alias("avg_delay_days"),
            F.count_if(F.col("actual_date").isNull()).alias("undelivered"),
        )
        .orderBy("planned_month", "delivery_status")
    )


def regional_performance(aid: DataFrame, camps: DataFrame, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Spend, reach and late rate rolled up from site to country to region to all (``level`` names the grain)."""
    sites = camps.select("location_sk", "camp_name", "country", "region")
    keys = ["region", "country", "location_sk", "camp_name"]
    late = delay_days(F.col("actual_date"), F.col("planned_date")) > F.lit(threshold)
    totals = (
        aid.groupBy("location_sk")
        .agg(F.sum("total_cost_usd").alias("spend"), F.count_if(late).alias("late_n"), F.count(F.lit(1)).alias("rows"))
        .join(sites, "location_sk")
    )
    # People are the only large part: one narrow row per (site, person), reduced to counts per site before the roll-up.
    visits = aid.select("location_sk", "beneficiary_sk").distinct().join(sites, "location_sk")
    reach = (
        _with_first_rows(visits, "beneficiary_sk", keys, in_all=0, in_region=1, in_country=2, at_site=4)
        .groupBy(*keys)
        .agg(*[F.sum(c).alias(c) for c in ("in_all", "in_region", "in_country", "at_site")])
    )
    grain = F.grouping_id(*keys)
    people = F.when(grain == 0, F.sum("at_site")).when(grain == 3, F.sum("in_country")).when(grain == 7, F.sum("in_region"))
    rolled = (
        totals.unionByName(reach, allowMissingColumns=True)
        .groupingSets([keys, ["region", "country"], ["region"], []], *keys)
        .agg(
            grain.alias("gid"),
            F.sum("spend").cast("decimal(28,2)").alias("spend_usd"),
            people.otherwise(F.sum("in_all")).alias("reach"),
            F.sum("late_n").alias("late_n"),
            F.sum("rows").alias("rows"),
        )
    )
    rolled = _with_overall_row(rolled, gid=15, region=None, country=None, location_sk=None, camp_name=None)
    rolled = rolled.withColumn("reach", F.coalesce("reach", F.lit(0)))
    level = F.when(F.col("gid") == 0, "site").when(F.col("gid") == 3, "country").when(F.col("gid") == 7, "region").otherwise("all")
    return rolled.select(
        level.alias("level"),
        "region",
        "country",
        "location_sk",
        "camp_name",
        "spend_usd",
        "reach",
        percent_of(F.col("late_n"), F.col("rows")).alias("late_rate_pct"),
    )


def delivery_bottlenecks(aid: DataFrame, camps: DataFrame, k: int = 3, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Per country, the ``k`` transport-mode and distribution-point pairs with the highest late rate (ties kept)."""
    pairs = (
        aid.select(
            "location_sk", "transport_mode", "distribution_point",
            (delay_days(F.col("actual_date"), F.col("planned_date")) > F.lit(threshold)).alias("late"),
        )
        .join(camps.select("location_sk", "country"), "location_sk")
        .groupBy("country", "transport_mode", "distribution_point")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.count_if(F.col("late")).alias("late"))
    )
    worst_first = Window.partitionBy("country").orderBy((F.col("late").cast("double") / F.col("deliveries")).desc())
    return (
        pairs.withColumn("bottleneck_rank", F.rank().over(worst_first))
        .where(F.col("bottleneck_rank") <= k)
        .select(
            "country", "transport_mode", "distribution_point", "deliveries", "late",
            percent_of(F.col("late"), F.col("deliveries")).alias("late_rate_pct"),
            "bottleneck_rank",
        )
    )


def food_security_metrics(aid: DataFrame, health: DataFrame, camps: DataFrame) -> DataFrame:
    """Per country: food rations delivered, share of visits with malnutrition and their mean arm circumference."""
    sites = camps.select("location_sk", "country")
    rations = (
        aid.select("location_sk", "aid_type", "quantity_distributed")
        .join(sites, "location_sk")
        .groupBy("country")
        .agg(F.sum(F.when(F.col("aid_type") == "Food Ration", F.col("quantity_distributed"))).alias("food"))
    )
    visits = (
        health.select("location_sk", "condition_diagnosed", "muac_cm")
        .withColumn("maln", malnutrition(F.col("condition_diagnosed")))
        .join(sites, "location_sk")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("maln")).alias("maln_n"),
            F.sum(F.when(F.col("maln"), F.col("muac_cm"))).alias("muac_sum"),
            F.count(F.when(F.col("maln"), F.col("muac_cm"))).alias("muac_n"),
        )
    )
    joined = rations.join(visits, "country", "full")
    return joined.select(
        "country",
        F.coalesce(F.col("food"), F.lit(0)).cast("bigint").alias("food_rations"),
        F.coalesce(F.col("visits"), F.lit(0)).cast("bigint").alias("visits"),
        percent_of(F.col("maln_n"), F.col("visits")).alias("malnutrition_visit_pct"),
        half_up_ratio((F.col("muac_sum") * F.lit(10)).cast("decimal(38,0)"), F.col("muac_n") * F.lit(10), 2).alias("mean_muac_cm"),
    )


def program_success_rates(aid: DataFrame, programs: DataFrame) -> DataFrame:
    """Per program with deliveries: share completed and share confirmed by the beneficiary."""
    per_program = aid.groupBy("program_sk").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("delivery_status") == "Completed").alias("completed"),
        F.count_if(F.col("beneficiary_confirmed")).alias("confirmed"),
    )
    return per_program.join(programs.select("program_sk", "program_name"), "program_sk").select(
        "program_sk",
        "program_name",
        "deliveries",
        percent_of(F.col("completed"), F.col("deliveries")).alias("completed_pct"),
        percent_of(F.col("confirmed"), F.col("deliveries")).alias("confirmed_pct"),
    )


def delay_alerts(aid: DataFrame, camps: DataFrame, programs: DataFrame, threshold: int = LATE_THRESHOLD_DAYS) -> DataFrame:
    """Deliveries delayed beyond the threshold, with site and program (NULL when the key is unknown)."""
    late = aid.select(
        "distribution_sk", "distribution_id", "location_sk", "program_sk", "planned_date", "actual_date",
        raw_delay_days(F.col("actual_date"), F.col("planned_date")).alias("delay_days"),
    ).where(F.col("delay_days") > F.lit(threshold))
    return (
        late.join(camps.select("location_sk", "country", "camp_name"), "location_sk", "left")
        .join(programs.select("program_sk", "program_name"), "program_sk", "left")
        .select("distribution_sk", "distribution_id", "country", "camp_name", "program_name", "planned_date", "actual_date", "delay_days")
    )


def budget_overrun_alerts(aid: DataFrame, programs: DataFrame) -> DataFrame:
    """Programs whose total delivery spend is above their budget, with the overrun in USD and percent."""
    spend = aid.groupBy("program_sk").agg(F.sum("total_cost_usd").alias("spend_usd"))
    over = (
        programs.select("program_sk", "program_name", "budget_usd")
        .join(spend, "program_sk")
        .where(F.col("budget_usd").isNotNull() & (F.col("spend_usd") > F.col("budget_usd")))
    )
    overrun = F.col("spend_usd") - F.col("budget_usd")
    return over.select(
        "program_sk", "program_name", "budget_usd", "spend_usd",
        overrun.alias("overrun_usd"),
        percent_of(cents(overrun), cents(F.col("budget_usd"))).alias("overrun_pct"),
    )


def grant_utilisation(funding: DataFrame) -> DataFrame:
    """Totals, balance and amount-weighted utilisation per grant code (records without a code are left out)."""
    per_grant = (
        funding.where(F.col("grant_code").isNotNull())
        .groupBy("grant_code")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("pledged_amount_usd").alias("total_pledged"),
            F.sum("received_amount_usd").alias("total_received"),
            F.sum("utilised_amount_usd").alias("total_utilised"),
        )
    )
    return per_grant.select(
        "grant_code", "records", "total_pledged", "total_received", "total_utilised",
        (F.col("total_received") - F.col("total_utilised")).alias("balance_usd"),
        percent_of(cents(F.col("total_utilised")), cents(F.col("total_received"))).alias("weighted_utilisation_pct"),
    )


def approx_camp_reach(aid: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct beneficiaries per site and month, with exact delivery counts.

    Uses a mergeable HyperLogLog sketch (``hll_sketch_agg``): small sets are kept as
    exact hash lists, larger ones as 2^lg_config_k registers (relative standard error
    about 1.04 / sqrt(2^lg_config_k), 0.8% at the default). Sketches are merged per
    partition before the shuffle, so cost does not grow with the number of people.
    """
    return aid.groupBy("location_sk", month_start(F.col("planned_date")).alias("month_start")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("beneficiary_sk", lg_config_k)), F.lit(1)).alias("est_beneficiaries"),
    )


def approx_delay_quantiles(aid: DataFrame, camps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per country (rank error about 1/accuracy)."""
    delays = (
        aid.select("location_sk", delay_days(F.col("actual_date"), F.col("planned_date")).alias("delay"))
        .where(F.col("delay").isNotNull())
        .join(camps.select("location_sk", "country"), "location_sk")
    )
    per_country = delays.groupBy("country").agg(
        F.count(F.lit(1)).alias("delays"),
        F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return per_country.select(
        "country", "delays",
        F.col("q")[0].cast("int").alias("p50_delay"),
        F.col("q")[1].cast("int").alias("p90_delay"),
        F.col("q")[2].cast("int").alias("p99_delay"),
    )


def missing_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Count and share of missing values (NULL, or blank text) for every column of every table.

    One aggregate per table computes all its columns in a single scan; the wide row
    is then turned into one row per column with ``stack``.
    """
    profiles = []
    for name, df in tables.items():
        measures = [F.count(F.lit(1)).alias("_total")]
        for i, field in enumerate(df.schema.fields):
            column = F.col(f"`{field.name}`")
            missing = is_blank(column) if isinstance(field.dataType, StringType) else column.isNull()
            measures.append(F.count_if(missing).alias(f"_m{i}"))
        wide = df.agg(*measures)
        pairs = ", ".join(f"'{f.name}', _m{i}" for i, f in enumerate(df.schema.fields))
        long = wide.selectExpr("_total", f"stack({len(df.schema.fields)}, {pairs}) AS (column_name, missing_rows)")
        profiles.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("_total").alias("total_rows"),
                F.col("missing_rows").cast("bigint").alias("missing_rows"),
                percent_of(F.col("missing_rows"), F.col("_total")).alias("missing_pct"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), profiles)


def data_quality_dashboard(
    warehouse: dict[str, DataFrame],
    feeds: dict[str, DataFrame],
    now: dt.datetime = FRESHNESS_NOW,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """One monitoring row per table: size, issue or flag rate, repeated keys, worst missing column and freshness.

    Raw feeds report their audit (issues, issue-based score, repeated delivery ids);
    typed tables report flagged rows where they carry a flag, repeated primary-key
    values, and load freshness for the facts. Every figure is an aggregate of one
    table, so the tables are summarised independently and joined on the name.
    """
    from aidmart.plans import checks, quality

    feed_rows = []
    for name, df in feeds.items():
        spec = quality.FEED_SPECS[name]
        audited = quality.AUDITS[name](df)
        # Records, issues and repeated ids of a feed come from one pass over its audit.
        totals = audited.agg(
            F.count(F.lit(1)).alias("records"),
            F.coalesce(F.sum("issue_count"), F.lit(0)).cast("bigint").alias("problems"),
            F.count_if(F.col(spec.codes_column).startswith("duplicate")).alias("repeated_keys"),
        )
        records = F.greatest(F.col("records"), F.lit(1))
        feed_rows.append(
            totals.select(
                F.lit(name).alias("table_name"),
                F.lit("feed").alias("kind"),
                "records",
                "problems",
                half_up_ratio((records - F.col("problems")) * F.lit(100), records, 2).alias("quality_pct"),
                "repeated_keys",
            )
        )
    feed_scores = reduce(lambda a, b: a.unionByName(b), feed_rows)
    typed = []
    for name, df in warehouse.items():
        has_flag = "data_quality_flag" in df.columns
        flagged = F.count_if("data_quality_flag") if has_flag else F.lit(0)
        kind = "fact" if name in ("aid_distributions", "health_visits", "funding_records") else "dimension"
        typed.append(
            df.agg(F.count(F.lit(1)).alias("records"), flagged.cast("bigint").alias("problems")).select(
                F.lit(name).alias("table_name"),
                F.lit(kind).alias("kind"),
                "records",
                "problems",
                F.lit(has_flag).alias("has_flag"),
            )
        )
    # A table without a quality flag has no measured quality.
    measured = F.when(F.col("has_flag"), percent_of(F.col("records") - F.col("problems"), F.col("records")))
    sizes = reduce(lambda a, b: a.unionByName(b), typed).withColumn("quality_pct", measured).drop("has_flag")
    key_repeats = (
        checks.duplicate_key_violations({n: warehouse[n] for n in warehouse if n in checks.UNIQUE_KEYS})
        .groupBy("table_name", "key_column")
        .agg(F.sum(F.col("occurrences") - 1).alias("extra"))
        .groupBy("table_name")
        .agg(F.max("extra").cast("bigint").alias("repeated_keys"))
    )
    profile = missing_value_profile({**warehouse, **feeds})
    worst_missing = profile.groupBy("table_name").agg(
        F.max_by("column_name", F.struct("missing_pct", F.col("column_name"))).alias("worst_missing_column"),
        F.max("missing_pct").alias("worst_missing_pct"),
    )
    facts = {n: warehouse[n] for n in ("aid_distributions", "health_visits", "funding_records") if n in warehouse}
    freshness = data_freshness(facts, now, max_age_hours).select("table_name", "last_loaded_at", "is_stale") if facts else None
    board = (
        feed_scores.unionByName(sizes.join(key_repeats, "table_name", "left"))
        .join(worst_missing, "table_name", "left")
    )
    if freshness is not None:
        board = board.join(freshness, "table_name", "left")
    else:
        board = board.withColumns({"last_loaded_at": F.lit(None).cast("timestamp_ntz"), "is_stale": F.lit(None).cast("boolean")})
    return board.select(
        "table_name",
        "kind",
        "records",
        "problems",
        "quality_pct",
        F.coalesce(F.col("repeated_keys"), F.lit(0)).cast("bigint").alias("repeated_keys"),
        "worst_missing_column",
        "worst_missing_pct",
        "last_loaded_at",
        "is_stale",
    )

