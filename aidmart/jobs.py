"""Batch entry points over a folder of Parquet tables.

Each function takes a session and a tables folder (one ``<name>.parquet`` per table),
reads only the tables it needs, runs one plan and returns its result with the
columns of the published output. Jobs that also write outputs take an ``out_dir``;
without one they write to a new folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aidmart.plans import accountability, checks, conformance, dashboards, defects, derive, history, loading, quality, quality_run, refresh, reports
from aidmart.plans.warehouse_update import update_warehouse
from aidmart.session import scratch_dir
from aidmart.sources.tables import FACTS, FEEDS, WAREHOUSE, Warehouse, read_table


def location_aid_ranking(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Sites ranked by aid spend in ``year`` (by planned date), with reach, percent rank and share of the year."""
    return reports.location_aid_ranking(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "camps"), year)


def monthly_aid_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend, deliveries and reach, with year-to-date spend and month-on-month growth."""
    return reports.monthly_aid_trend(read_table(spark, tables_dir, "aid_distributions"))


def program_cost_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per person, budget use and reach per program, densely ranked from cheapest per person."""
    return reports.program_cost_efficiency(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "aid_programs"))


def delivery_delay_analysis(spark: SparkSession, tables_dir: str, threshold: int = 3) -> DataFrame:
    """Late rate and delay statistics per site and aid type, with the median delay of the site's country."""
    return reports.delivery_delay_analysis(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "camps"), threshold)


def funding_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funding totals, balance and mean utilisation per donor and program, with pledge and efficiency ranks."""
    return reports.funding_utilisation(
        read_table(spark, tables_dir, "funding_records"),
        read_table(spark, tables_dir, "donors"),
        read_table(spark, tables_dir, "aid_programs"),
    )


def health_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases, recoveries, deaths, recovery rate, mean treatment days and mean cost per country, condition and severity."""
    return reports.health_outcomes(read_table(spark, tables_dir, "health_visits"), read_table(spark, tables_dir, "camps"))


def quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag rate, unconfirmed beneficiaries and last load time of the aid and health facts; always two rows."""
    return reports.quality_monitor(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "health_visits"))


def country_row_filter(spark: SparkSession, tables_dir: str, principal: str = "Sudan") -> DataFrame:
    """Row-level security: the fact rows whose site lies in the principal's country."""
    visible = reports.country_row_filter(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "camps"), principal)
    return visible.select("distribution_sk", "location_sk")


def total_aid_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time aid spend per site key (known to the camps table or not), ranked from largest."""
    return reports.total_aid_rank(read_table(spark, tables_dir, "aid_distributions"))


def country_location_ranking(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Site ranking by yearly spend as each country's own users see it under the row filter."""
    return reports.country_location_ranking(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "camps"), year)


def aid_date_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar key and fiscal year of each delivery's planned date."""
    return derive.aid_date_keys(read_table(spark, tables_dir, "aid_distributions"))


def distribution_business_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard id derived from each delivery's surrogate key, and whether the recorded id equals it."""
    return derive.distribution_business_ids(read_table(spark, tables_dir, "aid_distributions"))


def beneficiary_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age of each beneficiary version at ``as_of`` in whole 365-day years."""
    return derive.beneficiary_age(read_table(spark, tables_dir, "beneficiaries"))


def standard_aid_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery priced at the standard unit cost of its aid type, against its recorded cost."""
    return derive.standard_aid_cost(read_table(spark, tables_dir, "aid_distributions"))


def delivery_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's delay in days (floored at 0) and whether it breaches the threshold."""
    return derive.delivery_delays(read_table(spark, tables_dir, "aid_distributions"))


def funding_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance, utilisation rate and fiscal year of every funding record."""
    return derive.funding_measures(read_table(spark, tables_dir, "funding_records"))


def health_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Referral and malnutrition flags of each visit; arm circumference kept only for malnutrition visits."""
    return derive.health_indicators(read_table(spark, tables_dir, "health_visits"))


def _audited_feeds(spark: SparkSession, tables_dir: str, max_date: dt.date) -> dict[str, DataFrame]:
    return {name: quality.audit_feed(read_table(spark, tables_dir, name), name, max_date=max_date) for name in FEEDS}


def normalize_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and cost of each delivery line as a number, or a parse error."""
    return quality.normalize_numbers(read_table(spark, tables_dir, "delivery_reports"))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned and actual date of each delivery line as a date, or NULL when not a valid date."""
    return quality.normalize_dates(read_table(spark, tables_dir, "delivery_reports"))


def audit_deliveries(spark: SparkSession, tables_dir: str, max_date: dt.date = quality.MAX_VALID_DATE) -> DataFrame:
    """Annotate every delivery report line with its issue codes, flag (0/1) and count; dates after ``max_date`` are issues."""
    audited = quality.audit_deliveries(read_table(spark, tables_dir, "delivery_reports"), max_date=max_date)
    return audited.select("source_file", "line_no", "distribution_id", "data_quality_flag", "quality_issue_codes", "issue_count")


def audit_beneficiaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotate every beneficiary update line with its validation codes, flag (0/1) and count."""
    audited = quality.audit_beneficiaries(read_table(spark, tables_dir, "beneficiary_updates"))
    return audited.select("source_file", "line_no", "beneficiary_id", "validation_flag", "validation_codes", "issue_count")


def audit_funding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotate every funding report line with its validation codes, flag (0/1) and count."""
    audited = quality.audit_funding(read_table(spark, tables_dir, "funding_reports"))
    return audited.select("source_file", "line_no", "funding_id", "validation_flag", "validation_codes", "issue_count")


def issue_log(spark: SparkSession, tables_dir: str, max_date: dt.date = quality.MAX_VALID_DATE) -> DataFrame:
    """The issue logs of all audited feeds, as one table (``table_name`` tells the feed)."""
    log = quality.issue_log(_audited_feeds(spark, tables_dir, max_date), with_detail=False)
    return log.select("table_name", "source_file", "line_no", "position", "row_id", "issue_type", "code")


def issue_detail_texts(spark: SparkSession, tables_dir: str, max_date: dt.date = quality.MAX_VALID_DATE) -> DataFrame:
    """The issue logs of all audited feeds, as one table (``table_name`` tells the feed)."""
    log = quality.issue_log(_audited_feeds(spark, tables_dir, max_date), max_date=max_date)
    return log.select("table_name", "source_file", "line_no", "position", "detail")


def issue_breakdown(spark: SparkSession, tables_dir: str, max_date: dt.date = quality.MAX_VALID_DATE) -> DataFrame:
    """Count of issues per feed and issue type (types with no issues are absent)."""
    return quality.issue_breakdown(quality.issue_log(_audited_feeds(spark, tables_dir, max_date), with_detail=False))


def quality_scores(spark: SparkSession, tables_dir: str, max_date: dt.date = quality.MAX_VALID_DATE) -> DataFrame:
    """One score row per feed; the score counts issues, not flagged lines, so it can be negative."""
    return quality.quality_scores(_audited_feeds(spark, tables_dir, max_date))


def issue_samples(spark: SparkSession, tables_dir: str, max_date: dt.date = quality.MAX_VALID_DATE) -> DataFrame:
    """The first ``k`` issues of each type per feed, in file order and then position in the line."""
    return quality.issue_samples(quality.issue_log(_audited_feeds(spark, tables_dir, max_date), max_date=max_date))


def duplicate_delivery_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery line whose id appeared on an earlier line, with the first line and its occurrence number."""
    return quality.duplicate_delivery_ids(read_table(spark, tables_dir, "delivery_reports"))


def first_report_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line of each delivery id in file order, with all its columns (running it again changes nothing)."""
    return quality.first_report_per_id(read_table(spark, tables_dir, "delivery_reports")).select(
        "distribution_id", "source_file", "line_no"
    )


def funding_reports_first_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first line of each funding id in file order (running it again on its own output changes nothing)."""
    return quality.first_funding_report_per_id(read_table(spark, tables_dir, "funding_reports")).select("funding_id", "source_file", "line_no")


def quarantine_split(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_date: dt.date = quality.MAX_VALID_DATE
) -> DataFrame:
    """Write loadable and quarantined delivery lines to two tables, then list each line's destination."""
    out_dir = out_dir or scratch_dir(spark, "quarantine_split")
    audited = quality.audit_deliveries(read_table(spark, tables_dir, "delivery_reports"), max_date=max_date)
    return quality.write_quarantine_split(audited, out_dir).select("source_file", "line_no", "destination", "quality_issue_codes")


def current_beneficiaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The open version of every person with at least one current row, its age at ``as_of`` and the person's version count."""
    return history.current_beneficiaries(read_table(spark, tables_dir, "beneficiaries"))


def beneficiary_history_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People whose versions overlap, leave gaps, have other than one current version, empty intervals or an open non-current row."""
    return history.beneficiary_history_checks(read_table(spark, tables_dir, "beneficiaries"))


def aid_with_beneficiary_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery with its person and the version valid on the planned date."""
    return history.aid_with_beneficiary_version(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "beneficiaries"))


def health_with_beneficiary_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each health visit with its patient, the version valid on the visit date and the patient's age then."""
    return history.health_with_beneficiary_version(read_table(spark, tables_dir, "health_visits"), read_table(spark, tables_dir, "beneficiaries"))


def beneficiary_initial_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first version of each person from their first clean registration line: open-ended and current."""
    return history.beneficiary_initial_versions(read_table(spark, tables_dir, "beneficiary_updates"))


def beneficiary_history_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge clean beneficiary updates into the versioned table and write the result as a new snapshot."""
    out_dir = out_dir or scratch_dir(spark, "beneficiary_history_merge")
    merged = history.beneficiary_history_merge(read_table(spark, tables_dir, "beneficiaries"), read_table(spark, tables_dir, "beneficiary_updates"))
    snapshot = history.write_snapshot(merged, out_dir, "beneficiaries")
    return spark.read.parquet(snapshot).select(
        "beneficiary_sk", "beneficiary_id", "household_id", "vulnerability_status", "household_size",
        "program_enrolled", "record_status", "scd_start_date", "scd_end_date", "is_current",
    )


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, latest load time, its age in hours and a stale flag per fact table."""
    return dashboards.data_freshness({name: read_table(spark, tables_dir, name) for name in FACTS})


def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People reached, aid spend and funding received against utilised, per year and overall (year NULL)."""
    return dashboards.executive_kpis(
        read_table(spark, tables_dir, "aid_distributions"),
        read_table(spark, tables_dir, "beneficiaries"),
        read_table(spark, tables_dir, "funding_records"),
    )


def delivery_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, mean delay and undelivered count by planned month and status."""
    return dashboards.delivery_timeline(read_table(spark, tables_dir, "aid_distributions"))


def regional_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, reach and late rate rolled up from site to country to region to all (``level`` names the grain)."""
    return dashboards.regional_performance(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "camps"))


def delivery_bottlenecks(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per country, the ``k`` transport-mode and distribution-point pairs with the highest late rate (ties kept)."""
    return dashboards.delivery_bottlenecks(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "camps"), k)


def food_security_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: food rations delivered, share of visits with malnutrition and their mean arm circumference."""
    return dashboards.food_security_metrics(
        read_table(spark, tables_dir, "aid_distributions"),
        read_table(spark, tables_dir, "health_visits"),
        read_table(spark, tables_dir, "camps"),
    )


def program_success_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per program with deliveries: share completed and share confirmed by the beneficiary."""
    return dashboards.program_success_rates(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "aid_programs"))


def delay_alerts(spark: SparkSession, tables_dir: str, threshold: int = 3) -> DataFrame:
    """Deliveries delayed beyond the threshold, with site and program (NULL when the key is unknown)."""
    return dashboards.delay_alerts(
        read_table(spark, tables_dir, "aid_distributions"),
        read_table(spark, tables_dir, "camps"),
        read_table(spark, tables_dir, "aid_programs"),
        threshold,
    )


def budget_overrun_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Programs whose total delivery spend is above their budget, with the overrun in USD and percent."""
    return dashboards.budget_overrun_alerts(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "aid_programs"))


def grant_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, balance and amount-weighted utilisation per grant code (records without a code are left out)."""
    return dashboards.grant_utilisation(read_table(spark, tables_dir, "funding_records"))


def approx_camp_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct beneficiaries per site and month, with exact delivery counts."""
    return dashboards.approx_camp_reach(read_table(spark, tables_dir, "aid_distributions"))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per country (rank error about 1/accuracy)."""
    return dashboards.approx_delay_quantiles(read_table(spark, tables_dir, "aid_distributions"), read_table(spark, tables_dir, "camps"))


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of missing values (NULL, or blank text) for every column of every table."""
    return dashboards.missing_value_profile({name: read_table(spark, tables_dir, name) for name in WAREHOUSE + FEEDS})


def _warehouse(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in WAREHOUSE}


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count of every NOT NULL column, one row per table and column (zero counts included)."""
    return checks.not_null_violations(_warehouse(spark, tables_dir))


def duplicate_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values that occur in two or more rows, per table and key column (NULLs are not reported)."""
    return checks.duplicate_key_violations(_warehouse(spark, tables_dir))


def orphan_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact key values absent from the referenced dimension, with the number of fact rows carrying each."""
    return checks.orphan_foreign_keys(_warehouse(spark, tables_dir))


def type_fit_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values longer than their declared length (white space counts), one row per table row and column."""
    return checks.type_fit_violations(_warehouse(spark, tables_dir))


def warehouse_checks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every integrity check, write the results table and return it."""
    out_dir = out_dir or scratch_dir(spark, "warehouse_checks")
    path = f"{out_dir}/warehouse_checks"
    checks.warehouse_checks(spark, _warehouse(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def star_schema_conformance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every typed table in star-schema form and report omitted, undeclared and ill-fitting columns."""
    out_dir = out_dir or scratch_dir(spark, "star_schema_conformance")
    return conformance.conform_warehouse(spark, {name: read_table(spark, tables_dir, name) for name in WAREHOUSE}, out_dir)


def aid_fact_load(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_date: dt.date = quality.MAX_VALID_DATE
) -> DataFrame:
    """Load clean delivery report lines into the aid fact (with quarantine and post-load checks) and return the loaded rows."""
    out_dir = out_dir or scratch_dir(spark, "aid_fact_load")
    dimensions = {name: read_table(spark, tables_dir, name) for name in ("camps", "aid_programs", "beneficiaries")}
    result = loading.load_aid_fact(read_table(spark, tables_dir, "delivery_reports"), out_dir, dimensions=dimensions, max_date=max_date)
    return result.fact.select(
        "distribution_sk", "distribution_id", "beneficiary_sk", "location_sk", "program_sk", "time_sk", "aid_type",
        "quantity_distributed", "total_cost_usd", "planned_date", "actual_date", "delay_days", "delivery_status",
        "beneficiary_confirmed", "data_quality_flag",
    )


def funding_fact_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load clean funding report lines into the funding fact (with quarantine) and return the loaded rows."""
    out_dir = out_dir or scratch_dir(spark, "funding_fact_load")
    result = loading.load_funding_fact(read_table(spark, tables_dir, "funding_reports"), out_dir)
    return result.fact.select(
        "funding_sk", "funding_id", "donor_sk", "program_sk", "location_sk", "pledge_date", "pledged_amount_usd",
        "received_amount_usd", "utilised_amount_usd", "balance_usd", "utilisation_rate_pct", "fiscal_year", "grant_code", "currency",
    )


def warehouse_update(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_date: dt.date = quality.MAX_VALID_DATE
) -> DataFrame:
    """Load the feeds in ``tables_dir`` into the warehouse kept in ``out_dir`` and return what became of each line.

    The first run takes the warehouse tables from ``tables_dir`` too; every run publishes its result in
    ``out_dir``, which all jobs read like any other tables folder.
    """
    feeds = {name: read_table(spark, tables_dir, name) for name in FEEDS}
    return update_warehouse(spark, feeds, out_dir or scratch_dir(spark, "warehouse_update"), tables_dir, max_date)


def run_quality(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_date: dt.date = quality.MAX_VALID_DATE
) -> DataFrame:
    """Validate the three raw feeds, write annotated copies and the scored report; return one report row per feed."""
    out_dir = out_dir or scratch_dir(spark, "quality_run")
    feeds = {name: read_table(spark, tables_dir, name) for name in FEEDS}
    report = quality_run.run_quality(spark, feeds, out_dir, max_date=max_date)
    return report.drop("run_order")


def defect_injection(spark: SparkSession, tables_dir: str, n_bad: int = 500, n_clean: int = 200, seed: int = 42) -> DataFrame:
    """``n_bad`` seeded-sample rows with one defect each (``injected_issue``), then the ``n_clean`` first rows unchanged."""
    labelled = defects.inject_defects(read_table(spark, tables_dir, "aid_distributions"), n_bad, n_clean, seed)
    return labelled.select("distribution_id", "beneficiary_sk", "quantity_distributed", "actual_date", "delivery_status", "injected_issue")


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute and publish every report and dashboard table; return the published manifest."""
    out_dir = out_dir or scratch_dir(spark, "dashboard_refresh")
    return refresh.refresh_dashboards(spark, Warehouse.read(spark, tables_dir), out_dir)


def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time dimension for every year with planned deliveries."""
    return derive.calendar_for_dates(read_table(spark, tables_dir, "aid_distributions"))


def data_quality_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One monitoring row per table: size, issue or flag rate, repeated keys, worst missing column and freshness."""
    return dashboards.data_quality_dashboard(
        {name: read_table(spark, tables_dir, name) for name in WAREHOUSE},
        {name: read_table(spark, tables_dir, name) for name in FEEDS},
    )


def beneficiary_service_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aid and care received by each person over all versions, with the longest gap, to find people left unserved."""
    tables = (read_table(spark, tables_dir, name) for name in ("beneficiaries", "aid_distributions", "health_visits"))
    return accountability.beneficiary_service_history(*tables)


def program_fund_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funds received and used against recorded costs per program and fiscal year, with the balance carried forward."""
    tables = (read_table(spark, tables_dir, name) for name in ("funding_records", "aid_distributions", "health_visits", "aid_programs"))
    return accountability.program_fund_balance(*tables)


def country_extracts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, principal: str = "GlobalAdmin") -> DataFrame:
    """Write one dataset per country and fact that ``principal`` may receive, and list them."""
    out_dir = out_dir or scratch_dir(spark, "country_extracts")
    facts = {name: read_table(spark, tables_dir, name) for name in accountability.EXTRACTED_FACTS}
    return accountability.country_extracts(facts, read_table(spark, tables_dir, "camps"), out_dir, principal)
