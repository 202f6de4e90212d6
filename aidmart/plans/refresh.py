"""Scheduled refresh of every report and dashboard table, published together.

Each run writes all tables into its own run folder, then a manifest, and is then named
as complete. Readers take the newest complete run, so they see either the previous set
or the new one, never a mix; a failed run changes nothing for them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmart.operators.versions import latest_version, new_version, publish_version
from aidmart.plans import dashboards, reports
from aidmart.sources.tables import Warehouse


def report_builders(year: int = 2024) -> dict[str, Callable[[Warehouse], DataFrame]]:
    """Every published table, as a function of the warehouse."""
    return {
        "location_aid_ranking": lambda w: reports.location_aid_ranking(w.aid_distributions, w.camps, year),
        "country_location_ranking": lambda w: reports.country_location_ranking(w.aid_distributions, w.camps, year),
        "monthly_aid_trend": lambda w: reports.monthly_aid_trend(w.aid_distributions),
        "program_cost_efficiency": lambda w: reports.program_cost_efficiency(w.aid_distributions, w.aid_programs),
        "delivery_delay_analysis": lambda w: reports.delivery_delay_analysis(w.aid_distributions, w.camps),
        "funding_utilisation": lambda w: reports.funding_utilisation(w.funding_records, w.donors, w.aid_programs),
        "health_outcomes": lambda w: reports.health_outcomes(w.health_visits, w.camps),
        "quality_monitor": lambda w: reports.quality_monitor(w.aid_distributions, w.health_visits),
        "total_aid_rank": lambda w: reports.total_aid_rank(w.aid_distributions),
        "executive_kpis": lambda w: dashboards.executive_kpis(w.aid_distributions, w.beneficiaries, w.funding_records),
        "delivery_timeline": lambda w: dashboards.delivery_timeline(w.aid_distributions),
        "regional_performance": lambda w: dashboards.regional_performance(w.aid_distributions, w.camps),
        "delivery_bottlenecks": lambda w: dashboards.delivery_bottlenecks(w.aid_distributions, w.camps),
        "food_security_metrics": lambda w: dashboards.food_security_metrics(w.aid_distributions, w.health_visits, w.camps),
        "program_success_rates": lambda w: dashboards.program_success_rates(w.aid_distributions, w.aid_programs),
        "delay_alerts": lambda w: dashboards.delay_alerts(w.aid_distributions, w.camps, w.aid_programs),
        "budget_overrun_alerts": lambda w: dashboards.budget_overrun_alerts(w.aid_distributions, w.aid_programs),
        "grant_utilisation": lambda w: dashboards.grant_utilisation(w.funding_records),
        "approx_camp_reach": lambda w: dashboards.approx_camp_reach(w.aid_distributions),
        "approx_delay_quantiles": lambda w: dashboards.approx_delay_quantiles(w.aid_distributions, w.camps),
        "data_freshness": lambda w: dashboards.data_freshness(
            {"aid_distributions": w.aid_distributions, "health_visits": w.health_visits, "funding_records": w.funding_records},
            dt.datetime.now().replace(microsecond=0),
        ),
    }


def refresh_dashboards(
    spark: SparkSession, warehouse: Warehouse, out_dir: str, year: int = 2024, concurrent_jobs: int = 4
) -> DataFrame:
    """Recompute every table into a new run folder, write its manifest, then publish the run; returns the manifest.

    The tables are independent, so up to ``concurrent_jobs`` of them are written at
    once (Spark schedules jobs submitted from several threads side by side).
    """
    base, run_id = f"{out_dir.rstrip('/')}/runs", new_version()
    run_dir = f"{base}/{run_id}"

    def publish_one(item: tuple[str, Callable[[Warehouse], DataFrame]]) -> tuple[str, int, str]:
        name, build = item
        path = f"{run_dir}/{name}"
        build(warehouse).write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        entries = list(pool.map(publish_one, report_builders(year).items()))
    manifest = spark.createDataFrame(entries, "table_name string, row_count bigint, path string").withColumn("run_id", F.lit(run_id))
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{run_dir}/_manifest")
    publish_version(spark, base, run_id)
    return spark.read.parquet(f"{run_dir}/_manifest")


def published_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one table of the currently published run."""
    base = f"{out_dir.rstrip('/')}/runs"
    return spark.read.parquet(f"{base}/{latest_version(spark, base)}/{name}")
