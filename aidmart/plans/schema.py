"""The typed warehouse schema, and conforming raw tables to it.

Field exports arrive as text (CSV); :func:`conform_table` gives them the warehouse
types in one projection. Text is parsed with the same rules as the audits (plain
decimals, ``yyyy-M-d`` dates, ``1``/``0`` or ``true``/``false`` flags); a value that
does not parse becomes NULL, so the integrity checks then report it. Omitted
columns take the schema's defaults; a column that is present keeps its NULLs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, StringType, StructType, TimestampNTZType, TimestampType

from aidmart.functions import OPEN_END, parse_date
from aidmart.functions.parsing import number_text
from aidmart.plans.quality import run_timestamp

# Column names and types of each typed warehouse table, in table order.
WAREHOUSE_SCHEMAS = {
    "camps": "location_sk bigint, location_id string, camp_name string, district string, country string, region string, location_type string, latitude decimal(9,6), longitude decimal(9,6), population_density_million decimal(5,2), has_health_facility boolean, has_school boolean, water_access_pct decimal(5,2), electricity_pct decimal(5,2), road_condition string",
    "aid_programs": "program_sk bigint, program_id string, program_name string, sector string, objective string, implementing_partner string, status string, reporting_cycle string, budget_usd decimal(18,2), target_beneficiaries int",
    "donors": "donor_sk bigint, donor_id string, donor_name string, donor_country string, donor_type string, donor_category string, min_grant_usd decimal(18,2), max_grant_usd decimal(18,2), funding_type string, reporting_requirement string, relationship_since smallint",
    "beneficiaries": "beneficiary_sk bigint, beneficiary_id string, household_id string, first_name string, last_name string, gender string, date_of_birth date, nationality string, vulnerability_status string, household_size smallint, program_enrolled string, registration_date date, scd_start_date date, scd_end_date date, is_current boolean, record_status string, biometric_verified boolean, protection_flag boolean, notes string",
    "aid_distributions": "distribution_sk bigint, distribution_id string, beneficiary_sk bigint, location_sk bigint, program_sk bigint, aid_type string, quantity_distributed int, total_cost_usd decimal(18,2), planned_date date, actual_date date, delivery_status string, transport_mode string, distribution_point string, staff_id string, verification_method string, beneficiary_confirmed boolean, data_quality_flag boolean, notes string, inserted_at timestamp_ntz",
    "health_visits": "health_sk bigint, health_id string, beneficiary_sk bigint, location_sk bigint, program_sk bigint, visit_date date, visit_type string, condition_diagnosed string, severity string, treatment_provided string, outcome string, days_in_treatment smallint, cost_per_patient_usd decimal(10,2), staff_id string, facility_type string, muac_cm decimal(4,1), vaccination_given boolean, data_quality_flag boolean, inserted_at timestamp_ntz",
    "funding_records": "funding_sk bigint, funding_id string, donor_sk bigint, program_sk bigint, location_sk bigint, pledge_date date, pledged_amount_usd decimal(18,2), received_amount_usd decimal(18,2), utilised_amount_usd decimal(18,2), funding_type string, grant_code string, reporting_deadline date, compliance_status string, budget_code string, currency string, exchange_rate decimal(10,4), inserted_at timestamp_ntz",
}

# Defaults the schema gives omitted columns (the load time is the run's timestamp).
DEFAULTS = {
    "beneficiaries": {"is_current": True, "scd_end_date": OPEN_END, "biometric_verified": False, "protection_flag": False},
    "aid_distributions": {"data_quality_flag": False},
    "health_visits": {"data_quality_flag": False},
    "funding_records": {"currency": "USD", "exchange_rate": "1.0"},
}
LOAD_TIME_COLUMN = "inserted_at"


def schema_of(table: str) -> StructType:
    return StructType.fromDDL(WAREHOUSE_SCHEMAS[table])


def _from_text(text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, DateType):
        return parse_date(text)
    if isinstance(dtype, BooleanType):
        lowered = F.lower(text)
        return F.when(lowered.isin("1", "true"), F.lit(True)).when(lowered.isin("0", "false"), F.lit(False)).otherwise(F.lit(None).cast("boolean"))
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return text.try_cast(dtype)
    return number_text(text).try_cast(dtype)


def conform_table(df: DataFrame, table: str, now: dt.datetime | None = None, schema: StructType | None = None) -> DataFrame:
    """``df`` with exactly the columns of ``schema``, in order and typed; omitted columns get defaults.

    Without ``schema`` these are the warehouse columns of ``table``.
    """
    defaults = DEFAULTS.get(table, {})
    incoming = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in (schema or schema_of(table)).fields:
        if field.name in incoming:
            source = F.col(field.name)
            value = _from_text(source, field.dataType) if isinstance(incoming[field.name], StringType) else source.try_cast(field.dataType)
        elif field.name == LOAD_TIME_COLUMN:
            value = run_timestamp(now)
        elif field.name in defaults:
            default = F.lit(defaults[field.name])
            value = _from_text(default.cast("string"), field.dataType) if isinstance(defaults[field.name], str) else default
        else:
            value = F.lit(None)
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def load_star_table(df: DataFrame, table: str, out_dir: str, partition_by: list[str] | None = None, now: dt.datetime | None = None) -> str:
    """Conform ``df`` to ``table`` and write it as Parquet under ``out_dir/<table>``; returns the path."""
    path = f"{out_dir.rstrip('/')}/{table}"
    writer = conform_table(df, table, now).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
