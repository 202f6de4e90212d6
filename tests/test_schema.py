"""Conforming text exports to the warehouse schema: exact round trips and defaults."""

import datetime as dt
import os

import pytest

from aidmart.plans.schema import WAREHOUSE_SCHEMAS, conform_table, load_star_table, schema_of
from aidmart.sources.csv import csv_scan_raw, csv_sink
from aidmart.sources.tables import read_table


@pytest.mark.parametrize("table", sorted(WAREHOUSE_SCHEMAS))
def test_csv_round_trip_restores_typed_table(spark, data_root, tmp_path, table):
    typed = read_table(spark, os.path.join(data_root, "odd"), table)
    path = csv_sink(typed, str(tmp_path / table))
    text = csv_scan_raw(spark, path)
    conformed = conform_table(text, table)
    assert conformed.schema == schema_of(table)
    assert sorted(map(tuple, conformed.collect()), key=repr) == sorted(map(tuple, typed.collect()), key=repr)


def test_omitted_columns_take_defaults_and_nulls_stay(spark, tmp_path):
    rows = [("1", "FND-00001", "2", "3", "4", "2024-07-01", "100.00", "50.00", "25.00", None)]
    text = spark.createDataFrame(rows, "funding_sk string, funding_id string, donor_sk string, program_sk string, location_sk string, "
                                       "pledge_date string, pledged_amount_usd string, received_amount_usd string, utilised_amount_usd string, grant_code string")
    now = dt.datetime(2025, 1, 1)
    row = conform_table(text, "funding_records", now).first()
    assert row.currency == "USD" and str(row.exchange_rate) == "1.0000" and row.inserted_at == now and row.grant_code is None
    path = load_star_table(text, "funding_records", str(tmp_path), now=now)
    assert spark.read.parquet(path).count() == 1
