"""Warehouse integrity checks against their reference SQL, and on a table built with known violations."""

import os

import pytest

from aidmart import jobs
from aidmart.plans import checks, reference_sql
from tests.compare import assert_matches_sql

CHECKS = ["not_null_violations", "duplicate_key_violations", "orphan_foreign_keys", "type_fit_violations", "warehouse_checks"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_reference_sql(spark, data_root, name, folder):
    tables = os.path.join(data_root, folder)
    assert_matches_sql(getattr(jobs, name)(spark, tables), tables, reference_sql(name))


def test_checks_find_planted_violations(spark, data_root):
    from aidmart.sources.tables import WAREHOUSE, read_table

    tables = {n: read_table(spark, os.path.join(data_root, "sf0.01"), n) for n in WAREHOUSE}
    aid = tables["aid_distributions"]
    planted = spark.createDataFrame(
        [(10**9, "DIST-000001", 1, 999999, 1, "x" * 101, "  spaced  ")],
        "distribution_sk long, distribution_id string, beneficiary_sk long, location_sk long, program_sk long, aid_type string, staff_id string",
    )
    tables["aid_distributions"] = aid.unionByName(planted, allowMissingColumns=True)
    orphans = {(r.fk_column, r.fk_value) for r in checks.orphan_foreign_keys(tables).where("fact_table = 'aid_distributions'").collect()}
    assert ("location_sk", 999999) in orphans
    long_values = {(r.column_name, r.row_key, r.length) for r in checks.type_fit_violations(tables).collect()}
    assert ("aid_type", 10**9, 101) in long_values
    dup = {(r.key_column, r.key_value) for r in checks.duplicate_key_violations(tables).collect()}
    assert ("distribution_id", "DIST-000001") in dup
