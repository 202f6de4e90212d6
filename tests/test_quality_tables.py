"""Quality queries over the generated feeds and the odd copy, against their reference SQL."""

import os

import pytest

from aidmart import jobs

QUALITY = [
    "normalize_numbers",
    "normalize_dates",
    "audit_deliveries",
    "audit_beneficiaries",
    "audit_funding",
    "issue_log",
    "issue_detail_texts",
    "issue_breakdown",
    "quality_scores",
    "issue_samples",
    "duplicate_delivery_ids",
    "first_report_per_id",
    "quarantine_split",
]


def test_duplicates_agree_with_audit(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    audited = jobs.audit_deliveries(spark, tables)
    duplicate_codes = audited.where("quality_issue_codes LIKE 'duplicate%'").count()
    assert jobs.duplicate_delivery_ids(spark, tables).count() == duplicate_codes
    lines = audited.count()
    assert jobs.first_report_per_id(spark, tables).count() == lines - duplicate_codes
