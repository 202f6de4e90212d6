"""Data-quality audits of the raw feeds, the issue log and the quality report.

An audit keeps every line and every input column and annotates the line with its
issue codes, in rule order, joined with '|'. Each rule is a Column predicate; all
rules of a feed evaluate in one projection. Only the delivery feed's repeated-id
rule needs data from other lines (one partial aggregate and a join).

The issue log turns the codes back into one row per issue, with the issue type and
a detail message; breakdowns, scores and samples are aggregates over that log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmart.functions import (
    MAX_VALID_DATE,
    double_text,
    half_up_ratio,
    is_blank,
    ntz_literal,
    parse_date,
    parse_number,
    raw_text,
    strip_ws,
)
from aidmart.functions.parsing import with_parsed_dates, with_parsed_numbers
from aidmart.operators.ordering import file_order, first_per_key, mark_repeats, number_in_order

# Aid types a delivery line may carry (exact text).
AID_TYPES = [
    "Food Ration",
    "Cash Transfer",
    "NFI Kit",
    "Medical Supplies",
    "Shelter Kit",
    "WASH Kit",
    "Education Kit",
    "Winterization Kit",
]
# Delivery statuses a line may carry (exact text); an empty status is allowed here.
DELIVERY_STATUSES = ["Completed", "Delayed", "Partial", "Failed", "In Transit"]
# Fields that must not be blank on a delivery line, in rule order.
CRITICAL_DELIVERY_FIELDS = ["beneficiary_sk", "location_sk", "aid_type", "delivery_status"]
QUANTITY_OUTLIER = 1000
MAX_AGE = 110
HOUSEHOLD_SIZE_RANGE = (1, 30)
# Tolerances for receipts above the pledge and spending above receipts.
RECEIVED_TOLERANCE = 1.05
UTILISED_TOLERANCE = 1.02

# Issue type reported for each row code.
ISSUE_TYPES = {
    "duplicate": "duplicate_id",
    "null_beneficiary_sk": "null_critical_field",
    "null_location_sk": "null_critical_field",
    "null_aid_type": "null_critical_field",
    "null_delivery_status": "null_critical_field",
    "bad_qty": "invalid_quantity",
    "qty_outlier": "quantity_outlier",
    "bad_cost": "invalid_cost",
    "bad_planned_date": "invalid_date",
    "bad_actual_date": "invalid_date",
    "future_planned_date": "future_date_anomaly",
    "future_actual_date": "future_date_anomaly",
    "bad_aid_type": "invalid_aid_type",
    "bad_status": "invalid_status",
    "bad_id_format": "invalid_id_format",
    "bad_age": "invalid_age",
    "age_range": "age_out_of_range",
    "hh_size_anomaly": "household_size_anomaly",
    "bad_dob": "invalid_dob",
    "bad_amounts": "invalid_amounts",
    "received_gt_pledged": "received_exceeds_pledge",
    "utilised_gt_received": "utilised_exceeds_received",
}


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed is audited: its id column, arrival column and output column names."""

    table_name: str
    id_column: str
    arrival_column: str
    flag_column: str
    codes_column: str


DELIVERIES = FeedSpec("delivery_reports", "distribution_id", "received_at", "data_quality_flag", "quality_issue_codes")
BENEFICIARIES = FeedSpec("beneficiary_updates", "beneficiary_id", "reported_at", "validation_flag", "validation_codes")
FUNDING = FeedSpec("funding_reports", "funding_id", "received_at", "validation_flag", "validation_codes")
FEED_SPECS = {s.table_name: s for s in (DELIVERIES, BENEFICIARIES, FUNDING)}


def run_timestamp(now: dt.datetime | None = None) -> Column:
    """One processing timestamp for a whole run (taken once, not per row)."""
    return ntz_literal(now or dt.datetime.now().replace(microsecond=0))


TEMP_PREFIX = "_p_"


def _annotate(df: DataFrame, rules: Sequence[tuple[str, Column]], spec: FeedSpec, now: dt.datetime | None) -> DataFrame:
    """Add codes, flag, count and the run timestamp; the flag column replaces one of the same name.

    Each rule is evaluated once into its own column; the codes and the count then
    read those columns.
    """
    original = [c for c in df.columns if not c.startswith(TEMP_PREFIX)]
    hit_names = [f"{TEMP_PREFIX}hit{i}" for i in range(len(rules))]
    staged = df.withColumns({name: F.coalesce(cond, F.lit(False)) for name, (_, cond) in zip(hit_names, rules)})
    codes = F.concat_ws("|", *[F.when(F.col(name), F.lit(code)) for name, (code, _) in zip(hit_names, rules)])
    count = reduce(lambda a, b: a + b, [F.col(name).cast("int") for name in hit_names])
    annotated = staged.withColumns({"issue_count": count, spec.codes_column: codes}).withColumns(
        {
            spec.flag_column: (F.col("issue_count") > 0).cast("int"),
            "processed_at": run_timestamp(now),
        }
    )
    ordered = original + [c for c in (spec.flag_column, spec.codes_column, "issue_count", "processed_at") if c not in original]
    return annotated.select(*ordered)


def prepare_deliveries(df: DataFrame) -> DataFrame:
    """Parse the delivery fields the rules and messages read (quantity, cost, both dates), once each."""
    df = with_parsed_numbers(df, {"qty": "quantity_distributed", "cost": "total_cost_usd"}, TEMP_PREFIX)
    return with_parsed_dates(df, {"planned_date": "planned_date", "actual_date": "actual_date"}, TEMP_PREFIX)


@lru_cache(maxsize=None)
def delivery_rules(max_date: dt.date = MAX_VALID_DATE, outlier: int = QUANTITY_OUTLIER) -> list[tuple[str, Column]]:
    """The delivery rules in evaluation order, over :func:`prepare_deliveries` columns and ``is_repeat``.

    Rules refer to columns by name only, so the expressions are built once and reused by every plan.
    """
    qty, qty_error, cost_error = F.col("_p_qty_val"), F.col("_p_qty_err"), F.col("_p_cost_err")
    rules: list[tuple[str, Column]] = [("duplicate", F.col("is_repeat"))]
    rules += [(f"null_{field}", is_blank(F.col(field))) for field in CRITICAL_DELIVERY_FIELDS]
    rules += [
        ("bad_qty", qty_error.isNotNull()),
        ("qty_outlier", qty_error.isNull() & (qty > F.lit(outlier))),
        ("bad_cost", cost_error.isNotNull()),
    ]
    for field in ("planned_date", "actual_date"):
        parsed = F.col(f"_p_{field}")
        rules += [(f"bad_{field}", parsed.isNull()), (f"future_{field}", parsed > F.lit(max_date))]
    status = raw_text(F.col("delivery_status"))
    rules += [
        ("bad_aid_type", ~raw_text(F.col("aid_type")).isin(AID_TYPES)),
        ("bad_status", (status != "") & ~status.isin(DELIVERY_STATUSES)),
    ]
    return rules


def delivery_repeat_key(df: DataFrame) -> Column:
    """Delivery ids compare as exact text, a missing id equal to an empty one."""
    return raw_text(F.col("distribution_id"))


def annotate_deliveries(marked: DataFrame, now: dt.datetime | None = None, max_date: dt.date = MAX_VALID_DATE) -> DataFrame:
    """Apply the delivery rules to lines that already carry ``is_repeat`` (however it was found)."""
    return _annotate(prepare_deliveries(marked), delivery_rules(max_date), DELIVERIES, now).drop("_key", "is_repeat")


def audit_deliveries(lines: DataFrame, now: dt.datetime | None = None, max_date: dt.date = MAX_VALID_DATE) -> DataFrame:
    """Annotate every delivery report line with its issue codes, flag (0/1) and count."""
    marked = mark_repeats(lines, delivery_repeat_key(lines), file_order(DELIVERIES.arrival_column))
    return annotate_deliveries(marked, now, max_date)


def prepare_beneficiaries(df: DataFrame) -> DataFrame:
    """Parse age, household size and birth date once each."""
    df = with_parsed_numbers(df, {"age": "age", "hh": "household_size"}, TEMP_PREFIX)
    return with_parsed_dates(df, {"dob": "date_of_birth"}, TEMP_PREFIX)


@lru_cache(maxsize=None)
def beneficiary_rules() -> list[tuple[str, Column]]:
    """The beneficiary update rules in evaluation order, over :func:`prepare_beneficiaries` columns."""
    age, age_error = F.col("_p_age_val"), F.col("_p_age_err")
    size, size_error = F.col("_p_hh_val"), F.col("_p_hh_err")
    low, high = HOUSEHOLD_SIZE_RANGE
    well_formed_id = F.coalesce(strip_ws(F.col("beneficiary_id")).rlike(r"\ABEN-[0-9]{5}\z"), F.lit(False))
    return [
        ("bad_id_format", ~well_formed_id),
        ("bad_age", age_error.isNotNull()),
        ("age_range", age_error.isNull() & (age > F.lit(MAX_AGE))),
        ("hh_size_anomaly", size_error.isNotNull() | (size < F.lit(low)) | (size > F.lit(high))),
        ("bad_dob", F.col("_p_dob").isNull()),
    ]


def audit_beneficiaries(lines: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Annotate every beneficiary update line with its validation codes, flag (0/1) and count."""
    return _annotate(prepare_beneficiaries(lines), beneficiary_rules(), BENEFICIARIES, now)


def prepare_funding(df: DataFrame) -> DataFrame:
    """Parse the three amounts once each."""
    return with_parsed_numbers(
        df, {"pledged": "pledged_amount_usd", "received": "received_amount_usd", "utilised": "utilised_amount_usd"}, TEMP_PREFIX
    )


@lru_cache(maxsize=None)
def funding_rules() -> list[tuple[str, Column]]:
    """The funding report rules over :func:`prepare_funding` columns; an unreadable amount suppresses the tolerance checks."""
    pledged, received, utilised = F.col("_p_pledged_val"), F.col("_p_received_val"), F.col("_p_utilised_val")
    unreadable = F.col("_p_pledged_err").isNotNull() | F.col("_p_received_err").isNotNull() | F.col("_p_utilised_err").isNotNull()
    return [
        ("bad_amounts", unreadable),
        (
            "received_gt_pledged",
            ~unreadable & (pledged != 0) & (received != 0) & (received > pledged * F.lit(RECEIVED_TOLERANCE)),
        ),
        (
            "utilised_gt_received",
            ~unreadable & (received != 0) & (utilised != 0) & (utilised > received * F.lit(UTILISED_TOLERANCE)),
        ),
    ]


def audit_funding(lines: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Annotate every funding report line with its validation codes, flag (0/1) and count."""
    return _annotate(prepare_funding(lines), funding_rules(), FUNDING, now)


AUDITS = {
    "delivery_reports": audit_deliveries,
    "beneficiary_updates": audit_beneficiaries,
    "funding_reports": audit_funding,
}


def audit_feed(lines: DataFrame, table_name: str, now: dt.datetime | None = None, max_date: dt.date = MAX_VALID_DATE) -> DataFrame:
    """Audit a feed by its table name; delivery dates after ``max_date`` are issues."""
    limit = {"max_date": max_date} if table_name == DELIVERIES.table_name else {}
    return AUDITS[table_name](lines, now, **limit)


PREPARE = {
    "delivery_reports": prepare_deliveries,
    "beneficiary_updates": prepare_beneficiaries,
    "funding_reports": prepare_funding,
}


# ---------------------------------------------------------------------------
# Parsing views of the delivery feed


def normalize_numbers(lines: DataFrame) -> DataFrame:
    """Quantity and cost of each delivery line as a number, or a parse error."""
    qty, qty_error = parse_number(F.col("quantity_distributed"))
    cost, cost_error = parse_number(F.col("total_cost_usd"))
    return lines.select(
        "source_file",
        "line_no",
        qty.alias("quantity_value"),
        qty_error.alias("quantity_error"),
        cost.alias("cost_value"),
        cost_error.alias("cost_error"),
    )


def normalize_dates(lines: DataFrame) -> DataFrame:
    """Planned and actual date of each delivery line as a date, or NULL when not a valid date."""
    return lines.select(
        "source_file",
        "line_no",
        parse_date(F.col("planned_date")).alias("planned_value"),
        parse_date(F.col("actual_date")).alias("actual_value"),
    )


# ---------------------------------------------------------------------------
# Issue log, details and report


@lru_cache(maxsize=None)
def _delivery_detail(max_date: dt.date = MAX_VALID_DATE, outlier: int = QUANTITY_OUTLIER) -> Column:
    code = F.col("code")
    detail = F.when(code == "duplicate", F.concat(F.lit("ID "), raw_text(F.col("distribution_id")), F.lit(" appears more than once")))
    detail = detail.when(code.startswith("null_"), F.concat(F.lit("Field '"), F.substring(code, 6, 100), F.lit("' is empty")))
    detail = detail.when(code == "bad_qty", F.concat(F.lit("qty="), raw_text(F.col("quantity_distributed"))))
    detail = detail.when(code == "qty_outlier", F.concat(F.lit("qty="), F.col("_p_qty_text"), F.lit(f" exceeds threshold {outlier}")))
    detail = detail.when(code == "bad_cost", F.concat(F.lit("cost="), raw_text(F.col("total_cost_usd"))))
    for field in ("planned_date", "actual_date"):
        detail = detail.when(code == f"bad_{field}", F.concat(F.lit(f"{field}='"), raw_text(F.col(field)), F.lit("'")))
        parsed = F.date_format(F.col(f"_p_{field}"), "yyyy-MM-dd")
        detail = detail.when(code == f"future_{field}", F.concat(F.lit(f"{field}="), parsed, F.lit(f" > {max_date.isoformat()}")))
    detail = detail.when(code == "bad_aid_type", F.concat(F.lit("aid_type='"), raw_text(F.col("aid_type")), F.lit("'")))
    return detail.when(code == "bad_status", F.concat(F.lit("status='"), raw_text(F.col("delivery_status")), F.lit("'")))


@lru_cache(maxsize=None)
def _beneficiary_detail() -> Column:
    code = F.col("code")
    return (
        F.when(code == "bad_id_format", F.concat(F.lit("id='"), raw_text(F.col("beneficiary_id")), F.lit("'")))
        .when(code == "bad_age", F.concat(F.lit("age='"), raw_text(F.col("age")), F.lit("'")))
        .when(code == "age_range", F.concat(F.lit("age="), F.col("_p_age_text")))
        .when(code == "hh_size_anomaly", F.concat(F.lit("hh_size="), raw_text(F.col("household_size"))))
        .when(code == "bad_dob", F.concat(F.lit("dob='"), raw_text(F.col("date_of_birth")), F.lit("'")))
    )


@lru_cache(maxsize=None)
def _funding_detail() -> Column:
    code = F.col("code")
    return (
        F.when(code == "bad_amounts", F.concat(F.lit("pledge="), raw_text(F.col("pledged_amount_usd"))))
        .when(code == "received_gt_pledged", F.concat(F.lit("rcvd="), F.col("_p_received_text"), F.lit(">pledged="), F.col("_p_pledged_text")))
        .when(code == "utilised_gt_received", F.concat(F.lit("util="), F.col("_p_utilised_text"), F.lit(">rcvd="), F.col("_p_received_text")))
    )


# Parsed numbers each feed's messages print, as decimal text.
_PRINTED_NUMBERS = {
    "delivery_reports": ["qty"],
    "beneficiary_updates": ["age"],
    "funding_reports": ["pledged", "received", "utilised"],
}


_DETAILS = {
    "beneficiary_updates": _beneficiary_detail,
    "funding_reports": _funding_detail,
}


def issue_type(code: Column) -> Column:
    mapping = F.create_map(*[x for c, t in ISSUE_TYPES.items() for x in (F.lit(c), F.lit(t))])
    return F.try_element_at(mapping, code)


def feed_issue_log(audited: DataFrame, table_name: str, with_detail: bool = True, max_date: dt.date = MAX_VALID_DATE) -> DataFrame:
    """One row per issue code on an audited feed: position in the line's list, type, raw id and detail.

    Only issue rows are kept; their fields are parsed again (once each) to write the
    messages. ``max_date`` is the latest valid date that the audit was run with.
    """
    spec = FEED_SPECS[table_name]
    # Exploding first and filtering the exploded codes keeps the filter above the
    # generator; a filter on the audit's own columns would be pushed down through
    # the rule projections and evaluate every rule a second time.
    exploded = audited.select("*", F.posexplode(F.split(F.col(spec.codes_column), r"\|")).alias("_pos", "code"))
    exploded = exploded.where(F.col("code") != "")
    columns = [
        F.lit(table_name).alias("table_name"),
        F.col("source_file"),
        F.col("line_no"),
        (F.col("_pos") + 1).cast("int").alias("position"),
        raw_text(F.col(spec.id_column)).alias("row_id"),
        issue_type(F.col("code")).alias("issue_type"),
        F.col("code"),
        F.col(spec.arrival_column).alias("arrived_at"),
    ]
    if with_detail:
        exploded = PREPARE[table_name](exploded)
        exploded = exploded.withColumns(
            {f"_p_{n}_text": double_text(F.col(f"_p_{n}_val")) for n in _PRINTED_NUMBERS[table_name]}
        )
        detail = _delivery_detail(max_date) if table_name == DELIVERIES.table_name else _DETAILS[table_name]()
        columns.append(detail.alias("detail"))
    return exploded.select(*columns)


def issue_log(audited_feeds: dict[str, DataFrame], with_detail: bool = True, max_date: dt.date = MAX_VALID_DATE) -> DataFrame:
    """The issue logs of all audited feeds, as one table (``table_name`` tells the feed)."""
    logs = [feed_issue_log(df, name, with_detail, max_date) for name, df in audited_feeds.items()]
    return reduce(lambda a, b: a.unionByName(b), logs)


def issue_breakdown(log: DataFrame) -> DataFrame:
    """Count of issues per feed and issue type (types with no issues are absent)."""
    return log.groupBy("table_name", "issue_type").agg(F.count(F.lit(1)).alias("issue_count"))


def feed_score(audited: DataFrame, table_name: str) -> DataFrame:
    """Records, issues and quality score of one audited feed (one row, also for an empty feed)."""
    totals = audited.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.sum("issue_count"), F.lit(0)).cast("bigint").alias("total_issues"),
    )
    records = F.greatest(F.col("total_records"), F.lit(1))
    clean_share = (records - F.col("total_issues")) * F.lit(100)
    return totals.select(
        F.lit(table_name).alias("table_name"),
        "total_records",
        "total_issues",
        half_up_ratio(clean_share, records, 2).alias("quality_score_pct"),
    )


def quality_scores(audited_feeds: dict[str, DataFrame]) -> DataFrame:
    """One score row per feed; the score counts issues, not flagged lines, so it can be negative."""
    return reduce(lambda a, b: a.unionByName(b), [feed_score(df, name) for name, df in audited_feeds.items()])


def issue_samples(log: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` issues of each type per feed, in file order and then position in the line.

    A rank filter over a window is planned as a group limit, so each task keeps at
    most ``k`` rows per type before the shuffle, however common the type is.
    """
    in_file_order = Window.partitionBy("table_name", "issue_type").orderBy("arrived_at", "source_file", "line_no", "position")
    return (
        log.withColumn("sample_no", F.row_number().over(in_file_order))
        .where(F.col("sample_no") <= k)
        .select("table_name", "issue_type", "sample_no", "row_id", "detail", "source_file", "line_no")
    )


# ---------------------------------------------------------------------------
# Repeats, first lines and the quarantine split


def duplicate_delivery_ids(lines: DataFrame) -> DataFrame:
    """Every delivery line whose id appeared on an earlier line, with the first line and its occurrence number."""
    marked = mark_repeats(lines, delivery_repeat_key(lines), file_order(DELIVERIES.arrival_column), with_first=True)
    repeated_keys = marked.where(F.col("key_lines") > 1)
    numbered = number_in_order(
        repeated_keys.select("_key", "source_file", "line_no", "distribution_id", "first_order", "is_repeat", DELIVERIES.arrival_column),
        [DELIVERIES.arrival_column, "source_file", "line_no"],
        ["_key"],
        name="occurrence",
    )
    return numbered.where(F.col("is_repeat")).select(
        "source_file",
        "line_no",
        "distribution_id",
        F.col("first_order.source_file").alias("first_source_file"),
        F.col("first_order.line_no").alias("first_line_no"),
        F.col("occurrence").cast("int").alias("occurrence"),
    )


def first_report_per_id(lines: DataFrame) -> DataFrame:
    """The first line of each delivery id in file order, with all its columns (running it again changes nothing)."""
    return first_per_key(lines, delivery_repeat_key(lines), file_order(DELIVERIES.arrival_column))


def first_funding_report_per_id(lines: DataFrame) -> DataFrame:
    """The first line of each funding id in file order, with all its columns; a NULL id equals an empty one."""
    return first_per_key(lines, F.coalesce("funding_id", F.lit("")), file_order(FUNDING.arrival_column))


def quarantine_split(audited: DataFrame, codes_column: str = "quality_issue_codes") -> DataFrame:
    """Tag each audited line 'load' (no code) or 'quarantine' (at least one code)."""
    destination = F.when(F.col(codes_column) == "", F.lit("load")).otherwise(F.lit("quarantine"))
    return audited.withColumn("destination", destination)


def write_quarantine_split(audited: DataFrame, out_dir: str, codes_column: str = "quality_issue_codes") -> DataFrame:
    """Write loadable and quarantined lines, with all input columns, as two tables under ``out_dir``; return both with their ``destination``.

    One pass over the audited lines writes both, as the ``destination=load`` and
    ``destination=quarantine`` folders. A table without lines is written empty.
    """
    split = quarantine_split(audited, codes_column)
    split.write.mode("overwrite").partitionBy("destination").parquet(out_dir)
    written = audited.sparkSession.read.schema(split.schema).parquet(out_dir)
    filled = {r["destination"] for r in written.select("destination").distinct().collect()}
    for name in {"load", "quarantine"} - filled:
        none = audited.sparkSession.createDataFrame([], audited.schema)
        none.write.mode("overwrite").parquet(f"{out_dir}/destination={name}")
    return written
