"""A labelled set of delivery lines for exercising the delivery rules.

Sampled deliveries each get one known defect, and the first deliveries are appended
unchanged, so every rule can be checked against rows whose defect is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The defects, and the delivery rule each one should trigger.
DEFECTS = ["missing_ben", "negative_qty", "future_date", "duplicate", "null_status"]
FUTURE_DATE = "2027-01-15"


def deliveries_as_text(aid: DataFrame) -> DataFrame:
    """Aid deliveries with every field as text (dates as YYYY-MM-DD, decimals in plain notation)."""
    return aid.select(*[F.col(c).cast("string").alias(c) for c in aid.columns], F.col("distribution_sk").alias("_sk"))


def inject_defects(aid: DataFrame, n_bad: int = 500, n_clean: int = 200, seed: int = 42) -> DataFrame:
    """``n_bad`` seeded-sample rows with one defect each (``injected_issue``), then the ``n_clean`` first rows unchanged.

    The sample is the ``n_bad`` smallest seeded hashes of the key, so the same seed
    always picks the same rows; both picks are bounded top-k selections, not sorts
    of the whole table.
    """
    text = deliveries_as_text(aid)
    first_id = aid.agg(F.min_by("distribution_id", "distribution_sk")).first()[0]
    sampled = text.orderBy(F.xxhash64("_sk", F.lit(seed)), "_sk").limit(n_bad)
    kinds = F.array(*[F.lit(k) for k in DEFECTS])
    kind = F.element_at(kinds, (F.pmod(F.xxhash64("_sk", F.lit(seed + 1)), F.lit(len(DEFECTS))) + 1).cast("int"))
    sampled = sampled.withColumn("injected_issue", kind)
    issue = F.col("injected_issue")
    negative = (-F.abs(F.col("quantity_distributed").cast("int"))).cast("string")
    bad = sampled.withColumns(
        {
            "beneficiary_sk": F.when(issue == "missing_ben", F.lit("")).otherwise(F.col("beneficiary_sk")),
            "quantity_distributed": F.when(issue == "negative_qty", negative).otherwise(F.col("quantity_distributed")),
            "actual_date": F.when(issue == "future_date", F.lit(FUTURE_DATE)).otherwise(F.col("actual_date")),
            "distribution_id": F.when(issue == "duplicate", F.lit(first_id)).otherwise(F.col("distribution_id")),
            "delivery_status": F.when(issue == "null_status", F.lit("")).otherwise(F.col("delivery_status")),
        }
    )
    clean = text.orderBy("_sk").limit(n_clean).withColumn("injected_issue", F.lit("none"))
    return bad.unionByName(clean).drop("_sk")
