"""Number and date parsing against a direct Python statement of the rules, on thousands of generated strings."""

import datetime as dt
import math
import random
import re

from aidmart.functions import double_text, parse_date, parse_number

PIECES = ["0", "1", "7", "42", "999", "1000", "1001", ".", ".5", "e", "E", "3", "-", "+", ",", " ", "\t", " ",
          "　", " ", "x", "$", "NaN", "Infinity", "1d", "٣", "_", "e999", "00"]
DATE_PIECES = ["2024", "2023", "0000", "0001", "9999", "-", "1", "01", "2", "02", "12", "13", "29", "30", "31", " ", "/", "5", "x"]
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_number(raw):
    text = (raw or "").replace(",", "").strip()
    if not NUMBER.fullmatch(text):
        return None, "non_numeric"
    value = float(text)
    if math.isinf(value):
        return None, "non_numeric"
    if value < 0:
        return None, "negative_value"
    return (0.0 if value == 0 else value), None


def python_date(raw):
    if raw is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", raw):
        return None
    y, m, d = (int(p) for p in raw.split("-"))
    try:
        return dt.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


def test_parse_number_agrees_with_rules(spark):
    rng = random.Random(11)
    samples = [None, ""] + ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 6))) for _ in range(4000)]
    df = spark.createDataFrame([(s,) for s in samples], "raw string")
    value, error = parse_number(df["raw"])
    got = df.select("raw", value.alias("v"), error.alias("e")).collect()
    for row in got:
        assert (row.v, row.e) == python_number(row.raw), row.raw


def test_parse_date_agrees_with_rules(spark):
    rng = random.Random(12)
    samples = [None, ""] + ["".join(rng.choice(DATE_PIECES) for _ in range(rng.randint(1, 6))) for _ in range(4000)]
    samples += [f"{y}-{m}-{d}" for y in ("2024", "2023", "1900", "0001") for m in range(0, 14) for d in range(0, 33)]
    df = spark.createDataFrame([(s,) for s in samples], "raw string")
    for row in df.select("raw", parse_date(df["raw"]).alias("d")).collect():
        assert row.d == python_date(row.raw), row.raw


def test_number_text_reads_back_to_the_same_double(spark):
    rng = random.Random(13)
    values = [rng.choice([1, 10, 1000, 1e7, 1e12, 1e-3, 1e-6]) * rng.randint(1, 10**6) / rng.choice([1, 4, 100]) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", double_text(df["x"]).alias("t")).collect():
        assert float(row.t) == row.x and "E" not in row.t and "." in row.t, (row.x, row.t)
