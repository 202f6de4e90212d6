"""Personal data: base rules against plain patterns, added spans on made-up sentences. No value is a real person's."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aidmart.llm.personal_data import base_spans, find_personal_data, luhn, redact, train_span_model

DIGITS = re.compile("[0-9]")
PLAIN = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(DIGITS.findall(t)) <= 19 and luhn("".join(DIGITS.findall(t)))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(DIGITS.findall(t)) <= 15),
]


def plain(text):
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(PLAIN) for m in re.finditer(p, text) if ok(m[0]))


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "é", "@", ".", "-", " ", "+", "1", "255", "4111111111111111", "(", ")", "a@b.co", "10.0.0.1", "256", "\n"]), max_size=24).map("".join))
def test_base_spans_are_those_of_the_plain_patterns(text):
    assert base_spans(text) == plain(text)


def test_long_runs_take_linear_time():
    assert base_spans("x" * 300_000 + " a@b.co " + "7" * 300_000 + "@" * 50_000)[0] == (300_001, 0, 300_007)


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(spark.createDataFrame([("plain words of a text without numbers",)], "text string"))


def test_model_adds_spans_by_context(model):
    def kinds(text):
        return [s[1] for s in model.added(text, base_spans(text))]

    assert kinds("Please call our phone 202 555 0143 today") == [3]
    assert kinds("his mail: jane.roe at example dot org") == [0]
    assert kinds("see invoice 202 555 0143 of May") == []
    assert kinds("the release 10, 2, 3, 4 is out") == []
    assert kinds("look at this. Then go") == []


def test_rows_and_redaction(spark, model):
    rows = [(1, "Write a.b@example.com or +1 (202) 555-0143.", 3), (2, None, 0), (3, "", 0), (None, "é 192.0.2.1", 1), (3, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    found = {r.doc_id: r for r in find_personal_data(docs, model).collect()}
    assert found[1].spans == "email:6:21,phone:25:42" and (found[1].n_email, found[1].n_phone) == (1, 1)
    assert found[1].base_sha256 == hashlib.sha256(found[1].spans.encode()).hexdigest()
    assert found[None].spans == "ip:2:11" and found[2].spans == found[3].spans == ""
    clean = redact(docs, model).collect()
    assert sorted((r.text or "-", r.n_chars) for r in clean) == sorted([("Write [EMAIL] or [PHONE].", 25), ("-", 0), ("-", 0), ("-", 0), ("é [IP]", 6)])
    assert find_personal_data(docs.limit(0), model).collect() == [] == redact(docs.limit(0), model).collect()
