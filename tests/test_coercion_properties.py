import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sievework.functions.text import NUMERIC_PATTERN, coerce_integer, normalize_time

digits = st.text(alphabet="0123456789", min_size=0, max_size=22)
numeric = st.builds(
    lambda sign, whole, dot, frac, exp: sign + whole + dot + frac + exp,
    st.sampled_from(["", "+", "-"]),
    digits,
    st.sampled_from(["", "."]),
    st.text(alphabet="0123456789", min_size=0, max_size=30),
    st.one_of(st.just(""), st.builds(lambda s, d: "e" + s + d, st.sampled_from(["", "+", "-"]), st.text("0123456789", min_size=1, max_size=3))),
)
junk = st.text(alphabet="0123456789+-.eE ,x_abc", max_size=12)


def expected_integer(text):
    """Exact truncation toward zero of numeric text, when it fits a signed 64-bit integer."""
    if text is None or not re.match(NUMERIC_PATTERN, text):
        return None
    try:
        value = Decimal(text)
    except InvalidOperation:
        return None
    if not value:
        return 0
    if abs(value.adjusted()) > 60:
        return 0 if value.adjusted() < 0 else None
    whole = int(value)
    return whole if -(2**63) <= whole < 2**63 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(numeric, junk), min_size=1, max_size=200))
def test_integer_coercion_matches_exact_decimal_truncation(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(coerce_integer("v")).collect()]
    assert got == [expected_integer(v) for v in values]


def expected_time(text):
    """H:M or H:M:S of ASCII digit runs with hour 0-23 and minute, second 0-59, zero-padded."""
    if text is None:
        return None
    t = text.strip()
    parts = t.split(":")
    if len(parts) not in (2, 3) or not all(p and all(c in "0123456789" for c in p) for p in parts):
        return None
    nums = [int(p) for p in parts]
    if nums[0] > 23 or any(n > 59 for n in nums[1:]):
        return None
    return ":".join(f"{n:02d}" for n in nums)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="0123456789: ", max_size=9), min_size=1, max_size=200))
def test_time_normalisation_matches_its_definition(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(normalize_time(F.col("v"))).collect()]
    assert got == [expected_time(v) for v in values]
