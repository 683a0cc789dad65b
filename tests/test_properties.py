"""Property tests: the layer predicates and rewrites agree with plain-Python
statements of the same rules on generated rows (made up by the generator)."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakestrata.functions import columns as C
from lakestrata.functions import predicates as P

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.sampled_from(list("aZ9 -#\t\n\x0bé0.5")), max_size=70)


def python_clean_title(title):
    if title is None:
        return False
    stripped = re.sub(r"[ \t\n\x0b\f\r]+", "", title)
    return re.fullmatch(r"[a-zA-Z0-9]{3,60}", stripped) is not None


def python_numeric_above(text, threshold=90):
    if text is None:
        return False
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return False
    if not value.is_finite():
        return False
    return int(value) > threshold


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=30))
def test_title_rule_matches_python(spark, titles):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, title string")
    kept = {r.i for r in df.where(P.title_is_clean("title")).collect()}
    assert kept == {i for i, t in enumerate(titles) if python_clean_title(t)}


NUMBERS = st.one_of(
    st.none(),
    st.integers(-1000, 1000).map(str),
    st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False).map(str),
    st.sampled_from(["", "abc", "90", "90.5", "91", "91.5", "1e2"]),
)


@SETTINGS
@given(st.lists(NUMBERS, min_size=1, max_size=30))
def test_numeric_rule_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, length string")
    kept = {r.i for r in df.where(P.numeric_text_above("length", 90)).collect()}
    assert kept == {i for i, v in enumerate(values) if python_numeric_above(v)}


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=1, max_size=20))
def test_blank_cleaning_matches_python(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    got = {r.i: (r.a, r.b) for r in C.fill_defaults(C.blank_to_null(df), {"a": "Not Applicable"}).collect()}
    for i, (a, b) in enumerate(pairs):
        expected_a = "Not Applicable" if a in (None, "") else a
        expected_b = None if b == "" else b
        assert got[i] == (expected_a, expected_b)
