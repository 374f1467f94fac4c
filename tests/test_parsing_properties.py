"""Spark's parsing of dirty text agrees with a plain Python reading of the same rules."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from demandlab.functions.parsing import parse_decimal, parse_wallclock

# Made-up dirty values assembled from the pieces the extracts contain.
PRICE_PIECES = st.lists(st.sampled_from(["1", "2", "9", "0", ".", ",", " ", "+", "-", "NaN", "e", "x", "\t"]),
                        min_size=0, max_size=8).map("".join)
DATE_PIECES = st.tuples(
    st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.sampled_from([" ", "T", "", "/"]),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
).map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}" + ("" if t[3] == "" else f"{t[3]}{t[4]:02d}:{t[5]:02d}:{t[6]:02d}"))


def python_decimal(s):
    if s is None:
        return None
    if re.fullmatch(r" *[+-]?(\d+(\.\d*)?|\.\d+) *", s):
        return float(s.strip())
    if re.fullmatch(r" *NaN *", s):
        return float("nan")
    return None


def python_wallclock(s):
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            if re.fullmatch(r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?", s):
                return dt.datetime.strptime(s, fmt)
        except ValueError:
            continue
    return None


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(PRICE_PIECES, min_size=1, max_size=40))
def test_decimal_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_decimal("s")).collect()]
    for v, g in zip(values, got):
        w = python_decimal(v)
        if w is None or g is None:
            assert g is None and w is None, (v, g, w)
        elif math.isnan(w):
            assert math.isnan(g), v
        else:
            assert g == w, (v, g, w)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATE_PIECES, min_size=1, max_size=40))
def test_wallclock_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_wallclock("s")).collect()]
    for v, g in zip(values, got):
        assert g == python_wallclock(v), v
