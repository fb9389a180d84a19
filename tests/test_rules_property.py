"""Cell and token rules on generated strings, against plain-Python statements of the same rules."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyrig.functions.numbers import decimal_cell_value, int_cell_value
from tallyrig.functions.text import tokens

PIECES = ["0", "7", "12", "0004321", "2147483647", "2147483648", "-2147483648", "-2147483649", "+", "-", " ",
          "\t", ".", "e", "E", "e+", "e-", "NaN", "Infinity", "inf", "1,2", "−", "x", "\n", "99999999999999999999"]
cells = st.lists(st.sampled_from(PIECES), min_size=0, max_size=5).map("".join)
texts = st.text(alphabet=st.sampled_from(list("aZ9 _-'.,\t") + ["é", "\N{KELVIN SIGN}", "İ", "ß", "ﬁ", "😀", "Ω"]),
                max_size=30)

_INT = re.compile(r"[+-]?[0-9]+")
_DEC = re.compile(r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)")


def python_int(s):
    if s is None or not _INT.fullmatch(s):
        return None
    v = int(s)
    return v if -2**31 <= v <= 2**31 - 1 else None


def python_decimal(s):
    if s is None:
        return None
    t = s.strip(" \t\n\x0b\f\r")
    return float(t) if _DEC.fullmatch(t) else None


def python_tokens(s):
    if s is None:
        return None
    return [t for t in re.sub(r"[^a-zA-Z0-9]", " ", s).lower().split(" ") if t]


def same_float(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(cells, min_size=50, max_size=200))
def test_number_cells(spark, values):
    df = spark.createDataFrame([(v,) for v in values + [None]], "c string")
    got = df.select("c", int_cell_value("c").alias("i"), decimal_cell_value("c").alias("d")).collect()
    for r in got:
        assert r.i == python_int(r.c), r.c
        assert same_float(r.d, python_decimal(r.c)), r.c


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(texts, min_size=50, max_size=200))
def test_tokens(spark, values):
    df = spark.createDataFrame([(v,) for v in values + [None]], "line string")
    for r in df.select("line", tokens("line").alias("t")).collect():
        assert r.t == python_tokens(r.line), repr(r.line)
