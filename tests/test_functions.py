"""Column expressions checked against plain Python on hand-picked and odd values."""

import math
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from brute_force import to_float, to_int, unwrap
from reportflow.operators.checks import lost_casts, validate_report_rows
from reportflow.operators.lineage import conform_to_schema, split_lineage
from reportflow.functions.casts import float_from_text, int_from_text
from reportflow.functions.text import clean_cell, first_control_char, has_zone_designator, split_cells, strip_white_space
from reportflow.spec import QUALITY_SPEC

INT_TEXT = ["12", "+7", "12.7", "-12.7", ".5", "5.", "1e3", "abc", "2147483648", "-2147483648", " 12 ",
            "\t12\n", "12.0", "", ".", "+", "-0", "007", None, "1 2", "99999999999999999999"]
FLOAT_TEXT = ["1e3", "NaN", "nan", "-NaN", "inf", "-Infinity", "+INF", "1e50", "-1e50", "None", "abc",
              " 0.5 ", "1.5f", "0x10", ".25", "5.", "1e-50", "", None, "1,5"]


def _collect(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_cast_matches_rule(spark):
    got = _collect(spark, INT_TEXT, int_from_text)
    assert got == [to_int(v) for v in INT_TEXT]
    assert got[:8] == [12, 7, 12, -12, 0, 5, None, None]


def test_float_cast_matches_rule(spark):
    got = _collect(spark, FLOAT_TEXT, float_from_text)
    want = [to_float(v) for v in FLOAT_TEXT]
    for g, w, v in zip(got, want, FLOAT_TEXT):
        if w is None or g is None:
            assert g is w, v
        elif math.isnan(w):
            assert math.isnan(g), v
        else:
            assert g == w, v


def test_strip_white_space(spark):
    # Unicode white space, information separators, and a zero-width space that stays.
    values = [" a ", "  b  ", "\x1c c\x1f", "​d", "   ", "", None, "in side"]
    got = _collect(spark, values, strip_white_space)
    assert got == ["a", "b", "c", "​d", None, None, None, "in side"]


def test_first_control_char(spark):
    # Tab and BEL are control characters; an emoji counts as one position.
    values = ["ab\tc", "\U0001F600a\u0007", "", None, "plain", "x​y", ""]
    got = _collect(spark, values, first_control_char)
    assert got == [2, 2, -1, None, -1, 1, 0]
    for v, g in zip(values, got):
        if v is None:
            continue
        want = next((i for i, ch in enumerate(v) if unicodedata.category(ch)[0] == "C"), -1)
        assert g == want


def test_zone_designator(spark):
    values = ["2025-01-01T00:00:00Z", "2025-01-01T00:00:00", "2025-01-01", "2025-01-01T02:00:00+02:00",
              "2026-03-02T00:10:04.241973+00:00", "2025-13-01T00:00:00Z", "garbage", "2025-01-01T00:00Z"]
    got = _collect(spark, values, has_zone_designator)
    assert got == [True, False, False, True, True, False, False, True]


@pytest.mark.parametrize("quoted", [False, True])
def test_split_and_clean_cells(spark, quoted):
    sep = "," if quoted else "\t"
    lines = [f'a{sep}{sep}"say ""hi"""{sep}', f'x{sep}"q"{sep}y', '"only"', f"{sep}lead"]
    df = spark.createDataFrame([(v,) for v in lines], "v string")
    arrays = [r[0] for r in df.select(split_cells(F.col("v"), sep, quoted)).collect()]
    for line, cells in zip(lines, arrays):
        assert cells == line.split(sep)
    cleaned = df.select(F.transform(split_cells(F.col("v"), sep, quoted), clean_cell)).collect()
    assert [r[0] for r in cleaned][0] == [unwrap(c) for c in lines[0].split(sep)]


def test_csv_split_keeps_quoted_separators(spark):
    df = spark.createDataFrame([('g1,"a,b",,"x ""y"""',)], "v string")
    cells = df.select(F.transform(split_cells(F.col("v"), ",", True), clean_cell)).first()[0]
    assert cells == ["g1", "a,b", None, 'x "y"']


def test_split_lineage(spark):
    """Lineages made up for this test: spaces, repeated, empty and unknown parts."""
    cases = {
        "d__Bacteria; p__Firmi cutes ;c__; g__A;g__B": ("Bacteria", "Firmi cutes", None, "A"),
        "x__q;D__no;p__": (None, None, None, None),
        "": (None, None, None, None),
        None: (None, None, None, None),
    }
    rows = spark.createDataFrame([(i, x, "z") for i, x in enumerate(cases)], "i int, lineage string, note string")
    got = split_lineage(rows).orderBy("i")
    assert got.columns == ["i", "domain", "phylum", "class", "genus", "note"]
    assert [tuple(r)[1:5] for r in got.collect()] == list(cases.values())


def test_casts_of_a_whole_report_stay_compilable(spark):
    # The JVM never compiles a method over 8000 bytes, and interprets it for every row.
    rows = spark.range(1).select(*[F.col("id").cast("string").alias(f.name) for f in QUALITY_SPEC.schema.fields], F.lit("f").alias("file"), F.lit(1).alias("line_no"))
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    for checked in (conform_to_schema(rows, QUALITY_SPEC), lost_casts(rows, QUALITY_SPEC), validate_report_rows(rows, QUALITY_SPEC)):
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", checked._jdf.queryExecution().explainString(mode))
        assert sizes and max(map(int, sizes)) < 8000
