import datetime as dt

import pytest
from pyspark.sql import functions as F

from docketflow.functions import dates, text


def one(spark, col, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("  a b  ", "a b"),
        ("  x\x1c\x1f", "x"),
        ("\t\nx\n", "x"),
        ("", ""),
    ],
)
def test_strip_text_uses_python_whitespace(spark, raw, expected):
    assert one(spark, text.strip_text(F.col("s")), raw) == expected
    assert raw.strip() == expected


@pytest.mark.parametrize("raw,blank", [("", True), ("  \x1e", True), (" a ", False), (None, None)])
def test_blank_to_null(spark, raw, blank):
    got = one(spark, text.blank_to_null(F.col("s")), raw)
    if blank is None:
        assert got is None
    else:
        assert (got is None) == blank
        if not blank:
            assert got == raw


@pytest.mark.parametrize(
    "html,expected",
    [
        ("Elm &amp; Oak", "Elm & Oak"),
        ("O&#39;Neil &#x27;s", "O'Neil 's"),
        ("&lt;b&gt; &amp;lt;", "<b> &lt;"),
        ("<b>bold</b> text", "bold text"),
        ("1 Elm St<br>Sampleton", "1 Elm St\nSampleton"),
        ("  a  <br/>  b  ", "a\nb"),
        ("&nbsp;", ""),
        ("<!-- hidden -->shown<script>var a='x';</script>", "shown"),
        ("&#99999999; ok", "&#99999999; ok"),
        ("Ren&eacute;e", "Renée"),
    ],
)
def test_visible_text(spark, html, expected):
    assert one(spark, text.visible_text(F.col("s")), html) == expected


def test_visible_text_can_delete_line_breaks(spark):
    assert one(spark, text.visible_text(F.col("s"), ""), "1 Elm St<br>Sampleton") == "1 Elm StSampleton"


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("06062022", dt.date(2022, 6, 6)),
        ("02302022", None),
        (" 06062022", None),
        ("6062022", None),
        ("13012022", None),
        (None, None),
    ],
)
def test_parse_compact_date(spark, raw, expected):
    assert one(spark, dates.parse_compact_date(F.col("s")), raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("6/6/2022", dt.date(2022, 6, 6)),
        ("06/06/2022", dt.date(2022, 6, 6)),
        ("2022-06-06", dt.date(2022, 6, 6)),
        ("2022-06-06 10:30:00", dt.date(2022, 6, 6)),
        ("30/02/2021", None),
        ("PENDING", None),
        ("2/30/2022", None),
        ("", None),
    ],
)
def test_parse_filed_date(spark, raw, expected):
    assert one(spark, dates.parse_filed_date(F.col("s")), raw) == expected


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("2022-06-06", dt.date(2022, 6, 6)),
        ("2022-06-06 00:00:00", dt.date(2022, 6, 6)),
        ("06/06/2022", None),
        ("2022-13-01", None),
        ("soon", None),
    ],
)
def test_parse_store_date(spark, raw, expected):
    assert one(spark, dates.parse_store_date(F.col("s")), raw) == expected


@pytest.mark.parametrize(
    "raw,day,outcome",
    [
        ("06/27/2022 - DISMISSED", dt.date(2022, 6, 27), "DISMISSED"),
        ("06/27/2022-DISMISSED", dt.date(2022, 6, 27), "DISMISSED"),
        ("06/27/2022 - DISMISSED - NO-SHOW", dt.date(2022, 6, 27), "DISMISSED - NO-SHOW"),
        ("NO-SHOW", None, "NO-SHOW"),
        ("02/30/2022 - SETTLED", None, "SETTLED"),
        (None, None, None),
    ],
)
def test_split_disposition(spark, raw, day, outcome):
    d, o = dates.split_disposition(F.col("s"))
    row = spark.createDataFrame([(raw,)], "s string").select(d.alias("d"), o.alias("o")).first()
    assert (row["d"], row["o"]) == (day, outcome)
