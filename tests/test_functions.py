"""Expressions against straightforward Python versions of the same rules."""

import datetime as dt
import re

import pytest

from pyspark.sql import functions as F

from ticketlake.functions import (
    micros_between,
    parse_date,
    parse_number,
    parse_timestamp,
    parse_timestamp_seconds,
    round_half_even_2,
    round_half_up_2,
    ustrip,
    week_label,
)
from ticketlake.operators.keywords import KeywordDictionary, classify_category, extract_keywords


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_ustrip_removes_every_unicode_space(spark):
    values = [" a ", "\tb ", "　c ", "d​e", None, "  "]
    got = [r[0] for r in _one_col(spark, values).select(ustrip("v")).collect()]
    assert got == [(v or "").strip() for v in values]


def test_timestamps(spark):
    cases = {
        "2025-10-01 09:30:00": dt.datetime(2025, 10, 1, 9, 30),
        " 2025-10-01T09:30 ": dt.datetime(2025, 10, 1, 9, 30),
        "2025-10-01": dt.datetime(2025, 10, 1),
        "2025-10-01 09:30:00.123456": dt.datetime(2025, 10, 1, 9, 30, 0, 123456),
        "2025-02-30 10:00:00": None,
        "0000-00-00 00:00:00": None,
        "2025/10/01 09:30": None,
        "01/10/2025 09:30": None,
        "2025-10-01 24:00:00": None,
        "2025-10-01 09:30:00+02:00": None,
        "2025": None,
        "N/A": None,
        "": None,
        None: None,
    }
    df = _one_col(spark, list(cases))
    got = [r[0] for r in df.select(parse_timestamp("v")).collect()]
    assert got == list(cases.values())
    cut = df.select(parse_timestamp_seconds("v")).collect()
    assert cut[3][0] == dt.datetime(2025, 10, 1, 9, 30, 0)
    assert df.select(parse_date("v")).collect()[0][0] == dt.date(2025, 10, 1)


def test_numbers(spark):
    cases = {
        "12.5": 12.5, " 12 ": 12.0, "-2": -2.0, ".5": 0.5, "1e1": 10.0, "+3": 3.0,
        "NaN": None, "inf": None, "5d": None, "5f": None, "1,5": None, "3.25h": None,
        "n/a": None, "": None, None: None,
    }
    got = [r[0] for r in _one_col(spark, list(cases)).select(parse_number("v")).collect()]
    assert got == list(cases.values())


def test_week_label_is_monday_based_with_week_zero(spark):
    start = dt.date(2023, 12, 20)
    days = [start + dt.timedelta(days=i) for i in range(800)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(week_label(F.col("d").cast("timestamp_ntz"))).collect()]
    assert got == [d.strftime("%Y-%W") for d in days]


def test_rounding_rules(spark):
    values = [i / 1000 for i in range(-2000, 2001, 7)] + [2.675, 1.005, 0.125, 0.375]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    even = [r[0] for r in df.select(round_half_even_2(F.col("v"))).collect()]
    up = [r[0] for r in df.select(round_half_up_2(F.col("v"))).collect()]
    import numpy as np

    assert even == [float(np.rint(v * 100) / 100) for v in values]
    for v, u in zip(values, up):
        scaled = v * 100
        expect = (np.floor(abs(scaled) + 0.5) * np.sign(scaled)) / 100
        assert abs(u - expect) < 1e-12


# A small dictionary made up for these tests.
DICTIONARY = KeywordDictionary(
    (("vpn", "Network"), ("printer", "Hardware"), ("laptop", "Hardware"), ("outlook", "Email"), ("mfa", "Access"), ("sap", "Application"), ("erp", "Application"))
)


def _brute_force_keywords(text, keywords):
    found = []
    for kw in keywords:
        if re.search(r"(?<!\w)" + re.escape(kw) + r"(?!\w)", text, re.IGNORECASE):
            found.append(kw)
    return found


def test_keywords_match_whole_words_in_dictionary_order(spark):
    d = DICTIONARY
    # Made-up ticket texts with near misses and mixed scripts.
    texts = [
        "Laptop loses VPN", "vpn-client", "Outlook's inbox", "Emails unlocked, \"updated\"",
        "vpn_x", "évpn", "Wi-Fi down", "E-mail bounce", "PRINTER\tjam", "Updates pending",
        "Сбой VPN на ноутбуке", "プリンター printer エラー", "", "mfa2 mfa", "sap/erp crm.",
        "teams,zoom;sharepoint:onedrive", "INTUNE", "password123 password",
    ]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    got = [r[0] for r in df.select(extract_keywords(d, F.col("t"))).collect()]
    assert got == [_brute_force_keywords(x, d.keywords) for x in texts]


def test_phrases_and_symbols_in_keywords(spark):
    # Made-up keywords with spaces and symbols, some of which overlap.
    kws = ["vpn client", "client", "c++", ".net", "vpn client down", "wi-fi", "&&", "a b", "b a", "c+", "no-break"]
    d = KeywordDictionary(tuple((k, "Any") for k in kws))
    texts = [
        "The VPN client down again", "vpn  client", "my-vpn client", "vpn clients", "xvpn client", "C++ and .NET", "c++11", "asp.net", "x .net",
        "Wi-Fi", "wi-fi-fi", "a b a b", "x && y", "x&&y", "&&", "&&&", "c+", "no-break", "", "vpn\nclient", "c++.net",
    ]
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    assert [r[0] for r in df.select(extract_keywords(d, F.col("t"))).collect()] == [_brute_force_keywords(x, kws) for x in texts]


def test_thousands_of_phrases(spark):
    """Phrases are looked up like words, so their number hardly matters."""
    table = spark.range(6000).selectExpr("concat('word', id, ' phrase') AS keyword", "'Many' AS category", "int(id) AS precedence")
    d = KeywordDictionary.from_table(table)
    df = spark.range(20_000).selectExpr("concat('some text before word', id, ' phrase and after it') AS t")
    assert df.select(F.explode(extract_keywords(d, F.col("t")))).count() == 6000


def test_category_hints_equal_the_keyword_but_for_upper_case(spark):
    d = KeywordDictionary.from_table(spark.createDataFrame([("sap", "Application", 1)], "keyword string, category string, precedence int"))
    df = spark.createDataFrame([("ſap",), (" SAP\t",), ("sap x",)], "raw string")
    assert [r[0] for r in df.select(classify_category(d, F.col("raw"), F.array().cast("array<string>"))).collect()] == ["Uncategorized", "Application", "Uncategorized"]


def test_category_precedence(spark):
    d = DICTIONARY
    df = spark.createDataFrame(
        [("Laptop loses VPN", ""), ("x", " PRINTER "), ("vpn", "Hardware"), ("nothing", "misc")],
        "t string, raw string",
    )
    kws = extract_keywords(d, F.col("t"))
    got = [r[0] for r in df.select(classify_category(d, F.col("raw"), kws)).collect()]
    assert got == ["Network", "Hardware", "Network", "Uncategorized"]


def test_large_dictionary_and_letters_that_fold_specially(spark):
    # Made-up keywords; a dotted capital I is a letter of its own, a long s is an s.
    table = spark.range(6000).selectExpr("concat('word', id) AS keyword", "'Many' AS category", "int(id) + 3 AS precedence")
    table = table.unionAll(spark.createDataFrame([("vpn", "Network", 1), ("sap", "Application", 2)], table.schema))
    d = KeywordDictionary.from_table(table)
    df = spark.createDataFrame([("xİvpn",), ("ſap",), ("WORD5999 word17",)], "t string")
    assert [r[0] for r in df.select(extract_keywords(d, F.col("t"))).collect()] == [[], ["sap"], ["word17", "word5999"]]
    assert df.select(classify_category(d, F.lit(""), extract_keywords(d, F.col("t")))).collect()[2][0] == "Many"


@pytest.mark.parametrize("zone", ["America/Toronto", "UTC"])
def test_hours_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:  # clocks in Toronto changed in between
        row = spark.sql("SELECT timestamp_ntz'2026-03-08 02:04:22' AS a, timestamp_ntz'2026-03-08 16:04:22.5' AS b")
        assert row.select(micros_between(F.col("a"), F.col("b")), micros_between(F.col("b"), F.col("a"))).first() == (50_400_500_000, -50_400_500_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
