"""Tests for column expressions, using Python's string and date functions as a reference."""

import re
import unicodedata
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marksdue.functions import dates, text
from marksdue.functions.sessions import session_identifier
from marksdue.functions.values import fingerprint, lookup
from marksdue.runtime import create_small_df
from tests.samples import TODAY, UNPARSEABLE_DATES
from tests.support import plain_tidy, settings, make_text_df, collect_tuples

EDGE_CASE_CHARACTERS = "aAbZ ()()'-1\t\n\r\x1c\x85\xa0\u2028\u200bßǆİŉéЖ澄ªⅧ"
REFERENCE_IMPLEMENTATIONS = {
    text.title_case: str.title,
    text.strip_parenthetical: lambda name: re.sub(r"\(.+\)", "", name),
    text.collapse_whitespace: lambda name: re.sub(r"\s+", " ", name),
    text.strip_whitespace: str.strip,
    text.tidy_name: plain_tidy,
    text.branch_key: lambda name: name.title().strip(),
    text.is_nameless: lambda name: not plain_tidy(name),
}


def apply_text_function(spark, func, values):
    return [
        value
        for (value,) in collect_tuples(make_text_df(spark, values), func(F.col("text")))
    ]


@search_settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=12), min_size=100, max_size=100))
def test_text_functions_match_python_reference(spark, names):
    actual = collect_tuples(
        make_text_df(spark, names),
        *[func(F.col("text")) for func in REFERENCE_IMPLEMENTATIONS],
    )
    assert actual == [
        tuple(reference(name) for reference in REFERENCE_IMPLEMENTATIONS.values())
        for name in names
    ]


def test_tidy_name_matches_python_for_unicode_3_2_characters(spark):
    unicode_db = unicodedata.ucd_3_2_0
    characters = [
        c for c in map(chr, range(0x1_F000)) if unicode_db.category(c)[0] != "C"
    ]
    # Unicode 16 added uppercase forms for these two letters. Spark has them; Python < 3.14 does not.
    names = [f"{c}a{c}A {c}" for c in characters if c not in "ƛɤ"]
    normalized_names = apply_text_function(spark, text.tidy_name, names)
    assert [
        name
        for name, actual in zip(names, normalized_names)
        if actual != plain_tidy(name)
    ] == []


def test_tidy_name_examples(spark):
    examples = {
        "o'neil ANNE-marie": "O'Neil Anne-Marie",
        "A (x) B (y) C": "A C",
        "Ada Lane (PT)": "Ada Lane",
        "Ada ()": "Ada ()",
        "Ada (one\ntwo)": "Ada (One Two)",
        "ΟΔΥΣΣΕΥΣ": "Οδυσσευς",
        "(vacant)": "",
        None: None,
    }
    assert apply_text_function(spark, text.tidy_name, examples) == list(
        examples.values()
    )


def test_long_names_are_normalized_without_truncation(spark):
    names = [
        "Ab " * 50_000 + "C",
        "a" + " " * 100_000 + "b",
        "a (" + "x" * 100_000 + ") b",
    ]
    assert apply_text_function(spark, text.tidy_name, names) == list(
        map(plain_tidy, names)
    )
    assert apply_text_function(spark, text.strip_whitespace, names) == names


def test_trigrams_count_code_points(spark):
    non_bmp_char = "\N{MATHEMATICAL BOLD CAPITAL A}"
    actual = apply_text_function(
        spark, text.trigrams, ["ab", "aaaa", f"{non_bmp_char}b\nc"]
    )
    assert actual == [[], ["aaa"], [f"{non_bmp_char}b\n", "b\nc"]]


def test_parse_timestamp_accepts_only_iso_dates_by_default(spark):
    invalid_dates = [
        *UNPARSEABLE_DATES,
        "31/01/2024",
        " 2024-01-05",
        "2024-01-05T10:00:00",
        "",
        None,
    ]
    invalid_dates += ["2262-01-01", "2024-01-05 10:00:60", "２０２４-01-05"]
    assert set(apply_text_function(spark, dates.parse_timestamp, invalid_dates)) == {
        None
    }
    valid_dates = ["2024-02-29", "1678-01-01", "2261-12-31 23:59:59"]
    expected = list(map(datetime.fromisoformat, valid_dates))
    assert apply_text_function(spark, dates.parse_timestamp, valid_dates) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Pacific/Kiritimati"])
def test_dates_are_independent_of_session_time_zone(spark, zone):
    timestamp = dates.parse_timestamp(F.col("text"), "d MMM yyyy HH:mm")
    date_funcs = [
        dates.format_day,
        dates.format_month,
        dates.month_key,
        dates.month_end,
    ]
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        # This local time falls in the daylight saving gap in Los Angeles.
        df = make_text_df(spark, ["10 Mar 2024 02:30"])
        actual = collect_tuples(
            df, timestamp, *[func(timestamp) for func in date_funcs]
        )
    assert actual == [
        (
            datetime(2024, 3, 10, 2, 30),
            "10 Mar 2024",
            "Mar 2024",
            "2024-03",
            date(2024, 3, 31),
        )
    ]


def test_age_is_floored_and_lookback_includes_future_dates(spark):
    examples = {
        "2023-03-24": (366, False),
        "2023-03-24 00:00:01": (365, True),
        "2024-03-23 23:59:59": (0, True),
        "2024-03-24 12:00:00": (-1, True),
        "TBC": (None, False),
    }
    timestamp = dates.parse_timestamp(F.col("text"))
    today = F.lit(TODAY)
    columns = dates.age_days(timestamp, today), dates.is_within_lookback(
        timestamp, today
    )
    assert collect_tuples(make_text_df(spark, examples), *columns) == list(
        examples.values()
    )


def test_session_identifier_is_null_for_incomplete_session(spark):
    df = create_small_df(
        spark,
        [
            ("Ada", date(2024, 2, 4), "09:00", "Club"),
            ("Ada", date(2024, 2, 4), None, "Club"),
        ],
        "teacher string, day date, start_time string, class_type string",
    )
    assert collect_tuples(df, session_identifier("day")) == [
        ("Ada 04 Feb 2024 09:00 Club",),
        (None,),
    ]


def test_fingerprint_distinguishes_shifted_and_null_values(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    df = create_small_df(spark, pairs * 2, "one string, two string")
    assert len(set(collect_tuples(df, *fingerprint(df.columns).values()))) == len(pairs)


def test_lookup_returns_null_for_missing_keys(spark):
    assert apply_text_function(
        spark, lambda key: lookup(key, {"a": "b"}), ["a", "A", None]
    ) == ["b", None, None]
    assert apply_text_function(spark, lambda key: lookup(key, {}), ["a"]) == [None]
