"""Tests for scalar expressions on edge cases that break naive implementations."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from shopwright.functions.links import (
    brand_name,
    extract_brand_key,
    register_brand_function,
)
from shopwright.functions.times import (
    HOUR,
    elapsed_days,
    is_weekend,
    time_bucket,
    get_time_range,
    utc,
)
from shopwright.session import configure
from tests.support.inspect import multiset, collect_rows

EXPECTED_BRAND_BY_URI = {
    "/d/brand/columbia": "columbia",
    "/a/brand/x/brand/y": "y",
    "/a/brand/x/brand/": "x/brand/",
    "/a/brand/x/p?q=1": "x/p?q=1",
    "/a\r/brand/x\r": "x\r",
    "/a\n/brand/x": None,
    "/a\n/b/brand/x\n/c/brand/y": "x",
    "/brand/x": None,
    "/a/brand/": None,
    "/a/Brand/x": None,
    "/" + "x" * 200_000: None,
    None: None,
}


def test_extract_brand_name_returns_suffix_after_last_brand_segment(frame):
    links_df = frame("link STRING", *((link,) for link in EXPECTED_BRAND_BY_URI))
    assert (
        dict(links_df.select("link", brand_name("link")).collect())
        == EXPECTED_BRAND_BY_URI
    )


def test_sql_function_returns_same_brands_and_registration_is_idempotent(spark, frame):
    register_brand_function(spark)
    register_brand_function(spark)
    links_df = frame("link STRING", *((link,) for link in EXPECTED_BRAND_BY_URI))
    assert (
        dict(links_df.selectExpr("link", "get_brand_name(link)").collect())
        == EXPECTED_BRAND_BY_URI
    )


def test_anchored_regex_is_equivalent_to_unanchored_regex(frame):
    links = [
        "".join(parts) for parts in product(["", "x", "/brand/", "\n", "\r"], repeat=5)
    ]
    expected = {
        link: (match := re.search(".+/brand/(.+)", link)) and match[1] for link in links
    }
    links_df = frame("link STRING", *((link,) for link in expected))
    assert dict(links_df.select("link", brand_name("link")).collect()) == expected


def test_extract_brand_key_lowercases_and_strips_path_query_and_spaces(frame):
    links_df = frame(
        "link STRING", ("/d/brand/Elm Tree/sale?x",), ("/d/brand/oak?next=/cart",)
    )
    assert collect_rows(links_df.select(extract_brand_key("link"))) == multiset(
        ("elmtree",), ("oak",)
    )


@pytest.mark.parametrize(
    ("start", "end", "days"),
    [
        ("2024-01-05 23:00", "2024-01-06 01:00", 0),
        ("2024-01-05 23:00", "2024-01-07 22:59:59.999999", 1),
        ("2024-03-09 12:00", "2024-03-11 12:00", 2),
    ],
)
def test_elapsed_days_counts_full_24_hour_periods(frame, start, end, days):
    timestamps_df = frame("a TIMESTAMP, b TIMESTAMP", (utc(start), utc(end)))
    assert timestamps_df.select(elapsed_days("a", "b")).first()[0] == days


def test_is_weekend_uses_utc_regardless_of_initial_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        F.lit(utc(text)) for text in ("2024-01-05 23:00", "2024-01-07 23:00")
    ] + [F.lit(None)]
    assert tuple(
        configure(session).range(1).select(*map(is_weekend, timestamps)).first()
    ) == (False, True, None)


def test_time_bucket_rounds_down_before_and_after_epoch(frame):
    timestamps_df = frame(
        "at TIMESTAMP", (utc("1969-12-31 23:30"),), (utc("2025-03-01 10:00"),), (None,)
    )
    hours_df = timestamps_df.select(time_bucket("at", HOUR).alias("hour"))
    assert get_time_range(hours_df, "hour") == (
        utc("1969-12-31 23:00"),
        utc("2025-03-01 10:00"),
    )
    assert get_time_range(hours_df.limit(0), "hour") is None
