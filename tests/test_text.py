"""Tests that compare string and timestamp column expressions with their Python equivalents."""

import html
import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from rollbook.functions.text import fold, html_escape, pad, sql_literal, format_template
from rollbook.functions.times import (
    to_epoch_hour,
    from_epoch_hour,
    format_timestamp,
    to_utc_date,
)
from tests.awkward_tables import VALID_TEXTS
from tests.support import assert_rows_equal, make_df, collect_tuples, utc

TIMES = [
    utc(2024, 1, 1, 0, 0, 7),
    utc(2024, 1, 1, 0, 0, 7, 120_000),
    utc(2025, 3, 9, 2, 30, 0, 1),
    utc(2025, 11, 2, 6, 30),
    utc(1969, 12, 31, 23, 59, 59, 999_999),
    utc(987, 6, 5, 4, 3, 2),
]


@pytest.fixture
def texts(spark):
    return make_df(
        spark,
        [(text,) for text in [*VALID_TEXTS, "İSTANBUL ", "ΟΔΟΣ", "\tA"]],
        "text string",
    )


@pytest.mark.parametrize(
    ("expression", "in_python"),
    [
        (lambda text: pad(text, 5), lambda text: f"{text:<5}"),
        (lambda text: pad(text, 3, right_aligned=True), lambda text: f"{text:>3}"),
        (html_escape, html.escape),
        (fold, lambda text: text.strip(" ").lower()),
        (
            lambda text: format_template("{{{text}}} {size}%", size=F.length(text)),
            lambda text: f"{{{text}}} {len(text)}%",
        ),
    ],
    ids=["pad_left_aligned", "pad_right_aligned", "html_escape", "fold", "template"],
)
def test_text_expressions_match_python(texts, expression, in_python):
    for text, result in collect_tuples(texts.select("text", expression(F.col("text")))):
        assert result == in_python(text)


def test_format_template_rejects_format_specs(spark):
    with pytest.raises(ValueError, match="has a format"):
        format_template("{id:>3}")


def test_sql_literals_round_trip_through_sqlite(spark, texts):
    texts_with_null_df = texts.union(make_df(spark, [(None,)], "text string"))
    with closing(sqlite3.connect(":memory:")) as connection:
        for text, literal in collect_tuples(
            texts_with_null_df.select("text", sql_literal("text"))
        ):
            assert connection.execute(f"SELECT {literal}").fetchall() == [(text,)]


def test_timestamps_are_formatted_and_truncated_in_utc(spark):
    timestamps_df = make_df(spark, [(ts,) for ts in TIMES], "time timestamp")
    assert_rows_equal(
        timestamps_df.select(
            format_timestamp("time"),
            to_utc_date("time"),
            from_epoch_hour(to_epoch_hour("time")),
        ),
        [
            (str(ts), ts.date(), ts.replace(minute=0, second=0, microsecond=0))
            for ts in TIMES
        ],
    )
