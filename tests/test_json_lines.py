"""Tests for JSON lines that exceed Spark's parser limits. The malformed lines are synthetic."""

from rollbook.plans.imports import parse_visit_lines, visit_json_load
from tests.support import assert_rows_equal, make_df, collect_tuples, utc, write_tables


def test_oversized_unknown_fields_are_ignored(spark, tmp_path):
    oversized_fields = [
        f'"n": {"7" * 1_200}',
        f'"{"k" * 60_000}": 1',
        f'"deep": {"[" * 1_100}{"]" * 1_100}',
    ]
    lines = [f'{{{field}, "message": "m"}}' for field in oversized_fields]
    lines += [line[:-1] for line in lines] + [f'{{"message": {"7" * 9_000}}}']
    data = write_tables(
        tmp_path,
        visit_json_lines=[
            (ord_, line, utc(2025, 1, 1)) for ord_, line in enumerate(lines)
        ],
    )
    expected = [("inserted", id_, "m") for id_ in (1, 2, 3)]
    expected += [(status, None, None) for status in ["malformed"] * 3 + ["bad_message"]]
    assert_rows_equal(
        visit_json_load(spark, data.path).select("status", "id", "message"), expected
    )


def test_oversized_field_does_not_change_parse_results(spark, awkward):
    def parse_with_extra_field(number_literal):
        lines = [
            (ord_, line.replace("{", f'{{"n": {number_literal}, ', 1))
            for ord_, line in enumerate(raw_lines)
        ]
        return parse_visit_lines(make_df(spark, lines, "ord bigint, line string")).drop(
            "line"
        )

    raw_lines = [row.line for row in awkward.rows("visit_json_lines") if row.line]
    values = ['[1, {"message": 2}, []]', "[1,]", "[1}", "01", "1.", "-0e+1", "nul"]
    values += ['"\\x"', '"\t"', '"\\ud83d\\ude00"', "{}"]
    raw_lines += [
        f'{{"message": "first", "other": {value}, "mess\\u0061ge": {value}}}'
        for value in values
    ]
    assert_rows_equal(
        parse_with_extra_field("7" * 1_200), collect_tuples(parse_with_extra_field("7"))
    )
