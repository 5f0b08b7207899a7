"""Test scalar functions on fixed cases and against Python reference implementations on generated inputs."""

import json
from datetime import UTC, datetime

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.config import Conventions
from orderloom.functions import cells, headers, json_text, text, times
from orderloom.operators import records
from tests.support import by_hand
from tests.support.by_hand import NOW, UNREADABLE, dump
from tests.support.handmade import JUNE, cell
from tests.support.samples import collect_rows

# Every example is a list that is evaluated in one Spark job.
batch_settings = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
text_strategy = st.text(
    st.one_of(
        st.characters(codec="utf-8"),
        st.sampled_from('"\\ 　\x0b\x1f\n\x85u0:,[]{}A_a1'),
    )
)


def evaluate(spark, values, value_type, function):
    df = spark.createDataFrame(
        [(value,) for value in values], f"value {value_type}"
    ).coalesce(1)
    return [
        row["result"]
        for row in collect_rows(df.select(function(F.col("value")).alias("result")))
    ]


def assert_function_results(spark, function, cases: dict, value_type="string"):
    assert dict(zip(cases, evaluate(spark, cases, value_type, function))) == cases


def test_cell_text_canonicalizes_each_type(spark):
    cases = {
        "float": {
            "16729635193057.0": "16729635193057",
            "-0.0": "0",
            "1.0E-4": "0.0001",
            "2.5E-7": "2.5e-07",
        }
        | {
            "1.23456785E7": "12345678.5",
            "1e23": "99999999999999991611392",
            "1e999": None,
            "NaN": None,
            "1d": None,
        },
        "decimal": {
            "1.50": "1.5",
            "1200": "1.2E+3",
            "0.00": "0",
            "0.000001": "0.000001",
            "-0.0000001": "-1E-7",
        },
        "int": {
            "007": "7",
            "-0": "0",
            "-12": "-12",
            "9" * 40: "9" * 40,
            "1.0": None,
            "１": None,
            "": None,
        },
        "date": {"2024-02-29": "2024-02-29", "2026-02-29": None, "2026-6-2": None},
        "datetime": {
            "2026-06-01T18:02:20.9-05:00": "2026-06-01 18:02:20",
            "2026-06-01T24:00:00": None,
        },
        "bool": {"true": "true", "TRUE": None},
    }
    cell_cases = {
        (tag, value, None): result
        for tag, tag_cases in cases.items()
        for value, result in tag_cases.items()
    }
    assert_function_results(spark, cells.cell_text, cell_cases, schemas.CELL)


@batch_settings
@given(
    st.lists(
        st.one_of(
            text_strategy,
            st.floats(allow_nan=False, allow_infinity=False).map(
                lambda number: ("float", repr(number))
            ),
            st.decimals(-(10**12), 10**12, places=9).map(
                lambda number: ("decimal", str(number))
            ),
            st.integers().map(lambda number: ("int", str(number))),
        ).map(cell),
        min_size=200,
    )
)
def test_cell_serialization_matches_python_json(spark, input_cells):
    values = map(by_hand.cell_value, input_cells)
    expected = [
        None if value is UNREADABLE else dump({"a": value})[1:-1] for value in values
    ]
    assert (
        evaluate(
            spark,
            input_cells,
            schemas.CELL,
            lambda col: cells.cell_entry(F.lit('"a":'), col),
        )
        == expected
    )


@batch_settings
@given(
    st.lists(
        st.dictionaries(
            text_strategy,
            text_strategy | st.booleans() | st.none() | st.integers(),
            max_size=4,
        ),
        min_size=40,
    )
)
def test_equivalent_json_has_same_canonical_form(spark, objects):
    payloads = [serialize(obj) for obj in objects for serialize in (json.dumps, dump)]
    assert evaluate(spark, payloads, "string", json_text.canonical_json) == [
        dump(json.loads(s)) for s in payloads
    ]


@batch_settings
@given(
    st.lists(
        st.lists(
            (
                text_strategy
                | st.sampled_from(["a", "A", "a 2", "source", "İ", "\u212a"])
            ).map(cell)
        ),
        min_size=30,
    )
)
def test_header_names(spark, header_rows):
    results = evaluate(
        spark, header_rows, f"array<{schemas.CELL}>", headers.header_columns
    )
    actual = [
        [(column["name"], column["in_payload"]) for column in columns]
        for columns in results
    ]
    assert actual == list(map(by_hand.columns_of, header_rows))


def test_extract_fields_preserves_original_text(spark):
    cases = {
        '{"a":1.50}': "1.50",
        '{"b":"\\" 7", "c":[-1], "a": -1E3}': "-1E3",
        '{"a":true}': "true",
        '{"a":" x "}': " x ",
        '{"a":"{\\"b\\":1}"}': '{"b":1}',
        '{"a":"1","a":"2"}': "2",
    }
    null_cases = ['{"a":{"b":1}}', '{"a":[]}', '{"A":"1"}', '{"b":{"a":"1"}}']
    null_cases += ["{'a':'1'}", '{"a":"1"', '{"a":"1"},{}', "7"]
    assert_function_results(
        spark,
        lambda payload: json_text.extract_fields(payload, ["a"])[0],
        cases | dict.fromkeys(null_cases),
    )


def test_parse_sheet_time(spark):
    cases = dict.fromkeys(
        ["2026-03-08 02:30:05", "2026-3-8 2:30:5"],
        datetime(2026, 3, 8, 2, 30, 5, tzinfo=UTC),
    )
    suffixes = [
        "",
        "T18:02:20",
        " 18:02:20 +0900",
        " 18:02:20.5",
        " 18:02:60",
        " 24:00:00",
        " 18:02:20\n",
    ]
    invalid = [
        "2026/06/01 18:02:20",
        "2026-02-30 00:00:00",
        "0000-01-01 00:00:00",
        " 2026-06-01 18:02:20",
    ]
    assert_function_results(
        spark,
        times.parse_sheet_time,
        cases | dict.fromkeys([f"2026-06-01{suffix}" for suffix in suffixes] + invalid),
    )


def test_iso_times_are_formatted_in_utc(spark):
    cases = {
        "2026-03-08T02:30:00.000Z": "2026-03-08T02:30:00Z",
        "2026-06-02T09:00:00.12+09:00": "2026-06-02T00:00:00.120000Z",
        "1969-12-31T18:59:59.999999-0500": "1969-12-31T23:59:59.999999Z",
        "2026-06-02T00:00:00": None,
    }
    assert_function_results(
        spark, lambda col: times.format_iso_time(times.parse_iso_time(col)), cases
    )


def test_column_letters(spark):
    assert_function_results(
        spark,
        text.column_letters,
        {1: "A", 26: "Z", 27: "AA", 52: "AZ", 702: "ZZ", 703: "AAA", 16384: "XFD"},
        "int",
    )


def stage_one_row(spark, header, row, conventions=Conventions()):
    grid = [
        ("shop", "file-1", "order", number, list(map(cell, values)))
        for number, values in [(1, header), (2, row)]
    ]
    lineage = [("shop", "file-1", "monthly_order_202606", "202606", JUNE)]
    lineage = spark.createDataFrame(lineage, [*schemas.FILE_KEY, *schemas.FILE_DETAILS])
    return records.to_staged(
        spark.createDataFrame(grid, schemas.GRID), lineage, NOW, conventions
    ).first()


def test_row_hash_is_stable(spark):
    """Stored hashes determine which rows a reload rewrites, so the hash input must never change."""
    row = ["注文-1", ("bool", "true"), "", ("float", "1.0")]
    staged = stage_one_row(spark, ["Order Name", "Gift", "Note", "Total"], row)
    assert (
        staged.raw_payload
        == '{"gift":true,"note":null,"order_name":"注文-1","total":"1"}'
    )
    assert (
        staged.row_hash
        == "c766c4be9cdd4f0cec1dec66e88e356b9175d8f1463da9ee7be38e5644987dea"
    )


def test_header_aliases(spark):
    conventions = Conventions(header_aliases={"注文番号": "Order Name"})
    staged = stage_one_row(spark, [" 注文番号", "備考"], ["#1", "x"], conventions)
    assert staged.raw_payload == '{"order_name":"#1","unnamed":"x"}'


def test_parse_iso_time_accepts_common_formats(spark):
    valid = [
        "2026-06-01T18:02Z",
        "2026-06-01T18:02+09:00",
        "2026-06-01T18:02:20,5Z",
        "20260601T180220Z",
    ]
    valid += ["20260601T1802-0330", "2026-06-01T18+09", "20260601T180220.1234569+0900"]
    invalid = [
        "20260601T180220",
        "20260231T180220Z",
        "2026-06-01T18:2Z",
        "2026-06-01T25:00Z",
        "2026-0601T18:02Z",
    ]
    assert None not in map(by_hand.instant, valid)
    assert_function_results(
        spark,
        times.parse_iso_time,
        {value: by_hand.instant(value) for value in valid} | dict.fromkeys(invalid),
    )


def test_powers_of_two_use_shortest_representation(spark):
    powers = [2.0**-exponent for exponent in range(1, 1075)]
    assert 6.617444900424222e-24 in powers
    assert_function_results(
        spark,
        cells.cell_text,
        {("float", f"{power:.17e}", None): repr(power) for power in powers},
        schemas.CELL,
    )


def test_rejects_trailing_text_after_json_value(spark):
    valid_json = '{"a":"]"}'
    suffixes = [
        f",{valid_json}]",
        ",null] junk",
        "]",
        ",null",
        ',{"a":0}]',
        ',{"end":0}]',
        " 1",
    ]
    for parse in (
        json_text.canonical_json,
        json_text.all_fields,
        lambda value: json_text.extract_fields(value, ["a"])[0],
    ):
        actual = evaluate(
            spark,
            [f"{valid_json} \n", *(valid_json + suffix for suffix in suffixes)],
            "string",
            parse,
        )
        assert actual[0] and actual[1:] == [None] * len(suffixes)


def test_canonical_json_preserves_numeric_literals_at_any_depth(spark):
    valid = [
        '{"a":[1.50,{"b":1e3,"n":"n1"}],"s":"s\\" 2"}',
        "12345678901234567890.12",
        "[-0.0,1E+400]",
    ]
    invalid = ["{1:2}", "[01]", "[1.]", "[-]", "[1 2]", "[.5]", '["a]']
    assert_function_results(
        spark,
        json_text.canonical_json,
        {value: value for value in valid} | dict.fromkeys(invalid),
    )
