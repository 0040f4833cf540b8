from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from pricecast.functions import clock, text
from pricecast.functions.columns import pearson, stable_mean
from pricecast.functions.strict_json import with_json_object
from pricecast.sources.schemas import DOUBLE, LONG, TEXT, array_of_structs, struct_of


def apply_to_values(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return {
        value: row[0]
        for value, row in zip(values, df.select(function(col("value"))).collect())
    }


def assert_function_outputs(spark, function, expected, data_type="string"):
    assert apply_to_values(spark, function, list(expected), data_type) == expected


def test_epoch_seconds_round_to_the_nearest_microsecond(spark):
    expected = {
        1606115101.765209: datetime(2020, 11, 23, 7, 5, 1, 765209),
        1606115101.9999998: datetime(2020, 11, 23, 7, 5, 2),
        1615689000.0: datetime(2021, 3, 14, 2, 30),
        -0.25: datetime(1969, 12, 31, 23, 59, 59, 750000),
        1e300: None,
        None: None,
    }
    assert_function_outputs(spark, clock.from_epoch, expected, "double")


def test_hours_are_floored_before_epoch_and_in_dst_gap(spark):
    expected = {
        datetime(2021, 3, 14, 2, 59, 59, 999999): datetime(2021, 3, 14, 2),
        datetime(1969, 12, 31, 23, 30): datetime(1969, 12, 31, 23),
    }
    assert_function_outputs(
        spark,
        lambda timestamp: clock.hour_at(clock.hour_number(timestamp)),
        expected,
        "timestamp_ntz",
    )


def test_iso_week_spans_year_boundary(spark):
    def extract_week_parts(timestamp):
        return struct(
            clock.week_start(timestamp),
            *clock.calendar_parts(timestamp, "weekofyear", "dayofweek"),
        )

    expected = {
        datetime(2021, 1, 3, 23): (date(2020, 12, 28), 53, 6),
        datetime(2021, 1, 4): (date(2021, 1, 4), 1, 0),
    }
    assert_function_outputs(spark, extract_week_parts, expected, "timestamp_ntz")


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (date(2021, 1, 5), date(2021, 1, 5), [False, True, True, False]),
        (None, date(2021, 1, 5), [True, True, True, False]),
        (date(2021, 1, 5), None, [False, True, True, True]),
    ],
)
def test_date_range_includes_entire_end_date(spark, first, last, expected):
    timestamps = [
        datetime(2021, 1, 4, 23, 59),
        datetime(2021, 1, 5),
        datetime(2021, 1, 5, 23, 59),
        datetime(2021, 1, 6),
    ]
    assert_function_outputs(
        spark,
        lambda timestamp: clock.within_dates(timestamp, first, last),
        dict(zip(timestamps, expected)),
        "timestamp_ntz",
    )


def test_report_date_starts_at_7am_utc(spark):
    expected = {
        datetime(2021, 2, 15, 6, 59, 59, 999999): True,
        datetime(2021, 2, 15, 7): False,
    }
    assert_function_outputs(
        spark,
        lambda timestamp: clock.before_report_date(timestamp, date(2021, 2, 15)),
        expected,
        "timestamp_ntz",
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        clock.Period(date(2021, 1, 2), date(2021, 1, 1))


def test_numeric_parsers_accept_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "inf", "1e999", "5f", "0x1p3", "unknown", "", None]
    )
    assert_function_outputs(
        spark, text.to_double, {"1.5": 1.5, " -2e1 ": -20.0, ".5": 0.5, **invalid_cases}
    )
    assert_function_outputs(
        spark,
        text.to_whole,
        {
            "240.0": 240,
            "9007199254740993": 9007199254740993,
            "240.5": None,
            **invalid_cases,
        },
    )
    assert_function_outputs(
        spark, lambda value: text.to_whole(value, "int"), {"4.0": 4, "3000000000": None}
    )


def test_percentage_requires_digits_followed_by_percent_sign(spark):
    no_surcharge = dict.fromkeys(
        ["n/a", "25", "2.5%", "-5%", " 5%", "5%\n", "%", None], 0.0
    )
    assert_function_outputs(
        spark, text.percent_number, {"25%": 25.0, "007%": 7.0, **no_surcharge}
    )


def test_csv_field_count_ignores_quoted_delimiters(spark):
    assert_function_outputs(
        spark,
        text.csv_field_count,
        {"a": 1, "a,": 2, '"a,b",c': 2, '"a"",""b",c': 2, 'a,"b,c': 2, 'a"b,c': 2},
    )


def test_fee_list_is_parsed_without_executing_code(spark):
    # The last input simulates a code injection attempt.
    expected = {
        "[]": [],
        """[{u'fee': 1, u'name': u"Rider's menu'"}]""": [("Rider's menu'", 1.0)],
        r"[{'name': u'P\xe9age \\x41', 'fee': 0.5}]": [("Péage \\x41", 0.5)],
        "[{u'fee': 2.0, u'name': u'None'}, {u'fee': None, u'name': None}]": [
            ("None", 2.0),
            (None, None),
        ],
        "see tariff sheet": None,
        "{u'fee': 2.0}": None,
        "[{u'fee': 1.6, u'na": None,
        "[print('not a fee')]": None,
    }
    assert_function_outputs(spark, text.fee_list, expected)


def test_extracts_tag_from_file_name(spark):
    assert_function_outputs(
        spark,
        text.file_tag,
        {
            "a7_0207.json": "0207",
            "a7_data_20201123.csv": "20201123",
            "b_1.2.json.gz": "1.2",
        },
    )


def test_json_must_be_single_object_matching_schema(spark):
    # Synthetic lines, most of them intentionally invalid.
    valid_lines = [
        '{"name":"x","items":[{"n":1,"x":2}]}',
        "{}",
        ' {"name":null,"other":[1]} ',
        '{"name":"5"}',
    ]
    valid_lines += ['{"items":[{"label":"[a]"},null]}', '{"name":"true"}']
    invalid_lines = [
        "",
        "null",
        "5",
        '[{"name":"x"}]',
        '{"name":"x"} junk',
        "{}{}",
        "{},{}",
        "{'name':'x'}",
        '{"name":"x"',
    ]
    invalid_lines += [
        '{"name":5}',
        '{"name":true}',
        '{"name":{"a":1,"a":2}}',
        '{"items":[{"label":[]}]}',
        '{"items":{}}',
    ]
    invalid_lines += [
        '{"items":[{"n":"1"}]}',
        '{"items":[{"n":1.5}]}',
        '{"items":[{"x":NaN}]}',
        '{"items":[7]}',
        "{}]}",
    ]
    invalid_lines += [
        '{"name":"x"}],"z":[1',
        '{"name":"x"},{}],"z":[1',
        '{}],"values":[{},{"name":"x"}',
    ]
    schema = struct_of(name=TEXT, items=array_of_structs(label=TEXT, n=LONG, x=DOUBLE))
    df = spark.createDataFrame(
        [(line,) for line in valid_lines + invalid_lines], "line string"
    )
    parsed = with_json_object(df, "value", col("line"), schema).filter(
        isnotnull("value")
    )
    assert [row.line for row in parsed.collect()] == valid_lines


def test_constant_column_has_exact_mean_and_null_correlation(spark):
    df = spark.range(0, 1001, 1, 7).select(
        lit(0.1).alias("flat"), col("id").cast("double").alias("x")
    )
    assert df.agg(stable_mean("flat"), *pearson(col("flat"), col("x"))).first() == (
        0.1,
        1001,
        None,
    )
    assert df.agg(*pearson(col("x"), when(col("x") < 10, -col("x")))).first() == (
        10,
        pytest.approx(-1),
    )
