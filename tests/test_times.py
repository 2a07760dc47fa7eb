"""Test timestamp rounding and formatting before and after the Unix epoch and in DST gaps."""

from templatelens.functions import times

ROUNDING_CASES = {
    None: None,
    "2024-01-01": "2024-01-01 00:00:00.000",
    "2024-01-01 10:00:00.1": "2024-01-01 10:00:00.100",
    "2024-01-01 10:00:00.000499999": "2024-01-01 10:00:00.000",
    "2024-12-31 23:59:59.9995": "2025-01-01 00:00:00.000",
    "2024-03-10 02:30:00.0005": "2024-03-10 02:30:00.001",
    "1969-12-31 23:59:59.9985": "1969-12-31 23:59:59.999",
    "0001-01-01 00:00:00.0004": "0001-01-01 00:00:00.000",
    "9999-12-31 23:59:59.9999999": "9999-12-31 23:59:59.999",
    "2023-02-29": None,
    "2024-01-01\n": None,
}


def test_parse_round_and_format(spark):
    parsed_expr = times.from_micros(times.to_micros(times.parse_sql_time("text")))
    formatted_expr = times.format_millis(times.round_to_millis(parsed_expr))
    input_df = spark.createDataFrame(
        [(text,) for text in ROUNDING_CASES], "text string"
    )
    assert (
        dict(input_df.selectExpr("text", f"{formatted_expr} AS written").collect())
        == ROUNDING_CASES
    )
