from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from roomnights.functions.dates import ceil_to_utc_date, month_literal, utc_date
from roomnights.functions.parsing import date_sql, status_sql, timestamp_sql
from tests.comparison import rows_of, create_df

# All inputs are synthetic, and the malformed ones are intentional.
DATE_CASES = {
    "2024-03-07": date(2024, 3, 7),
    "2024-3-7": date(2024, 3, 7),
    "2024-02-29": date(2024, 2, 29),
    "0001-01-01": date(1, 1, 1),
    "1582-10-10": date(1582, 10, 10),
    "9999-12-31": date(9999, 12, 31),
    **dict.fromkeys(
        [
            "2023-02-29",
            "2024-13-01",
            "0000-01-01",
            "12024-03-07",
            "+2024-03-07",
            "2024-03",
            "2024",
        ]
    ),
    **dict.fromkeys(
        [
            "2024/03/07",
            "2024-03-07T00:00:00Z",
            " 2024-03-07",
            "2024-03-07\n",
            "٢٠٢٤-03-07",
            "",
            None,
        ]
    ),
}
TIMESTAMP_CASES = {
    "2024-03-07T09:30:00Z": datetime(2024, 3, 7, 9, 30),
    "2024-03-07 09:30:00": datetime(2024, 3, 7, 9, 30),
    "2024-3-7": datetime(2024, 3, 7),
    "2024-03-07 09:30:00.5": datetime(2024, 3, 7, 9, 30, 0, 500_000),
    "2024-03-07T01:00:00.000001+05:30": datetime(2024, 3, 6, 19, 30, 0, 1),
    "2024-03-07 23:00:00-05:00": datetime(2024, 3, 8, 4),
    "2024-09-29 03:00:00": datetime(2024, 9, 29, 3),
    **dict.fromkeys(
        [
            "12:30:00",
            "2024",
            "1709803800",
            "now",
            "2024-03-07Z",
            "2024-03-07 09:30",
            " 2024-03-07",
            "",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-03-07 24:00:00",
            "2024-03-07 23:59:60",
            "2024-02-30 00:00:00",
            "2024-03-07  09:30:00",
        ]
    ),
    **dict.fromkeys(
        [
            "2024-03-07 09:30:00.1234567",
            "2024-03-07 09:30:00 UTC",
            "2024-03-07T09:30:00+0530",
            None,
        ]
    ),
}
STATUS_CASES = {
    "active": "active",
    "\t Active\r\n": "active",
    "\u00a0CANCELLED\u3000\u2028": "cancelled",
    " No  Show ": "no  show",
    "ÉCHU": "échu",
    "\u200bactive": "\u200bactive",
    " \n": "",
    None: None,
}


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (date_sql, DATE_CASES),
        (timestamp_sql, TIMESTAMP_CASES),
        (status_sql, STATUS_CASES),
    ],
)
def test_parsing_rule_returns_expected_values(spark, rule, cases):
    df = create_df(spark, [(text,) for text in cases], "text string")
    assert dict(rows_of(df.selectExpr("text", f"{rule('text')} AS value"))) == cases


def test_status_parsing_preserves_long_inner_whitespace_in_linear_time(spark):
    status = "A" + " " * 500_000 + "B "
    assert (
        create_df(spark, [(status,)], "text string")
        .selectExpr(status_sql("text"))
        .first()[0]
        == status.lower()[:-1]
    )


def test_utc_date_floor_and_ceiling_before_and_after_epoch(spark):
    texts = [
        "1969-12-31 23:59:59.5",
        "2024-03-07 00:00:00",
        "2024-03-07 00:00:00.000001",
    ]
    timestamp = expr(timestamp_sql("text"))
    dates_df = create_df(spark, [(text,) for text in texts], "text string").select(
        utc_date(timestamp).alias("day"), ceil_to_utc_date(timestamp).alias("next_day")
    )
    assert rows_of(dates_df) == [
        (date(1969, 12, 31), date(1970, 1, 1)),
        (date(2024, 3, 7), date(2024, 3, 7)),
        (date(2024, 3, 7), date(2024, 3, 8)),
    ]


def test_month_literal_supports_full_date_range(spark):
    months_df = spark.range(1).select(
        month_literal(date(1, 1, 31)), month_literal(date.max)
    )
    assert rows_of(months_df) == [(date(1, 1, 1), date(9999, 12, 1))]
