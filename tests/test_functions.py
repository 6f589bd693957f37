"""Test column expressions on hand-picked inputs. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from gradetrail.functions.dates import month_end, months_since_epoch, school_year
from gradetrail.functions.names import trigrams
from gradetrail.functions.text import (
    day_first_date,
    text_or_null,
    whole_number,
    year_first_date,
)
from gradetrail.plans.headers import explode_headers
from gradetrail.plans.release import tag_name
from tests.support import create_df, settings


def evaluate(spark, column_fn, inputs, dtype="string"):
    df = create_df(spark, f"value {dtype}", [(value,) for value in inputs])
    return dict(df.select("value", column_fn(col("value"))).collect())


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parses_integers(either_mode):
    valid = {"2": 2, " 02 ": 2, "2.9": 2, "-1.5": -1, "2147483647": 2147483647}
    invalid = [
        "",
        "x",
        "2.",
        ".5",
        "+2",
        "1e1",
        "2\n",
        "\t2",
        "1 2",
        "٢",
        "2147483648",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(either_mode, whole_number, expected) == expected


def test_parses_year_first_dates(either_mode):
    valid = dict.fromkeys(
        ["2020-02-29", " 2020-02-29T10:00", "2020-02-291"], date(2020, 2, 29)
    )
    invalid = [
        "2019-02-29",
        "2020-2-29",
        "29-02-2020",
        "2020-02",
        "0000-01-01",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(either_mode, year_first_date, expected) == expected


def test_parses_day_first_dates(either_mode):
    valid = dict.fromkeys(
        ["1-9-2019", "01-09-2019 00:00", "1-09-20195-3\n"], date(2019, 9, 1)
    )
    invalid = [
        "31-02-2020",
        "2019-09-01",
        " 1-9-2019",
        "1-9-19",
        "0-9-2019",
        "NA",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(either_mode, day_first_date, expected) == expected


def test_trims_only_spaces_and_matches_null_tokens_exactly(spark):
    expected = {
        " a ": "a",
        "\ta": "\ta",
        "  ": None,
        " NA ": None,
        "na": "na",
        None: None,
    }
    assert (
        evaluate(spark, lambda column: text_or_null(column, "NA"), expected) == expected
    )


def test_normalizes_headers_to_column_names(spark):
    expected = [
        ("16-19 StudyPlan (all)", "x16_19_study_plan_all"),
        ("Pupils' behaviour", "pupils_behaviour"),
        ("o'Neil", "o_neil"),
        ("__LAESTAB \n", "laestab"),
        ("Café İ grade", "caf_grade"),
        (None, "x6"),
        (" – ", "x7"),
        ("laestab", "laestab_2"),
        ("Laestab 2", "laestab_2"),
        ("LAESTAB", "laestab_3"),
        ("6", "x6_2"),
    ]
    sheets_df = create_df(
        spark, "headers array<string>", [([h for h, _ in expected],), ([],), (None,)]
    )
    header_rows = explode_headers(sheets_df).orderBy("position").collect()
    assert [(row.header, row.column_name) for row in header_rows] == expected


def test_trigrams_overlap_and_ignore_case_and_punctuation(spark):
    expected = {
        " St. É Ab": ["st ", "t a", " ab"],
        "AAAA": ["aaa"],
        "ab": [],
        None: None,
    }
    assert evaluate(spark, trigrams, expected) == expected


def test_school_years_start_in_september(spark):
    expected = {date(2019, 8, 31): 2018, date(2019, 9, 1): 2019, None: None}
    assert evaluate(spark, school_year, expected, "date") == expected


def test_converts_months_since_epoch_to_month_end(spark):
    expected = {
        date(2020, 2, 3): date(2020, 2, 29),
        date(1927, 12, 31): date(1927, 12, 31),
    }
    assert (
        evaluate(
            spark,
            lambda column: month_end(months_since_epoch(column)),
            expected,
            "date",
        )
        == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_tag_names_do_not_depend_on_time_zone(spark, zone):
    expected = {
        date(2019, 3, 1): "inspections_up_to_march_2019",
        date(1994, 12, 31): "inspections_up_to_december_1994",
        None: None,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, tag_name, expected, "date") == expected
