"""Tests for column expressions, using Python's calendar and csv modules as references."""

import calendar
import csv
import datetime as dt
import io
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType

from claimrisk.functions import csv_text, dates, draws, slots
from claimrisk.schema import ADMIT_CODE, OUTPATIENT_SCHEMA
from tests.made_up import claim


def _evaluate(spark, schema, rows, expression) -> list:
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_age_counts_completed_years_around_leap_days(spark):
    def compute_age(dob: dt.date, as_of: dt.date) -> int:
        birthday = (
            dob.month,
            min(dob.day, calendar.monthrange(as_of.year, dob.month)[1]),
        )
        return as_of.year - dob.year - ((as_of.month, as_of.day) < birthday)

    years = (1940, 1941, 2008, 2009)
    days = [
        dt.date(year, 2, 27) + dt.timedelta(offset)
        for year in years
        for offset in range(4)
    ]
    pairs = list(itertools.product(days, days))
    ages = _evaluate(spark, "dob date, claimstartdt date", pairs, dates.age_at_claim())
    assert ages == [compute_age(*pair) for pair in pairs]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        dt.datetime(2009, 6, 30, 23, 59, 59, 999999, tzinfo=dt.UTC),
        dt.datetime(2009, 7, 1, tzinfo=dt.UTC),
        dt.datetime(1969, 12, 31, 12, tzinfo=dt.UTC),
    ]
    actual = _evaluate(
        spark, "at timestamp", [(ts,) for ts in timestamps], dates.utc_date("at")
    )
    assert actual == [ts.date() for ts in timestamps]


def test_code_signature_has_no_collisions_for_similar_inputs(spark):
    # Synthetic codes that mimic delimiters, length prefixes and empty code columns.
    code_values = [None, "", ",", "1", "1,1:1", "1:1", "0:"]
    rows = [
        claim("C", diagnoses=pair, procedures=procedures, **{ADMIT_CODE: admit_code})
        for pair in itertools.product(code_values, code_values)
        for procedures in ([], [0], [None, 0], [1, 1], [11])
        for admit_code in (None, "")
    ]
    signatures = _evaluate(spark, OUTPATIENT_SCHEMA, rows, slots.code_signature())
    assert len(set(signatures)) == len(rows)


_FIELDS = st.lists(st.text('ab",\\ é ', max_size=6), min_size=1, max_size=5)


@settings(max_examples=8, deadline=None, database=None)
@given(records=st.lists(_FIELDS, min_size=40, max_size=60), quote_all=st.booleans())
def test_csv_fields_round_trip(spark, records, quote_all):
    buffer = io.StringIO()
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    csv.writer(buffer, lineterminator="\n", quoting=quoting).writerows(records)
    lines_df = spark.createDataFrame(
        [(line,) for line in buffer.getvalue().split("\n")[:-1]], ["line"]
    )
    fields_df = lines_df.select(
        F.posexplode(csv_text.split_fields("line")).alias("index", "field")
    )
    actual = fields_df.select("index", csv_text.unquote("field")).collect()
    assert actual == [pair for record in records for pair in enumerate(record)]


def test_long_quoted_field_is_not_split(spark):
    line = 'a,"' + 'x"",' * 200_000 + '",b'
    (fields,) = _evaluate(spark, ["line"], [(line,)], csv_text.split_fields("line"))
    assert [len(field) for field in fields] == [1, 800_002, 1]


@pytest.mark.parametrize(
    ("data_type", "fits", "misfits"),
    [
        (StringType(), {" NA": " NA", "none": "none", "007": "007"}, []),
        (
            IntegerType(),
            {"66.0": 66, "0066": 66, "-2147483648": -(2**31)},
            ["66.5", "66.", "2147483648", " 66", "+66", "６６", "1e2"],
        ),
        (
            DoubleType(),
            {"-1.50": -1.5, "007": 7.0},
            [".5", "1e3", "NaN", "1d", "9" * 400, "5\n"],
        ),
        (
            DateType(),
            {"2008-02-29": dt.date(2008, 2, 29)},
            ["2009-02-29", "2009-2-01", "2009-02-01 ", "2009", "0000-01-01"],
        ),
    ],
)
def test_strict_parsing_casts_valid_values_and_nulls_invalid_values(
    spark, data_type, fits, misfits
):
    expected = fits | dict.fromkeys([*misfits, "", "NA", "None"])
    rows = [(text,) for text in expected]
    values = _evaluate(spark, ["text"], rows, csv_text.parse_as("text", data_type))
    assert dict(zip(expected, values)) == expected


def test_random_fraction_is_uniform_and_independent_across_purposes_and_seeds(spark):
    sample_df = spark.range(20_000).select(
        draws.random_fraction(1, "a", "id").alias("first"),
        draws.random_fraction(1, "b", "id").alias("other_purpose"),
        draws.random_fraction(2, "a", "id").alias("other_seed"),
        "id",
    )
    sample_pdf = sample_df.toPandas()
    assert sample_pdf["first"].between(0, 1, inclusive="left").all()
    assert (
        (sample_pdf["first"] * 10).astype(int).value_counts().between(1800, 2200).all()
    )
    assert (sample_pdf.corr()["first"].drop("first").abs() < 0.03).all()
