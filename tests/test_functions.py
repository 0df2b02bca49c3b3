"""Column expressions on edge cases. All malformed text here is made up."""

import csv
import io
import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import at, collect_tuples
from trackflow.functions import geo, numeric, records, utc
from trackflow.session import create_local_dataframe


def apply(spark, function, values, kind="string") -> dict:
    rows = create_local_dataframe(
        spark, [(value,) for value in values], f"value {kind}"
    )
    return dict(
        collect_tuples(rows.select("value", function(F.col("value")).alias("result")))
    )


def test_instants(spark):
    readable = {
        "2024-05-17 12:01:33": at("2024-05-17 12:01:33"),
        "2024-05-17 12:01:33.5": at("2024-05-17 12:01:33.5"),
        "2024-05-17T12:01:33.000001Z": at("2024-05-17 12:01:33.000001"),
        "2024-03-01T00:30:00+01:00": at("2024-02-29 23:30"),
        "1969-12-31 23:00:00-00:30": at("1969-12-31 23:30"),
    }
    unreadable = [
        None,
        "",
        "now",
        "2024-05-17",
        "2024-5-17 12:01:33",
        " 2024-05-17 12:01:33",
        "2024-05-17 12:01:33\n",
        "2024-05-17 12:01:33.",
        "2024-05-17 12:01:33.1234567",
        "2024-05-17 12:01:33+0100",
        "2024-05-17 12:01:33+25:00",
        "2023-02-29 00:00:00",
        "2024-05-17 24:00:00",
        "2024-05-17 23:59:60",
        "0000-01-01 00:00:00",
    ]
    expected = readable | dict.fromkeys(unreadable)
    assert apply(spark, utc.parse_instant, expected) == expected


def test_the_calendar_is_utc(spark):
    def calendar(instant):
        parts = (utc.date, utc.day_of_year, utc.week_start, utc.month_label)
        return F.struct(*[part(instant).alias(part.__name__) for part in parts])

    expected = {
        at("2024-01-07 23:59:59.999999"): (
            date(2024, 1, 7),
            7,
            at("2024-01-01"),
            "2024-01",
        ),
        at("2024-01-08"): (date(2024, 1, 8), 8, at("2024-01-08"), "2024-01"),
        at("2024-12-31 23:00"): (date(2024, 12, 31), 366, at("2024-12-30"), "2024-12"),
        at("1969-12-31 23:59:59.5"): (
            date(1969, 12, 31),
            365,
            at("1969-12-29"),
            "1969-12",
        ),
    }
    found = apply(spark, calendar, expected, "timestamp")
    assert {
        instant: tuple(parts.values()) for instant, parts in found.items()
    } == expected


def test_numbers(spark):
    numbers = {
        "1.5": 1.5,
        " -2 ": -2,
        "+.5": 0.5,
        "3.": 3,
        "1.2e1": 12,
        "007": 7,
        "1E-2": 0.01,
    }
    others = [
        None,
        "",
        "NaN",
        "inf",
        "1e999",
        "12d",
        "0x1p3",
        "1,5",
        "9 m/s",
        "1_0",
        ".",
    ]
    expected = numbers | dict.fromkeys(others)
    assert apply(spark, numeric.parse_number, expected) == expected


def test_means_that_lie_halfway_go_away_from_zero(spark):
    pick = random.Random(1).randint
    groups = {
        n: [
            Decimal(pick(-(10**8), 10**8)).scaleb(-6 - n % 2) for _ in range(pick(1, 4))
        ]
        for n in range(2_000)
    }
    rows = [(n, float(value)) for n, values in groups.items() for value in values]
    means = (
        create_local_dataframe(spark, rows, "n int, value double")
        .groupBy("n")
        .agg(numeric.mean6("value"))
    )
    assert dict(collect_tuples(means)) == {
        n: float(
            (sum(values) / len(values)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        )
        for n, values in groups.items()
    }


def test_great_circles_and_longitudes(spark):
    def from_the_east(lon):
        return geo.great_circle_km((F.lit(0.0), F.lit(179.5)), (F.lit(0.0), lon))

    distances = apply(spark, from_the_east, [-179.5, -0.5, 179.5, None], "double")
    assert distances == pytest.approx(
        {-179.5: 111.194927, -0.5: 20015.087, 179.5: 0, None: None}
    )
    wrapped = {180.0: -180, -180.0: -180, 190.0: -170, -541.0: 179, 12.345: 12.345}
    assert apply(spark, geo.wrap_longitude, wrapped, "double") == wrapped


def test_csv_is_read_back_as_it_was_written(spark):
    pick, expected = random.Random(2), {}
    for _ in range(300):
        rows = [
            [
                "".join(pick.choices('a,"\\ \n\ré$', k=pick.randint(0, 5)))
                for _ in range(3)
            ]
            for _ in range(pick.randint(1, 4))
        ]
        text = io.StringIO()
        csv.writer(text, lineterminator=pick.choice(["\r\n", "\r\n\n \n"])).writerows(
            rows
        )
        expected[text.getvalue()] = rows
    expected['a,"cut ""off'] = [["a", 'cut "off']]
    expected['5" ring,b\nc'] = [['5" ring', "b"], ["c"]]
    expected['"' + 'very ""long"" ' * 50_000 + '"'] = [['very "long" ' * 50_000]]

    def parse(text):
        return F.transform(records.csv_records(text), records.csv_values)

    assert apply(spark, parse, expected) == expected


def test_csv_fields_follow_the_header(spark):
    header = records.deduplicate_header_names(F.lit(["a", "A", "a"]))
    assert apply(
        spark, lambda line: records.csv_fields(header, line), ["1,,3,4", '"",007\r']
    ) == {
        "1,,3,4": [("a", "1"), ("A", None), ("a.3", "3")],
        '"",007\r': [("a", None), ("A", "007"), ("a.3", None)],
    }


def test_only_whole_arrays_of_objects_are_json_records(spark):
    good = {
        " [ ]\n": [],
        json.dumps([{"a": "Ø", "b": None}, {}]): [[("a", "Ø"), ("b", None)], []],
    }
    other_json = ["null", "{}", "[1]", "[null]", "[[]]"]
    no_json = ["", "[{}", "[{}]]", "[{}] x", "[],[]", "[{'a':1}]"]
    expected = good | dict.fromkeys(other_json + no_json)
    assert apply(spark, records.json_records, expected) == expected


def test_damaged_json_is_judged_as_a_strict_parser_judges_it(spark):
    # Made-up damage: every cut, and every single character lost or replaced.
    whole = json.dumps(
        [{"a": 'Ø"', "b": -1.5e3, "_unused": [1]}, {"c": {"d": [True, None]}}]
    )
    texts = {whole[:n] for n in range(len(whole))}
    texts |= {
        whole[:n] + c + whole[n + 1 :]
        for n in range(len(whole))
        for c in ["", *'"\\\n5,]']
    }
    readable = apply(spark, lambda text: records.json_records(text).isNotNull(), texts)
    assert readable == {text: is_array_of_objects(text) for text in texts}


def is_array_of_objects(text: str) -> bool:
    try:
        parsed = json.loads(text)
    except ValueError:
        return False
    return isinstance(parsed, list) and all(isinstance(item, dict) for item in parsed)
