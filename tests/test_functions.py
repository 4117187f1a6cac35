import csv
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from doorstep import schemas
from doorstep.functions import numbers, text, times
from doorstep.functions.geo import great_circle_km, restaurant_id_at
from doorstep.functions.trips import rule_of_thumb_minutes, trip_measures
from tests.brute_force import distance_km
from tests.building import NAN, at, make_df, make_raw_order
from tests.comparing import records


def evaluate(spark, function, data_type, inputs):
    """Apply a column function to each input, which is a value or a tuple of arguments."""
    arg_tuples = [value if isinstance(value, tuple) else (value,) for value in inputs]
    columns = [f"argument_{position}" for position in range(len(arg_tuples[0]))]
    schema = schemas.schema(**dict.fromkeys(columns, data_type))
    df = make_df(
        spark, schema, [dict(zip(columns, args, strict=True)) for args in arg_tuples]
    )
    return [
        row["out"]
        for row in records(df.select(function(*map(F.col, columns)).alias("out")))
    ]


def test_great_circle_distance_matches_reference(spark):
    rng = Random(1)
    trips = [
        tuple(rng.uniform(-limit, limit) for limit in (90, 180) * 2) for _ in range(200)
    ]
    trips += [
        (4.0, 61.0, 4.0, 61.0),
        (10.3, 20.7, -10.3, -159.3),
        (0.0, 179.99, 0.0, -179.99),
    ]
    expected = [distance_km(trip[:2], trip[2:]) for trip in trips]
    assert evaluate(spark, great_circle_km, schemas.DOUBLE, trips) == pytest.approx(
        expected
    )


def test_distance_is_null_when_any_coordinate_is_missing(spark):
    trips = [(None, 1.0, 2.0, 3.0), (0.0, 1.0, 2.0, NAN)]
    assert evaluate(spark, great_circle_km, schemas.DOUBLE, trips) == [None, None]


def test_restaurant_id_rounds_exact_binary_value(spark):
    latitudes = [thousandths / 1000 for thousandths in range(-2995, 3000, 10)]
    latitudes += [10.125, -0.001, -0.0, 179.999, 1234.5, 1e-9]

    def format_coordinate(value: float) -> str:
        return f"{value:.2f}".replace(".", "p").replace("-", "m")

    ids = evaluate(
        spark, restaurant_id_at, schemas.DOUBLE, [(lat, 61.0) for lat in latitudes]
    )
    assert ids == [f"REST_{format_coordinate(lat)}_61p00" for lat in latitudes]


def test_restaurant_id_formats_missing_coordinates_as_nan(spark):
    assert evaluate(spark, restaurant_id_at, schemas.DOUBLE, [(None, NAN)]) == [
        "REST_nan_nan"
    ]


@pytest.mark.parametrize(
    ("parser", "good", "bad"),
    [
        (
            text.parse_number,
            {" 4 ": 4.0, "+4.": 4.0, "-.5": -0.5, "4E2": 400.0},
            ["4,5", "4d", "NaN", "Infinity", "1e999", "0x4", "."],
        ),
        (text.parse_whole_int, {"29.0": 29, "2e1": 20}, ["27.5", "2147483648"]),
        (text.parse_truncated_int, {"27.9": 27, "-27.9": -27}, ["3000000000", "NaN"]),
        (
            text.parse_date,
            {" 2024-02-29 ": date(2024, 2, 29)},
            ["2025-02-29", "2025-3-9", "09/03/2025", "2025-03-09 12:00:00"],
        ),
        (
            text.parse_timestamp,
            {"2025-03-09 02:30:00.25": datetime(2025, 3, 9, 2, 30, 0, 250_000)},
            ["2025-03-09", "2025-03-09 24:00:00", "2025-03-09T02:30:00+01:00"],
        ),
        (
            text.parse_iso_seconds,
            {"2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30)},
            ["2025-03-09 02:30:00", "2025-03-09T02:30:60", "2025-03-09T02:30:00\n"],
        ),
    ],
)
def test_parsers_accept_valid_input_and_return_null_otherwise(spark, parser, good, bad):
    expected = good | dict.fromkeys([*bad, "", " ", None])
    assert evaluate(spark, parser, schemas.TEXT, list(expected)) == list(
        expected.values()
    )


def test_csv_cells_matches_stdlib_reader(spark):
    rng = Random(2)
    lines = [
        "".join(rng.choices('ab ,,""\\', k=rng.randint(1, 12))) for _ in range(2000)
    ]
    lines.append('"' + 'x""' * 20_000 + '",end')
    expected = [next(csv.reader([line])) for line in lines]
    assert evaluate(spark, text.csv_cells, schemas.TEXT, lines) == expected


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.utc_date, datetime.date),
        (times.utc_hour, lambda ts: ts.hour),
        (times.utc_weekday, lambda ts: f"{ts:%A}"),
        (times.iso_seconds, lambda ts: ts.isoformat("T", "seconds")),
    ],
)
def test_datetime_functions_ignore_session_time_zone(spark, function, expected):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
    ]
    assert evaluate(spark, function, schemas.TIMESTAMP, timestamps) == list(
        map(expected, timestamps)
    )


def test_order_is_late_from_one_full_second_past_threshold(spark):
    orders = [
        make_raw_order("A", time_delivered=at(60 + seconds / 60))
        for seconds in (0, 0.9, 1)
    ]
    rows = records(
        make_df(spark, schemas.RAW_ORDER, orders).withColumns(trip_measures())
    )
    assert [row["is_late"] for row in rows] == [False, False, True]


def test_heuristic_eta_is_at_least_handover_time(spark):
    minutes = evaluate(
        spark, rule_of_thumb_minutes, schemas.DOUBLE, [18.0, 0.0, -3.0, None]
    )
    assert minutes == [65.0, 5.0, 5.0, None]


def test_rounds_half_away_from_zero(spark):
    means = [20.05, -20.05, 20.05 - 1e-12, 20.0499]
    rounded = evaluate(spark, numbers.round_to_tenth, schemas.DOUBLE, means)
    assert rounded == [20.1, -20.1, 20.1, 20.0]
    assert evaluate(
        spark, numbers.percent_to_tenth, schemas.LONG, [(1, 16), (2, 3)]
    ) == [6.3, 66.7]
