"""Test filtering, alignment and imputation of readings."""

import math
from collections import Counter
from itertools import product

import pytest

from hazecast.operators.alignment import align_pollutants
from hazecast.operators.labels import decode_labels, encode_labels, fit_labels
from hazecast.operators.readings import filter_accepted_readings
from hazecast.schema import KEYS
from tests.rows import collect_column, make_observation, make_reading, table


def aligned(spark, records, keys=KEYS):
    return align_pollutants(
        filter_accepted_readings(table(spark, "readings", records)), keys
    )


def test_accepts_only_quality_a_readings_of_supported_pollutants(spark):
    quality_codes = ["A", "a", "A ", "N", None]
    records = [
        make_reading("o3", -999.0, code_quality=code) for code in quality_codes
    ] + [make_reading("so2", 1.0)]
    assert collect_column(
        filter_accepted_readings(table(spark, "readings", records)), "valeur"
    ) == [-999.0]


def test_duplicate_join_keys_produce_cartesian_product(spark, either_size):
    pm10 = [1.0, 1.0]
    no2 = [2.0, None, 3.0]
    o3 = [float(n % 20) for n in range(40)]
    records = [
        make_reading(pollutant, value, latitude=None)
        for pollutant, values in {"pm10": pm10, "no2": no2, "o3": o3}.items()
        for value in values
    ]
    rows = aligned(spark, records).select("pm10", "no2", "o3", "co").collect()
    assert Counter(map(tuple, rows)) == Counter(product(pm10, no2, o3, [None]))


def test_null_and_non_finite_join_keys_match(spark):
    records = [
        make_reading("o3", 1.0, latitude=None),
        make_reading("no2", 2.0, latitude=math.inf),
    ]
    assert aligned(spark, records).select("latitude", "no2", "o3").collect() == [
        (None, 2.0, 1.0)
    ]


def test_positive_and_negative_zero_join_keys_match(spark, either_size):
    records = [make_reading("o3", 1.0, longitude=zero) for zero in (0.0, -0.0) * 5]
    aligned_df = aligned(spark, [*records, make_reading("no2", 2.0, longitude=-0.0)])
    assert aligned_df.select("no2", "o3").collect() == [(2.0, 1.0)] * 10


def test_different_units_separate_rows_only_when_in_join_key(spark):
    records = [make_reading("co", 1.0, unit_measure="mg/m³"), make_reading("no2", 2.0)]
    assert aligned(spark, records).count() == 2
    assert aligned(spark, records, ["date_start", "site_code"]).count() == 1


def test_label_encoding_uses_code_point_order_and_round_trips(spark):
    names = ["b", "Évry", "Z", None, "A", "\U0001f3ed", "～"]
    records = [
        make_observation(1.0, hour, site_name=name) for hour, name in enumerate(names)
    ]
    observations_df = table(spark, "observation_archive", records)
    mappings = [fit_labels(observations_df, "site_name")]
    encoded_df = encode_labels(observations_df, mappings)
    assert collect_column(encoded_df, "site_name_id", "date_start") == [
        2,
        3,
        1,
        None,
        0,
        5,
        4,
    ]
    assert (
        collect_column(decode_labels(encoded_df, mappings), "site_name", "date_start")
        == names
    )
