"""Edge-case test tables for a small monitoring network.

All sites, values and deliberately malformed export lines are synthetic.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hazecast.schema import POLLUTANTS, TABLE_SCHEMAS
from hazecast.sources.tables import DEFAULT_THRESHOLDS

# Daylight saving time starts in Paris the next day, skipping from 02:00 to 03:00.
START_TIME = datetime(2025, 3, 29, 20)

# Site code, site name, latitude and sampling interval.
SITES = [
    ("S1", 'Gare, "Nord"; quai\\1', 48.5, timedelta(minutes=30, microseconds=250_001)),
    ("S2", " Écluse ", 47.0, timedelta(days=1)),
    ("s2", " Écluse ", 0.0, timedelta(days=9)),
    ("S3", 'Gare, "Nord"; quai\\1', 46.0, timedelta(hours=1)),
    ("～", "\U0001f3ed usine", None, timedelta(hours=24)),
    ("\U0001f3ed", "～ deux\nlignes", 45.0, timedelta(days=29)),
    ("S4", "S2", 44.0, timedelta(days=30)),
]
SERIES_LENGTHS = (70, 45, 40, 29, 31, 28, 1)

HEADER = "Date de début;code site;nom site;valeur;unité de mesure;code qualité;Latitude;Longitude"
MALFORMED_LINES = [
    "",
    HEADER,
    "2025/02/30 00:00:00;E1;Pont;1;u;A;1;2",
    "2025/02/01 24:00:00;E1;Pont;1;u;A;1;2",
    "2025/2/1 00:00:00;E1;Pont;1;u;A;1;2",
    "2025/02/01;E1;Pont;1;u;A;1;2",
    "NA;E1;Pont;1;u;A;1;2",
    "2025/02/01 00:00:00;E1;Pont;1,5;u;A;1;2",
    "2025/02/01 00:00:00;E1;Pont;1e3;u;A;1;2",
    "2025/02/01 00:00:00;E1;Pont;1;u;A; 1;2",
    "2025/02/01 00:00:00;E1;Pont;1;u;A;1;.5",
    "2025/02/01 00:00:00;E1;Pont;1;u;A;1",
    "2025/02/01 00:00:00;E1;Pont;1;u;A;1;2;",
    '2025/02/01 00:00:00;E1;Po"nt;1;u;A;1;2',
    '2025/02/01 00:00:00;E1;"Pont;1;u;A;1;2',
    '2025/02/01 00:00:00;E1;"Pont" x;1;u;A;1;2',
]


def write_table(path: Path, table_name: str, records: list[dict]) -> None:
    """Write records to a Parquet file using the schema of ``table_name``."""
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Generate all seven edge-case tables and write them to ``output_dir`` as Parquet."""
    rng = random.Random(seed)
    readings = _readings(rng)
    tables = {
        "readings": readings,
        "reading_revisions": _generate_revisions(rng, readings),
        "export_files": export_files(),
        "observation_archive": _generate_archive_rows(rng),
        "forecast_requests": _generate_forecast_requests(rng),
        "prediction_log": _generate_predictions(rng),
        "thresholds": [
            {"pollutant": pollutant, "threshold": threshold, "unit_measure": unit}
            for pollutant, (threshold, unit) in DEFAULT_THRESHOLDS.items()
        ],
    }
    for name, records in tables.items():
        rng.shuffle(records)
        write_table(output_dir / f"{name}.parquet", name, records)


def _generate_keys(rng: random.Random) -> list[dict]:
    keys = []
    for (code, name, latitude, interval), length in zip(SITES, SERIES_LENGTHS):
        timestamp = START_TIME
        for _ in range(length):
            timestamp += interval * rng.choice([1, 1, 1, 1, 1, 2])
            key = {
                "date_start": timestamp,
                "site_code": code,
                "site_name": name,
                "unit_measure": "µg/m³",
                "code_quality": "A",
                "latitude": latitude,
                "longitude": 2.25,
            }
            if (
                length > 35
                and timestamp > START_TIME + 2 * interval
                and rng.random() < 0.15
            ):
                key[
                    rng.choice(["site_code", "site_name", "unit_measure", "longitude"])
                ] = None
            keys.append(key)
    return keys


def _level(rng: random.Random, pollutant: str) -> float:
    threshold, _ = DEFAULT_THRESHOLDS.get(pollutant, (20.0, ""))
    return rng.choice([threshold, round(rng.uniform(-0.1, 2.5) * threshold, 1)])


def _readings(rng: random.Random) -> list[dict]:
    invalid_overrides = [
        *({"valeur": value} for value in (None, math.nan, math.inf, -math.inf, -999.0)),
        *({"code_quality": code} for code in ("a", "A ", "N", None)),
        {"latitude": math.nan},
        {"unit_measure": "mg/m³"},
    ]
    readings = []
    for key in _generate_keys(rng):
        for pollutant in (*POLLUTANTS, "so2"):
            is_stuck_sensor = key["site_code"] == "S2" and pollutant == "no2"
            reading = {
                **key,
                "pollutant": pollutant,
                "valeur": 40.1 if is_stuck_sensor else _level(rng, pollutant),
                "received_at": key["date_start"]
                + timedelta(hours=rng.choice([1, 48, 49, 900])),
            }
            if rng.random() < 0.1:
                reading |= rng.choice(invalid_overrides)
            readings += [reading] * rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3])
            if rng.random() < 0.08 and not is_stuck_sensor:
                redelivered_at = reading["received_at"] + timedelta(
                    days=rng.choice([0, 100])
                )
                readings.append(
                    {**reading, "received_at": redelivered_at, "valeur": 3.5}
                )
    max_received_at = datetime(2025, 12, 31)
    return [
        {**row, "received_at": min(row["received_at"], max_received_at)}
        for row in readings
    ]


def _generate_revisions(rng: random.Random, readings: list[dict]) -> list[dict]:
    targets = rng.sample([row for row in readings if row["site_code"]], 30)
    targets += [{**row, "site_code": "NEW"} for row in targets[:5]]
    revisions = [
        {
            **rng.choice(targets),
            "revision_id": revision_id,
            "valeur": rng.choice([None, math.nan, 1.0 * revision_id]),
            "code_quality": rng.choice(["A", "R", None]),
            "withdrawn": rng.random() < 0.3,
            "revised_at": START_TIME + timedelta(days=rng.randrange(3)),
        }
        for revision_id in range(90)
    ]
    return revisions + revisions[:10]


def export_files() -> list[dict]:
    """Return an export per pollutant in various CSV dialects, plus some invalid files."""
    valid_lines = [
        '2025/03/30 02:30:00;E1;"Pont; ""Neuf""";12.5;µg/m³;A;48.5;-2.25',
        '"2025-03-30 02:30:00";"E1";"Pont; ""Neuf""";"-3";µg/m³;A;48.50;-2.250',
        '2024/02-29 23:59:59;NA; Quai ;"NaN";"";A;;NA',
        "2025/03/01 00:00:00;E2;a\rb;7;µg/m³;N;1;2",
    ]
    reordered_header = 'note;Longitude;Latitude;"code qualité";unité de mesure;valeur;nom site;code site;'
    files = [
        (
            "pm2_5.csv",
            "\n".join([HEADER, *valid_lines, *MALFORMED_LINES, *valid_lines]) + "\n",
        ),
        ("pm10.csv", "\N{BOM}" + "\r\n".join([HEADER, *valid_lines]) + "\r\n\r\n"),
        (
            "no2.csv",
            f"{reordered_header}Date de début\n;2;1;A;u;9;Pont;E1;2025/02/01 00:00:00",
        ),
        ("o3.csv", "\n".join([HEADER, *valid_lines])),
        ("o3.csv", "\n".join([HEADER, *valid_lines])),
        ("co.csv", "\n".join([HEADER, *valid_lines])),
        ("co.csv", HEADER),
        ("co.csv", ""),
        ("co.csv", "\n".join([f"{HEADER};valeur", *valid_lines])),
        ("co.csv", "\n".join([HEADER.replace("valeur", "Valeur"), *valid_lines])),
        ("CO.csv", "\n".join([HEADER, *valid_lines])),
        ("notes.txt", "rien\nà signaler"),
    ]
    return [
        {
            "file_id": file_id,
            "folder": f"lot {file_id:02d}",
            "file_name": name,
            "file_text": text,
        }
        for file_id, (name, text) in enumerate(files, 1)
    ]


def _generate_archive_rows(rng: random.Random) -> list[dict]:
    rows = []
    for key in _generate_keys(rng):
        row = {**key, **{p: _level(rng, p) for p in POLLUTANTS}, "co": 0.441279}
        rows.append(row)
        if key["site_code"] in ("S1", "S2") and rng.random() < 0.2:
            rows += rng.choice(
                [[row, row], [{**row, "o3": 1.5}], [{**row, "site_name": "Bis"}]]
            )
    return rows


def _generate_forecast_requests(rng: random.Random) -> list[dict]:
    site_names = [*(site[1] for site in SITES), None, "Écluse", "nulle part"]
    dates = [
        None,
        *(date(2024, 11, 30), date(2024, 12, 1), date(2030, 12, 31), date(2031, 1, 1)),
        *(date(2025, 3, 30), date(2025, 3, 31), date(2025, 4, 20), date(2028, 2, 29)),
    ]
    return [
        {
            "request_id": n,
            "site_name": rng.choice(site_names),
            "forecast_date": rng.choice(dates),
        }
        for n in range(200)
    ]


def _generate_predictions(rng: random.Random) -> list[dict]:
    predictions = []
    for prediction_id in range(900):
        run_id = rng.choice([1, 1, 1, 2, 5, 9])
        pollutant = rng.choice(["pm10", "pm10", "co", "so2", "PM10"])
        actual = 0.1 if pollutant == "co" else _level(rng, pollutant)
        predictions.append(
            {
                "prediction_id": prediction_id,
                "run_id": run_id,
                "pollutant": pollutant,
                "date_start": START_TIME + timedelta(days=40 * rng.randrange(12)),
                "site_code": rng.choice(SITES)[0],
                "actual": actual,
                "predicted": actual if run_id == 9 else _level(rng, pollutant),
            }
        )
    return predictions
