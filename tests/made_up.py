"""Small synthetic test datasets with deliberate edge cases and corrupt rows."""

import json
import math
import random

from tests.support import at, fix_row

NAN, INF = float("nan"), float("inf")


def migrant(
    name, days, species="crane", north=0.0, east=0.0, early=0, taxon=None, per_day=1
):
    """Generate slightly noisy GPS fixes for an animal that winters at 20 degrees north and summers at 60."""
    rng = random.Random(f"{species}/{name}")
    rows = []
    for day in days:
        seasonal_factor = (
            max(-0.7, min(0.7, -math.cos(2 * math.pi * (day + early) / 365.25))) / 0.7
        )
        for fix_index in range(per_day):
            fix_time = at(
                "2023-01-01", days=day, hours=24 * (fix_index + rng.random()) / per_day
            )
            lat = round(40 + 20 * seasonal_factor + north + rng.gauss(0, 0.05), 5)
            lon = round(
                (5 * seasonal_factor + east + rng.gauss(0, 0.05) + 180) % 360 - 180, 5
            )
            speed = round(rng.expovariate(3 if abs(seasonal_factor) == 1 else 0.15), 1)
            rows.append(fix_row(name, fix_time, lat, lon, species, speed, taxon))
    return rows


def sample_fixes() -> list[tuple]:
    """Return silver fixes with a densely sampled animal, outliers, a flock and edge-case rows."""
    rows = migrant("dense", range(0, 365, 25), north=0.5, per_day=45)
    for i, name in enumerate(
        ["007", "7", "7 ", "", "Øsa", 'Ada, "ring 1"', "ada", "Ada"]
    ):
        rows += migrant(name, range(i % 3 * 5, 730, 15), north=i / 4, early=i)
    rows += migrant("far stray", range(0, 730, 10), north=-35, east=12)
    rows += migrant("mild stray", range(5, 730, 15), north=12, east=-8)
    rows += migrant("nine fixes", range(0, 90, 10)) + migrant(
        "ten fixes", range(0, 365, 37)
    )
    rows += migrant(None, range(3, 400, 20))

    rows += migrant("7", range(0, 400, 12), species="Crane")
    rows += migrant("lone fix", [40], species=" heron")
    rows += migrant(None, range(12), species="")
    for i in range(3):
        rows += migrant(
            f"g{i}", range(50, 130, 2), "godwit", i - 45, 179, taxon="tarda"
        )

    # A contact chain spanning midnight and the antimeridian: only adjacent animals are in contact.
    for day in range(11):
        for flock_index, lon in enumerate([179.99, 179.997, -179.996, -179.989]):
            fix_time = at("2024-02-22 23:40", days=day, minutes=15 * flock_index)
            rows.append(
                fix_row(f"flock {flock_index}", fix_time, 0.1 + day / 100, lon, "goose")
            )
    positions = [
        (50, 8),
        (50, 8.1),
        (58, 8),
        (50, 8.2),
        (0, 0),
        (95, 8),
        (50, 200),
        (90, 180),
    ]
    rows += [
        fix_row("odd", at(hours=6 * n), *position)
        for n, position in enumerate(positions)
    ]
    return rows + [
        fix_row("odd", at(microseconds=1), 50, 8),
        fix_row("ada", at("2024-12-31"), 21, 8),
    ]


def sample_deliveries() -> list[tuple]:
    """Return feed deliveries with duplicates, corrections, late arrivals and each kind of invalid row."""
    shuffled = migrant("dense", range(800, 806), per_day=30) + migrant(
        "new", range(795, 830, 2)
    )
    random.Random(0).shuffle(shuffled)
    fixes = [row[:6] for row in shuffled]
    fixes += [
        (species, name, fix_time, lat + 30, lon, -1.0)
        for species, name, fix_time, lat, lon, _ in fixes[::9]
    ]
    fixes += [row[:6] for row in migrant("new", range(796, 812, 2))]
    fixes += [
        ("crane", "odd", at(), 50.0, 8.0, None),
        ("crane", "odd", at(hours=6), 50.0, 8.1, 2.0),
        ("crane", "odd", at(days=-20), 49.0, 8.0, NAN),
        ("crane", "odd", at(hours=36), 50.0, 8.0, INF),
        ("Crane", "7", at("2023-06-01"), 1.0, 2.0, 0.0),
        ("kite", "k", at(), 1.0, 2.0, 0.0),
        ("crane", None, at(), 1.0, 2.0, 0.0),
        ("crane", "7", None, NAN, 2.0, 0.0),
        ("crane", "7", at(), 1.0, None, 0.0),
        ("crane", "7", at(), 1.0, -INF, 0.0),
    ]
    rows = [(n, at("2025-03-14", minutes=20 * n), *row) for n, row in enumerate(fixes)]
    return rows + rows[::7] + rows[-3:]


def raw_fixes() -> list[tuple]:
    previous_week = at("2025-03-09")
    morning = at("2025-03-16 01:00")
    evening = at("2025-03-16 23:59")
    records = [
        ("crane", previous_week, "A", "2024-01-07 22:00:00", 10.0, 20.0, "1"),
        ("crane", previous_week, "A", "2024-01-01 00:00:00", 1.0, 2.0, None),
        ("crane", previous_week, None, "2024-01-08 03:00:00", 5.0, 5.0, "3"),
        ("crane", morning, "A", "2024-01-07 22:00:00.000", 10.0, 20.0, "1.5"),
        ("crane", evening, "A", "2024-01-07T23:30:00+01:30", 13.0, 24.0, " 1.2e1 "),
        ("crane", evening, "A", "2024-01-07T22:00:00Z", 11.0, 21.0, "2"),
        ("crane", evening, "A", "2024-01-07 23:00:00", None, 20.0, "1"),
        ("crane", morning, "A", "2024-01-07 23:00:00", 13.0, 24.0, "-1"),
        ("crane", morning, "a", "2024-01-07 23:00:00", 99.0, 400.0, "NaN"),
        ("crane", morning, "odd", "2024-01-01 00:00:00.000001", 50.0, 8.5, "0"),
        ("crane", morning, "B", "2024-02-30 00:00:00", 1.0, 1.0, "1"),
        ("crane", morning, "B", "2024-02-03", 1.0, 1.0, "1"),
        ("crane", morning, "B", None, NAN, 1.0, "1"),
        ("crane", morning, "B", "2024-02-03 00:00:00", 1.0, INF, "1"),
        ("crane", morning, None, "2024-01-08 03:00:00", 5.0, 5.0, "3 m/s"),
        ("crane", morning, None, "2024-01-08 03:00:00", 5.0, 5.0, "3"),
        ("godwit", previous_week, "g0", "2024-01-08 03:00:00", 5.0, 5.0, "3"),
        ("godwit", morning, "g0", "no clock", 5.0, 5.0, "3"),
        ("007", previous_week, "x", "2024-01-08 03:00:00", 0.0, 0.0, "1e999"),
    ]
    return [
        (n, species, landed_at, 1, *rest, None, None)
        for n, (species, landed_at, *rest) in enumerate(records)
    ]


def raw_record(name, timestamp, lat=1.5, lon=2.5, **extra_fields) -> dict:
    base_fields = {"timestamp": timestamp, "location_lat": lat, "location_long": lon}
    return {"individual_local_identifier": name, **base_fields, **extra_fields}


def bronze_objects() -> list[tuple]:
    noon = "2024-05-01 12:00:00"
    night = "2024-05-01T23:00:00Z"
    payloads = {
        "crane/2025/03/23/raw_010000.json": [
            raw_record("007", noon),
            raw_record("old", noon),
        ],
        "crane/2025/03/30/raw_010000_9.json": [
            raw_record("007", noon, 9, ground_speed=" 1e1 ", tag=None),
            raw_record("007", noon, 8),
            raw_record('Ø "x"', night, " 3.5 ", ground_speed=-1),
        ],
        "crane/2025/03/30/raw_010000_10.json": [raw_record("007", noon, 10)],
        "crane/2025/03/30/raw_000000.json": [
            raw_record(None, noon, **{"ground-speed": 4, "taxon": "grus"}),
            raw_record("b", "junk"),
            raw_record("b", noon, None),
        ],
        "Crane/2025/03/31/raw_010000.json": [raw_record("7", noon), {}],
        "goose/2025/03/30/raw_010000.json": [],
        "godwit/2025/03/30/raw_010000_0.json": [raw_record("g0", noon)],
        "godwit/2025/03/30/raw_010000_1.json": [raw_record("g0", night), 5],
        "red kite+/2025/03/30/raw_010000.json": [raw_record("k", noon)],
        "red kite+/2025/03/30/raw_020000.json": raw_record("k", night),
        "red kite+/2025/03/30/raw_030000.json": [None],
    }
    valid_json = json.dumps([raw_record("cut", noon), raw_record("cut", night)])
    return [(key, json.dumps(value)) for key, value in payloads.items()] + [
        ("crane/2025/03/23/raw_020000.json", valid_json[:-20]),
        ("crane/2025/03/23/raw_030000.json", valid_json + " junk"),
        ("tern/2025/03/23/raw_040000.json", ""),
    ]


CATALOG = [
    ("crane", "api"),
    ("heron", "api"),
    ("plover", "api"),
    ("godwit", "csv"),
    ("goose", "csv"),
    ("tern", "csv"),
    ("swan", "csv"),
]
ROSTERS = [
    (1, "crane", ["007", "7", "7", None, "silent", "gone", "empty"]),
    (2, "crane", ["007"]),
    (3, "crane", None),
    (4, "heron", ["fine", "forbidden"]),
    (5, "plover", []),
    (6, "kite", ["k"]),
]


def api_responses() -> list[tuple]:
    header = "timestamp,location_lat,location_long,ground_speed"
    standard_csv = f"{header}\n2024-05-01 12:00:00,1.5,2.5,0\n\n2024-05-02 12:00:00,2,3, 4 ,surplus\n"
    reordered_csv = (
        "comments,individual_local_identifier,location_long,location_lat,timestamp\r\n"
        '"two\r\nlines, ""quoted""",wrong,7,8,2024-05-01 12:00:00\r\n'
        ",wrong,NaN,,junk\r\n"
        "cut"
    )
    responses = [
        (1, "007", 503, ""),
        (1, "007", 200, standard_csv),
        (2, "007", 200, reordered_csv),
        (1, "7", 200, reordered_csv),
        (1, "gone", 200, standard_csv),
        (1, "gone", 500, "<html>no data</html>"),
        (1, "empty", 200, header),
        (1, "unlisted", 403, "<html>no</html>"),
        (4, "fine", 200, standard_csv),
        (4, "forbidden", 403, "<html>no</html>"),
        (6, "k", 200, standard_csv),
    ]
    return [
        (n, *response[:2], at(minutes=n), *response[2:])
        for n, response in enumerate(responses)
    ]


def export_lines() -> list[tuple]:
    header = (
        "timestamp,location-lat,location-long,individual-local-identifier,ground-speed"
    )
    data_lines = [
        f"{fix_time:%Y-%m-%d %H:%M:%S},{lat},{lon},{name},1"
        for n in range(8)
        for _, name, fix_time, lat, lon, *_ in migrant(
            f"0{n}", range(12), north=30 * (n == 7)
        )
    ]
    alternate_schema_lines = [
        "individual-local-identifier,individual-taxon-canonical-name,location_long,location_lat,"
        "timestamp,ground_speed",
        '"Ada, ""ring 1""",tarda,200,95,2024-05-01 12:00:00,"1,5"',
        "",
        "x ,,1,2",
        "x,,1",
        "x,,1,inf,2024-05-01 12:00:00,1",
    ]
    files = [
        ("godwit", 1, [header, *data_lines]),
        ("godwit", 1, alternate_schema_lines),
        ("goose", 1, [header, data_lines[0]]),
        ("goose", 2, data_lines[:2]),
        ("tern", 1, ["timestamp,location-lat", "2024-05-01 12:00:00,1"]),
        ("swan", 1, [header]),
        ("crane", 1, [header, data_lines[0]]),
    ]
    return [
        (export_id, line_no, species, text)
        for export_id, (species, first_line_no, lines) in enumerate(files)
        for line_no, text in enumerate(lines, first_line_no)
    ]


def scoring_runs() -> list[tuple]:
    random_choice = random.Random(0).choice
    runs = [
        (
            f"run {n}",
            "weekly",
            n // 2,
            random_choice(["FINISHED"] * 5 + ["FAILED"]),
            random_choice([0.0, 0.1, 0.2]),
        )
        for n in range(150)
    ]
    runs += [
        ("a", "boundary", 0, "FINISHED", 0.05),
        ("b", "tie", 0, "FINISHED", 0.051),
        ("B", "tie", 0, "FINISHED", 0.0),
        ("c", "nobody", 0, "FINISHED", NAN),
        ("d", "Weekly", 0, "FINISHED", 0.5),
        ("e", "Weekly", 1, "RUNNING", None),
    ]
    return [
        (
            run_id,
            name,
            at(days=day),
            status,
            30,
            2.0,
            1.0,
            1.0,
            3.0,
            rate,
            20,
            2 if rate else None,
        )
        for run_id, name, day, status, rate in runs
    ]


def edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "species_catalog": CATALOG,
        "study_rosters": ROSTERS,
        "api_responses": api_responses(),
        "export_lines": export_lines(),
        "bronze_objects": bronze_objects(),
        "raw_fixes": raw_fixes(),
        "silver_fixes": sample_fixes(),
        "fix_feed": sample_deliveries(),
        "scoring_runs": scoring_runs(),
    }
