"""A small synthetic station network covering the edge cases that the table schemas allow.

All names, remarks and malformed records are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from seriesprep.sources.tables import schema_of
from seriesprep.weather import MEASUREMENTS

HOT = 1
PLAIN = 2
STUCK = 3
DRY = 4
NO_GAUGE = 5
NEVER_COMPLETE = 6
UNLISTED = -7
JUST_TOO_SHORT = 41
JUST_LONG_ENOUGH = 42
SINGLE_ROW = 43
NEWCOMER = 44

_BASELINE_VALUES = dict(
    zip(MEASUREMENTS, (15, 740, 760, 70, 5, 16, 10, 22, 0, 12, 180, 30, 9), strict=True)
)
_BAD_DATES = (
    None,
    "",
    "  ",
    "2023-02-30",
    "2023-11-01 24:00:00",
    "2023/11/01",
    "2023-1-1",
    "n/a",
)
_REMARKS = (
    None,
    "",
    " padded ",
    'a "fog", twice',
    "two\nlines",
    "end\r\n",
    "薄雾\\",
    "#" * 12000,
)
_CSV_CONTENTS = (
    None,
    "",
    "\n\r\n",
    "date,T\n",
    "\ufeffDATE, t ,prcp,T\r\n2023-01-01, 1.5 ,0,9\r\n\r\n2023-01-02 06:00:00,-2e1,NA,9\r\n",
    'date,note,prcp\n"2023-01-01","a, ""b""",.5\n 2023-01-02 , " c " ,"7"\n2023-01-02,,+3.',
    ",date,U,snow\n0,2023-01-01,50,\n1,2023-01-02,wet,\n2,,60,1\n3,2023-01-04\n4,2023-01-05,NaN,2",
    "date,T\n2023-01-01,1\n2023-01-02,2,3\n",
    "date,T\n2023-01-01,1\n2023-02-30,2\n   \n",
    "time,tavg\n2023-01-01,1\n",
    "date,T,U\n2023-01-01,,\n2023-01-02,,\n2023-01-03,3,\n2023-01-04,4,4\n2023-01-05,5,5\n",
)


def write_table(
    folder: Path, table_name: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write rows to Parquet using the table's schema; missing columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(schema_of(table_name)))
    pq.write_table(arrow_table, folder / f"{file_name or table_name}.parquet")


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    observations = _make_observations(rng)
    return {
        "observations": observations,
        "obs_revisions": _make_revisions(rng, observations),
        "live_readings": _make_live_readings(rng),
        "station_reports": _make_source_rows(rng, "date_text"),
        "daily_summaries": _add_row_ids(
            _make_source_rows(rng, "time_text"), "summary_id"
        ),
        "csv_uploads": _make_uploads(),
        "stations": _make_stations(),
        "site_requests": _make_requests(),
        "events": _make_events(rng),
    }


def _add_row_ids(rows: list[dict], id_column: str) -> list[dict]:
    return [row | {id_column: row_id} for row_id, row in enumerate(rows, start=1)]


def _make_measurements(rng: random.Random) -> dict:
    values = {
        name: round(rng.gauss(baseline, 3), 1)
        for name, baseline in _BASELINE_VALUES.items()
    }
    values["prcp"] = rng.choice((0.0, 0.0, 0.0, round(rng.expovariate(0.08), 1), 10.0))
    for name in MEASUREMENTS:
        if rng.random() < (0.8 if name == "snow" else 0.04):
            invalid_value = -1.0 if name == "prcp" else 999.9
            values[name] = rng.choice((None, None, math.nan, invalid_value))
    return values


def _make_observations(rng: random.Random) -> list[dict]:
    rows = []

    def add_rows(
        station_id: int,
        n_rows: int,
        interval: timedelta = timedelta(days=1),
        **overrides,
    ) -> None:
        times = (datetime(2023, 11, 20) - i * interval for i in range(n_rows))
        rows.extend(
            {"station_id": station_id, "obs_time": t}
            | _make_measurements(rng)
            | overrides
            for t in times
        )

    add_rows(HOT, 200, timedelta(hours=7, microseconds=1))
    add_rows(HOT, 100, timedelta(0))
    add_rows(PLAIN, 120)
    add_rows(PLAIN, 8, timedelta(days=365))
    add_rows(PLAIN, 6, t=88.8)
    add_rows(STUCK, 70, u=55.0)
    add_rows(DRY, 60, timedelta(days=3), prcp=0.0)
    add_rows(NO_GAUGE, 45, prcp=None)
    add_rows(NEVER_COMPLETE, 25, t=None)
    add_rows(NEVER_COMPLETE, 25, u=math.nan)
    add_rows(UNLISTED, 50, wspd=None)
    add_rows(JUST_TOO_SHORT, 41)
    add_rows(JUST_LONG_ENOUGH, 42)
    add_rows(SINGLE_ROW, 1)
    rng.shuffle(rows)
    return _add_row_ids(rows, "obs_id")


def _make_revisions(rng: random.Random, observations: list[dict]) -> list[dict]:
    keys = [(row["station_id"], row["obs_time"]) for row in observations[:12]] * 2
    keys += [
        (None, datetime(2023, 1, 1)),
        (PLAIN, None),
        (NEWCOMER, datetime(1999, 2, 3)),
    ]
    rows = [
        _make_measurements(rng)
        | {
            "station_id": station_id,
            "obs_time": obs_time,
            "withdrawn": rng.choice((True, False, None)),
        }
        | {"revised_at": datetime(2024, 1, rng.randint(1, 2))}
        for station_id, obs_time in keys
    ]
    tombstone = {
        "station_id": SINGLE_ROW,
        "obs_time": datetime(2023, 11, 20),
        "withdrawn": True,
    }
    rows = _add_row_ids(
        [*rows, tombstone | {"revised_at": datetime(2024, 2, 1)}], "revision_id"
    )
    return rows + rows[:3]


def _make_live_readings(rng: random.Random) -> list[dict]:
    rows = []
    for station_id, hours in (
        (HOT, 3),
        (PLAIN, 24),
        (STUCK, 24),
        (NO_GAUGE, 24),
        (NEWCOMER, 24),
    ):
        for step in range(40 * 24 // hours // (3 if station_id == HOT else 1)):
            obs_time = datetime(2024, 11, 1) + timedelta(
                hours=hours * (step - (step % 9 == 1))
            )
            delay = timedelta(hours=rng.choice((1, 1, 1, 1, 30, 60, 72, 73, 400, -5)))
            metadata = {
                "station_id": station_id,
                "obs_time": obs_time,
                "received_at": obs_time + delay,
            }
            rows.append(metadata | _make_measurements(rng))
    rows[5]["station_id"] = rows[6]["obs_time"] = None
    rows[7]["obs_time"] = datetime(2099, 1, 1)
    rng.shuffle(rows)
    rows = _add_row_ids(rows, "message_id")
    return rows + rows[::7]


def _make_source_rows(rng: random.Random, text_column: str) -> list[dict]:
    rows = []
    for station_id in (HOT, HOT, PLAIN, STUCK, DRY, UNLISTED, None):
        for day in range(50 if station_id in (HOT, PLAIN) else 6):
            obs_time = datetime(2023, 11, 1, rng.choice((0,) * 15 + (8,))) + timedelta(
                days=day
            )
            text = rng.choice(
                (
                    str(obs_time),
                    f" {obs_time}  ",
                    str(obs_time).removesuffix(" 00:00:00"),
                )
            )
            rows.append(
                _make_measurements(rng)
                | {
                    "station_id": station_id,
                    text_column: text,
                    "remark": rng.choice(_REMARKS),
                }
                | {
                    "received_at": obs_time
                    + timedelta(hours=rng.choice((24, 24, 100, 168, 169, -900)))
                }
            )
    rows += [rows[0] | {text_column: text} for text in _BAD_DATES]
    return rows + rows[:4]


def _make_uploads() -> list[dict]:
    files = [
        {
            "station_id": station_id,
            "csv_text": text,
            "received_at": datetime(2024, 1, 1 + i % 3),
        }
        for station_id in (PLAIN, PLAIN, None)
        for i, text in enumerate(_CSV_CONTENTS)
    ]
    return _add_row_ids(
        [file | {"file_name": "export.csv"} for file in files], "file_id"
    )


def _make_stations() -> list[dict]:
    columns = ("station_id", "station_name", "region_code", "lat", "lon", "alt")
    rows = [
        (HOT, ' Mast, "old"\n', "north", 50.0, 179.95, 10.0),
        (PLAIN, None, "north", 89.95, 10.0, None),
        (STUCK, "Weir", "north ", 10.0, 10.0, 499.9),
        (DRY, "Weir", None, 10.0, 10.0, math.nan),
        (NO_GAUGE, "丘", "south", None, 3.0, -5.0),
        (NEVER_COMPLETE, "", "north", 10.01, 10.0, 500.0),
    ]
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _make_requests() -> list[dict]:
    columns = ("lat", "lon", "alt", "start_day", "end_day")
    rows = [
        (50.0, -179.95, 360.0, None, None),
        (50.0, -179.95, 360.1, None, None),
        (89.95, -170.0, 3000.0, date(2023, 11, 5), date(2023, 11, 9)),
        (10.01, 10.0, None, date(2023, 11, 9), date(2023, 11, 5)),
        (10.01, 10.0, 0.0, None, date(2023, 11, 3)),
        (10.01, 10.0, 0.0, None, date(2023, 11, 3)),
        (10.4, 10.0, None, None, None),
        (90.05, 10.0, None, None, None),
        (None, math.nan, None, None, None),
    ]
    return _add_row_ids(
        [dict(zip(columns, row, strict=True)) for row in rows], "request_id"
    )


def _make_events(rng: random.Random) -> list[dict]:
    rows = [
        {
            "event_id": None if i % 40 == 0 else i // 2,
            "ts": (
                None if i % 55 == 0 else datetime(2024, 1, 1) + timedelta(hours=i // 3)
            ),
            "value": {7: None, 99: math.nan}.get(i, rng.expovariate(0.1)),
        }
        for i in range(200)
    ]
    return rows + [rows[150]] * 100
