"""Small synthetic input tables with ties, skewed keys and deliberately malformed text."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from flightlens.columns import DELAY_COLUMNS, WEATHER_MEASURES
from flightlens.sources.tables import FLIGHT_HEADERS, SCHEMAS

AIRPORT_CODES = ["HUB"] * 6 + [
    "hub",
    "HUB ",
    "A",
    "A_B",
    "B_C",
    "C",
    "007",
    "É/x=%41",
    "\U0001f6eb",
    "Ａ",
    " ",
    'q"c,',
]
FLIGHT_DATES = [
    date(2019, 12, 31),
    date(2020, 2, 29),
    date(2020, 7, 4),
    date(2020, 10, 31),
    date(2020, 12, 31),
]
FLIGHT_DATES += [day + timedelta(1) for day in FLIGHT_DATES]
MALFORMED_VALUES = [
    None,
    "",
    "NA",
    "<NA>",
    "None",
    " ",
    "12d",
    "1e999",
    "Infinity",
    "0x10",
    "3,5",
    "\t7",
    "٣",
    "2020-02-30",
]
MINUTE_VALUES = ["0.00"] * 5 + [
    "-0",
    "15",
    "15.01",
    " 16 ",
    "+16",
    "1.2e2",
    "-17",
    ".5",
    "45.",
    "1e6",
]
HHMM_VALUES = [
    "0",
    "0530",
    "530.0",
    "530",
    "1200",
    "1259.5",
    "2359",
    "2400",
    "2401",
    "-1",
]
FLAG_VALUES = ["0.00"] * 30 + ["1.00", "0.9", "-1", "200"]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)

    def sample_value(values):
        return rng.choice(MALFORMED_VALUES if rng.random() < 0.05 else values)

    def sample_date_string():
        day = rng.choice(FLIGHT_DATES)
        return sample_value(
            [
                f"{day}",
                f"{day} 00:00:00",
                f"{day.month}/{day.day}/{day.year} 12:00:00 AM",
            ]
        )

    def sample_timestamp():
        return datetime(2020, 11, 1) + rng.choice([-1, 0, 1]) * timedelta(
            seconds=rng.choice([1, 3_000_000])
        )

    def make_flight():
        return {
            "flight_date": sample_date_string(),
            **{
                name: sample_value(AIRPORT_CODES)
                for name in (
                    "airline",
                    "tail_number",
                    "origin",
                    "dest",
                    "origin_city_name",
                )
            },
            **{
                name: sample_value(MINUTE_VALUES)
                for name in (*DELAY_COLUMNS, "quarter", "month", "day_of_month")
            },
            **{
                name: sample_value(HHMM_VALUES)
                for name in ("crs_dep_time", "crs_arr_time")
            },
            **{name: sample_value(FLAG_VALUES) for name in ("cancelled", "diverted")},
        }

    def make_reading():
        measures = {
            name: rng.choice([None, math.nan, -math.inf, 0.0, 0.1, 7.25, -3.0])
            for name in WEATHER_MEASURES
        }
        return {
            "station_id": rng.choice([None, *"0123"]),
            "time": rng.choice([None, *FLIGHT_DATES]),
            **measures,
        }

    def make_feed_row():
        measures = {
            name: sample_value(MINUTE_VALUES)
            for name in ("tavg", "tmin", "tmax", "prcp", "wd", "wsp", "gust", "pres")
        }
        return {
            "station": sample_value(AIRPORT_CODES),
            "time": sample_date_string(),
            "snow": sample_value([None] * 12 + ["2"]),
            **measures,
        }

    def make_extract_lines(path):
        headers = rng.sample(list(FLIGHT_HEADERS), len(FLIGHT_HEADERS) - 2)
        lines = ["", "\ufeff" + ",".join(headers)]
        for record in (make_flight() for _ in range(30)):
            values = [
                record.get(FLIGHT_HEADERS[header]) or "" for header in headers
            ] + ["surplus"]
            quoted = [
                '"' + value.replace('"', '""') + '"' if "," in value else value
                for value in values
            ]
            lines.append(
                ",".join(quoted[: len(headers) + rng.choice([0, 0, 0, 1, -5])])
            )
        return [
            {"file_path": path, "line_no": n, "line_text": line}
            for n, line in enumerate(lines, 1)
        ]

    def sample_coordinates():
        return {
            "lat": rng.choice([-90, 0, 0.5, 40, 89.9]),
            "lon": rng.choice([-180, -1, 0, 1, 179.5, 180]),
        }

    tied_scores = [None, math.nan, -1.0, 1.5, 0.0, 0.35, 0.5, 0.5, 1.0]
    flight_ids_by_model = {
        "tied": range(-5, 900),
        "Tied": range(30),
        "smooth": range(900),
        "lone": range(3),
    }
    scores = [
        {
            "flight_id": flight_id,
            "model": model,
            "split": "test" if flight_id % 7 else "train",
            "score": rng.random() if model == "smooth" else rng.choice(tied_scores),
            "scored_at": sample_timestamp(),
        }
        for model, flight_ids in flight_ids_by_model.items()
        for flight_id in flight_ids
    ]
    plans = [
        {
            "plan_id": plan_id,
            **make_flight(),
            "dest": sample_value([*AIRPORT_CODES, "NEW"]),
        }
        for plan_id in range(60)
    ]
    return {
        "flights_raw": [
            {"flight_id": n, "loaded_at": sample_timestamp(), **make_flight()}
            for n in rng.sample(range(900), 900)
        ],
        "extract_lines": [
            line
            for path in ("a.csv", "x y/b.csv", "x y/c.csv", "d.txt")
            for line in make_extract_lines(path)
        ],
        "planned_flights": plans + plans[:20],
        "score_log": scores + rng.choices(scores, k=200),
        "airports": [
            {"code": code, **sample_coordinates()}
            for code in sorted({*AIRPORT_CODES, "NA"})
        ],
        "stations": [
            {"station_id": station_id, **sample_coordinates()} for station_id in "01245"
        ]
        + [{"station_id": "3", "lat": -999}],
        "station_daily": [
            {"obs_id": n, "loaded_at": sample_timestamp(), **make_reading()}
            for n in range(120)
        ],
        "weather_feed": [
            {"feed_id": n, "loaded_at": sample_timestamp(), **make_feed_row()}
            for n in range(150)
        ],
    }


def write_tables(tables: dict[str, list[dict]], data_dir: Path) -> Path:
    """Write each table as a Parquet file in ``data_dir`` and return the directory."""
    for name, records in tables.items():
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )
    return data_dir
