"""Small input tables full of edge cases. All rows are synthetic, and many are deliberately malformed."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainlane.sources.tables import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

STATIONS = [
    ("A1", "Alder", "AA", 40.0, -100.0),
    ("A0", "Alder", "AA", 40.0, -100.0),
    ("_b 2", 'Birch, "Old"', "BB", 89.9, 10.0),
    ("C/3%20+*", "Cedar\r\nFalls", "CC", -10.0, 179.9),
    (".Ñ:4", "Peña 🌧", "AA", None, 5.0),
    ("", "", "", 95.0, 5.0),
    ("F6", "007", "BB", 0.0, 0.0),
]
PLACES = [station[1:3] for station in STATIONS] + [
    ("Alder", "BB"),
    ("Alder", "ZZ"),
    ("Alder ", "AA"),
    ("ALDER", "aa"),
    ("Far\\", "CC"),
    (None, "AA"),
    ("Alder", None),
]
DAYS = [
    start_date + timedelta(days=offset)
    for start_date in (
        date(2015, 12, 28),
        date(2016, 3, 10),
        date(2018, 7, 1),
        date(2021, 11, 4),
        date(2021, 12, 26),
    )
    for offset in range(9)
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2016",
    "2016-03",
    "0000-01-01 00:00:00",
    "2016-02-30 10:00:00",
    "2016-03-11 24:00:00",
    "2016-03-11 10:00:60",
    "2016-03-11 10:00",
    "2016-03-11 1:00:00",
    "2016-03-11 10:00:00Z",
    "2016-03-11 10:00:00\n",
    "2016-03-11 10:00:00.",
    "2016-3-9",
    "  2021-11-7 01:30:00 ",
    "2016-03-13T02:30:00",
    "2021-12-31 23:59:59.999999999",
    "1500-03-01 00:00:00",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    'a,"b"',
    "back\\",
    '\\"',
    '"',
    "one\ntwo",
    "one\r\ntwo\r",
    "#note",
    "null",
    "é" * 5000,
]


def page(
    mean="70",
    high=("80", "78", "95"),
    low=("60", "59", "40"),
    rain=("T", "0.10", "2.50"),
    years=(1990, 1950),
):
    """Build an HTML weather page with the given actual, average and record values between two decoy tables."""

    def render_cells(values, year=None):
        spans = [
            f'<span class="wx-value">{value}</span><span class="wx-value-unit">&nbsp;u</span>'
            for value in values
        ]
        spans[-1] += "" if year is None else f"\n({year})"
        return "".join(f"<td>{span}</td>" for span in spans)

    decoy_table = f"<table><tr>{render_cells(['1', '2'], 1900)}</tr></table>"
    return f"""<html><body>{decoy_table}<table id="historyTable">
<tr><td>Temperature</td><td></td></tr>
<tr><td>Mean</td>{render_cells([mean, "69"])}<td></td></tr>
<tr><td>Max</td>{render_cells(high, years[0])}</tr>
<tr><td>Min</td>{render_cells(low, years[1])}</tr>
<tr><td>Unused</td>{render_cells(["55"])}</tr>
<tr><td>Rain</td>{render_cells(rain)}</tr>
</table>{decoy_table}</body></html>"""


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    """Write all input tables to a directory and return its path."""
    rng = random.Random(7)
    tables = {
        "accidents": _make_accident_rows(rng),
        "stations": STATIONS,
        "station_weather": _make_station_weather_rows(rng),
        "station_pages": _make_station_page_rows(rng),
        "holidays": _make_holiday_rows(),
        "demographics": _make_demographic_rows(rng),
        "risk_forecasts": _make_risk_forecast_rows(rng),
    }
    return write_tables(output_dir, **({} if empty else tables))


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the given rows as input tables. Omitted tables are empty, and short rows are padded with nulls."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _make_accident_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(1200):
        started_at = datetime.fromisoformat(str(rng.choice(DAYS))) + timedelta(
            minutes=rng.randrange(1440)
        )
        raw_start = rng.choice(EDGE_CASE_TIMESTAMPS) if i % 8 == 0 else str(started_at)
        raw_end = (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if i % 7 == 0
            else str(started_at + timedelta(minutes=rng.randrange(-5, 200)))
        )
        rows.append(
            (
                rng.choice([f"R-{i // 2}"] * 20 + [None] * 4 + EDGE_CASE_STRINGS[:-1]),
                "feed",
                rng.choice([None, 0, 3, 4] + [1, 2] * 5),
                raw_start,
                raw_end,
                rng.choice(
                    [None, NAN, INFINITY, 90.5, 90.0, 0.0] + [rng.uniform(20, 50)] * 20
                ),
                rng.choice([None, NAN, -180.0, 181.0] + [rng.uniform(-120, -70)] * 20),
                rng.choice([None, NAN, 0.0, rng.random()]),
                rng.choice(EDGE_CASE_STRINGS),
                rng.choice(EDGE_CASE_STRINGS[:-1]),
                *rng.choice(PLACES),
                *[rng.choice([True, False, None]) for _ in range(3)],
                started_at + timedelta(days=rng.choice([0, 0, 0, 10, 900])),
            )
        )
    return rows + rows[:40]


def _make_station_weather_rows(rng: random.Random) -> list[tuple]:
    days = DAYS + [
        date(2014, 6, 30),
        date(2014, 7, 1),
        date(2014, 7, 2),
        date(2015, 6, 30),
        date(2015, 7, 1),
    ]

    def maybe_corrupt(value, *edge_cases):
        return rng.choice([value] * 10 + [None, *edge_cases])

    rows = []
    for station_id in [station[0] for station in STATIONS[:-1]] + ["UNLISTED"]:
        sampled_days = rng.choices(days, k=60) + [date(2016, 3, 12)] * 12
        for position, day in enumerate(sampled_days, start=1):
            date_str = rng.choice([str(day), f"{day.year}-{day.month}-{day.day}"])
            rain = maybe_corrupt(rng.choice([0.0, 0.0, 0.1, 0.35, 3.0]), NAN, INFINITY)
            optional_values = [
                maybe_corrupt(rng.choice([0.0, 0.5, 4.0, 10.0]), NAN) for _ in range(3)
            ]
            rows.append(
                (
                    station_id,
                    position * 3,
                    position if station_id == "A1" else None,
                    maybe_corrupt(date_str, "date", "July 1, 2014", f" {day} 06:00:00"),
                    None if station_id == "" else maybe_corrupt(rng.randrange(20, 90)),
                    *[
                        maybe_corrupt(baseline + rng.randrange(-9, 9))
                        for baseline in (40, 70, 40, 70, 30, 80)
                    ],
                    *[
                        maybe_corrupt(
                            "1982",
                            "1982.0",
                            " -1",
                            "-1.0",
                            "1e3",
                            'c. "1900", or so',
                            "",
                        )
                        for _ in range(2)
                    ],
                    None if station_id == "_b 2" else rain,
                    maybe_corrupt(0.1, NAN),
                    maybe_corrupt(2.5, NAN),
                    *([None] * 3 if station_id == "A1" else optional_values),
                )
            )
    rng.shuffle(rows)
    return rows


def _make_station_page_rows(rng: random.Random) -> list[tuple]:
    pages = [
        None,
        "",
        "<html>Busy</html>",
        page()[:900],
        page(mean="-"),
        page(high=("80", "78", "79")),
        page(years=(-1, 1950)),
        page(years=(1990, "")),
        page(rain=("0.2", "T", "2.5")),
        page(mean=" -4 ", rain=(" 1.25 ", ".1", "3")),
        page().replace('"', "'"),
        *[page(mean=str(mean)) for mean in range(61, 66)],
    ]
    stems = [
        "2014-7-1",
        "2014-7-2",
        "2014-07-03",
        "2015-2-29",
        "2015-6-30",
        "2016-3-12",
        "index",
    ]
    paths = [
        f"{station}/{stem}.html"
        for station in ("A1", "_b 2", "C/3%20+*", ".Ñ:4", "NEW")
        for stem in stems
    ]
    page_ids = rng.sample(range(1000), 90)
    return [
        (
            n,
            rng.choice(paths),
            datetime(2022, 1, rng.randrange(1, 29)),
            rng.choice(pages),
        )
        for n in page_ids
    ]


def _make_holiday_rows() -> list[tuple]:
    return [
        (9, "2016-01-01", "Listed later"),
        (2, "2016-1-1", 'New "Year", at last'),
        (3, "2015-12-31", None),
        (4, "2016-01-02", ""),
        (5, "2018-07-04 00:00:00", " Día\nlibre "),
        (6, "2021-02-30", "Never"),
        (7, None, "Undated"),
        (8, "2022-01-01", 'New "Year", at last'),
        (10, "2021-11-07", "Sunday fair"),
    ]


def _make_demographic_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            *place,
            rng.choice([None, 0, -5, 1000, 1000, 250_000, 3_000_000_000]),
            rng.choice([None, NAN, 0.1 + 0.2, 1500.5]),
            rng.choice([None, NAN, 52_000.0]),
            rng.choice(
                [None, NAN, 91.0, -90.0, rng.uniform(-80, 80), rng.uniform(-80, 80)]
            ),
            rng.choice([None, -179.9, rng.uniform(-180, 180), rng.uniform(-180, 180)]),
        )
        for place in PLACES[3:] * 3 + [("Alder", "AA")] * 9
    ]
    return rows + rows[-3:]


def _make_risk_forecast_rows(rng: random.Random) -> list[tuple]:
    score_generators = {
        "fine": rng.random,
        "coarse": lambda: rng.choice(
            [None, NAN, INFINITY, -0.5, 0.15, 0.35, 0.55, 0.55, 1.5]
        ),
        "Constant ": lambda: 0.0,
        "silent": lambda: None,
    }
    rows = []
    for forecast_id in range(600):
        model = rng.choice(list(score_generators))
        predicted_count = (
            None
            if model == "silent"
            else rng.choice([None, NAN, -1.5, rng.uniform(0, 5)])
        )
        city_day = (*rng.choice(PLACES), rng.choice([*DAYS, None]))
        rows.append(
            (
                forecast_id,
                model,
                *city_day,
                datetime(2020, 1, 1),
                score_generators[model](),
                predicted_count,
            )
        )
    return [
        *rows,
        (600, "once", "Alder", "AA", DAYS[5], datetime(2020, 1, 1), 0.99, 2.0),
    ]
