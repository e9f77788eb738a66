"""Tests for parsing HTML weather pages. All pages are synthetic, and most are deliberately malformed."""

from datetime import date

import pytest

from rainlane.operators.frames import create_literal_df
from rainlane.operators.weather_pages import build_page_manifest, parse_pages
from rainlane.plans.weather import parse_page_folder, publish_pages
from rainlane.sources.csv_files import scan_csv
from tests.odd_tables import page
from tests.support import assert_same_rows

VALUES = (70, 60, 80, 59, 78, 40, 95, 1950, 1990, 0.0, 0.1, 2.5)
OPENING = '<table id="historyTable">'
SPAN = '<span class="wx-value">'
DECOY_TABLE = f"{OPENING}<tr><td>{SPAN}1</span></td></tr></table>"

EQUIVALENT_PAGES = {
    "plain": page(),
    "no quotes": page().replace('"', ""),
    "capital tags": page()
    .replace("span", "SPAN")
    .replace("td>", "TD>")
    .replace("<table id", "<TABLE ID"),
    "attributes": page().replace(
        OPENING, "<table title='a > b id=x' data-id=\"y\"\n id = 'historyTable' hidden>"
    ),
    "other classes": page().replace(
        SPAN, '<span data-class="x" class="n wx-value\tbig">'
    ),
    "another element": page().replace("table>", "div>").replace("<table ", "<div "),
    "nested tables": page().replace(
        "Temperature", "<table><tr><th><table></table></th></tr></table>"
    ),
    "nested value": page(mean="<b><span>7</span>0</b>"),
    "deep tables": page().replace("Temperature", "<table>" * 50 + "</table>" * 50),
    "deep value": page(mean="<span>" * 50 + "7" + "</span>" * 50 + "0"),
    "references": page(
        mean="&#55;&#x30;&ensp;", rain=("&#84", "0&period;10", "2.50")
    ).replace("(", "&lpar;"),
    "broken references": page().replace(
        "&nbsp;u", "&#0;&#xD800;&#x110000;&#99999999999999999999;&deg;&;&"
    ),
    "padded value": page(mean="\n&nbsp;70 ", years=(" 1990 ", "1950")),
    "decoy in a comment": f"<!-- {DECOY_TABLE} -->"
    + page().replace("Temperature", f"<!-- {DECOY_TABLE} -->"),
    "decoy in a script": f"<script>show('{DECOY_TABLE}')</script>" + page(),
    "decoy ids": DECOY_TABLE.replace("Table", "Table2")
    + DECOY_TABLE.replace(" id", " data-id")
    + page(),
    "never closed": page().split("</tr>\n</table>")[0],
    "very long": page().replace("Temperature", "<i>filler</i> " * 50_000),
}
REJECTED_PAGES = {
    "null": (None, "no_page"),
    "error page": ("<p>Busy</p>", "no_table"),
    "row missing": (
        page().replace("<tr><td>Rain", "</table><tr><td>Rain"),
        "incomplete_table",
    ),
    "cut inside a value": (page().split("2.50")[0] + "2", "incomplete_table"),
    "record below actual": (page(high=("80", "78", "79")), "record_max"),
    "two faults": (
        page(low=("60", "39", "40"), years=(-1, 1950)),
        "unknown_year,record_min",
    ),
    "trace as average": (page(rain=("0", "T", "1")), "missing_value"),
    "escaped reference": (page(high=("&amp;#56;0", "78", "95")), "missing_value"),
    "below a negative record": (page(low=("&#45;6", "59", "&#45;5")), "record_min"),
    "too wet": (page(rain=("3", "0.1", "2.5")), "record_precipitation"),
}


@pytest.fixture(scope="module")
def parsed(spark):
    pages = EQUIVALENT_PAGES | {
        name: html for name, (html, _) in REJECTED_PAGES.items()
    }
    pages_df = create_literal_df(
        spark, pages.items(), "file_path string, html string"
    ).selectExpr("*", "1L AS fetch_id")
    return {row.file_path: row for row in parse_pages(pages_df).collect()}


@pytest.mark.parametrize("name", EQUIVALENT_PAGES)
def test_markup_variants_parse_to_same_values(parsed, name):
    assert parsed[name][2:] == (*VALUES, "")


@pytest.mark.parametrize("name", REJECTED_PAGES)
def test_invalid_page_is_rejected_with_reason(parsed, name):
    assert parsed[name].reasons == REJECTED_PAGES[name][1]


def test_parse_page_folder_writes_station_files(spark, tmp_path):
    station_dir = tmp_path / "saved pages" / "K 1"
    station_dir.mkdir(parents=True)
    for name in ("2014-10-1.html", "2014-9-30.html", "2014-09-29.html"):
        (station_dir / name).write_bytes(b"\xff" + page().encode())
    (station_dir / "2014-7-1.html").write_text("Busy")
    output_dir = tmp_path / "output"
    daily_df = parse_page_folder(spark, str(station_dir.parent), str(output_dir))
    assert_same_rows(
        daily_df,
        [("K 1", date(2014, 9, 30), *VALUES), ("K 1", date(2014, 10, 1), *VALUES)],
    )
    csv_values = ",".join(map(str, VALUES))
    expected = [
        ",".join(daily_df.columns[1:]),
        f"2014-9-30,{csv_values}",
        f"2014-10-1,{csv_values}",
    ]
    assert (output_dir / "weather" / "K%201.csv").read_text().splitlines() == expected
    rejected_df = scan_csv(spark, str(output_dir / "rejected_pages.csv"))
    assert_same_rows(
        rejected_df,
        [("K 1/2014-7-1.html", "no_table"), ("K 1/2014-09-29.html", "stray_path")],
    )


def test_long_and_non_ascii_station_names_do_not_fail_job(spark, tmp_path):
    html_by_station = {"x" * 130: "Busy", "Zürich 漢": page(), "é" * 130: page()}
    rows = [
        (1, f"{station}/2014-7-1.html", html)
        for station, html in html_by_station.items()
    ]
    daily_df = publish_pages(
        create_literal_df(spark, rows, "fetch_id long, file_path string, html string"),
        str(tmp_path),
    )
    assert_same_rows(daily_df.select("station"), [("Zürich 漢",), ("é" * 130,)])
    assert len(list((tmp_path / "weather").glob("*.csv"))) == 2
    rejected_df = scan_csv(spark, str(tmp_path / "rejected_pages.csv"))
    assert_same_rows(
        rejected_df, [(rows[0][1], "no_table"), (rows[2][1], "no_file_name")]
    )


def test_manifest_accepts_custom_date_range_and_url_template(spark):
    stations_df = create_literal_df(spark, [("K%s",)], "station string")
    manifest_df = build_page_manifest(
        stations_df,
        (date(2020, 2, 29), date(2020, 3, 2)),
        "{day}.{month}.{year}@{station}",
    )
    assert_same_rows(manifest_df.select("url"), [("29.2.2020@K%s",), ("1.3.2020@K%s",)])
