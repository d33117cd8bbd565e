"""Raw files written here from the test tables read back to the same rows:
workbook files, paged JSON feed files and rate CSV files in two column
orders. The files are made up for the test from the landed rows."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re
import zipfile
from xml.sax.saxutils import escape

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from priceseries.sources import feed_files, gasoil, workbook_files
from priceseries.sources.tables import read_table

NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def _col_index(col: str) -> int:
    n = 0
    for ch in col:
        n = n * 26 + ord(ch) - 64
    return n


def write_xlsx(path, sheets: dict[str, list[tuple[int, str, str]]]) -> None:
    """A minimal workbook: numbers as numeric cells, other text alternately as
    shared and inline strings; sheet parts numbered against sheet order."""
    shared: list[str] = []
    parts = {}
    for i, (name, cells) in enumerate(sheets.items()):
        rows: dict[int, list[str]] = {}
        for k, (row_no, col, text) in enumerate(sorted(cells, key=lambda c: (c[0], _col_index(c[1])))):
            ref = f"{col}{row_no}"
            if NUMBER.match(text):
                xml = f'<c r="{ref}"><v>{text}</v></c>'
            elif k % 2:
                xml = f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'
            else:
                shared.append(text)
                xml = f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
            rows.setdefault(row_no, []).append(xml)
        body = "".join(f'<row r="{r}">{"".join(c)}</row>' for r, c in sorted(rows.items()))
        parts[name] = (
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f"<sheetData>{body}</sheetData></worksheet>"
        )
    names = list(sheets)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            + "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
            + "</sheets></workbook>",
        )
        # sheet i lives in part sheet{n - i}.xml, so order and part names disagree
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(
                f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{len(names) - i}.xml" '
                'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>'
                for i in range(len(names))
            )
            + "</Relationships>",
        )
        for i, n in enumerate(names):
            z.writestr(f"xl/worksheets/sheet{len(names) - i}.xml", parts[n])
        z.writestr(
            "xl/sharedStrings.xml",
            '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            + "".join(f"<si><t xml:space=\"preserve\">{escape(s)}</t></si>" for s in shared)
            + "</sst>",
        )


def test_workbook_files_read_back(spark, data_root, tmp_path):
    cells = read_table(spark, f"{data_root}/odd", "workbook_cells").distinct().collect()
    books: dict[str, dict[str, list]] = {}
    for r in cells:
        books.setdefault(r["file"], {}).setdefault(r["sheet"], []).append((r["row_no"], r["col"], r["text"]))
    for file, sheets in books.items():
        write_xlsx(tmp_path / file, sheets)
    # an error page saved under a workbook name
    (tmp_path / "broken.xlsx").write_text("<html><body>Service unavailable</body></html>")
    read = workbook_files.read_workbook_files(spark, f"{tmp_path}/*.xlsx")
    got = sorted(tuple(r) for r in workbook_files.landed_cells(read).collect())
    wanted_sheets = ("Prices with taxes", "Prices wo taxes")
    want = sorted((r["file"], r["sheet"], r["row_no"], r["col"], r["text"]) for r in cells if r["sheet"] in wanted_sheets)
    assert got == want
    assert [r["file"] for r in workbook_files.rejected_files(read).collect()] == ["broken.xlsx"]


def test_feed_pages_read_back(spark, data_root, tmp_path):
    rows = read_table(spark, f"{data_root}/sf0.001", "feed_rows")
    batch, feed = rows.groupBy("batch_id", "feed").count().orderBy("count", ascending=False).first()[:2]
    landing = rows.where((rows.batch_id == batch) & (rows.feed == feed)).orderBy("page_no", "series", "period").collect()
    pages: dict[int, list] = {}
    for r in landing:
        value = r["value"]
        if value is not None and NUMBER.match(value) and json.dumps(float(value)) == value:
            value = float(value)  # some feeds send numbers, others strings
        pages.setdefault(r["page_no"], []).append(
            {"period": r["period"], "series": r["series"], "value": value, "units": r["units"]}
        )
    for page_no, data in pages.items():
        envelope = {"response": {"total": str(len(landing)), "data": data}}
        (tmp_path / f"{feed}_{page_no:03d}.json").write_text(json.dumps(envelope, indent=1))
    landed_at = dt.datetime(2024, 1, 3, 6, 0)
    got = feed_files.read_feed_pages(spark, f"{tmp_path}/*.json", feed, batch, landed_at)
    assert sorted(
        (r["series"], r["period"], r["value"], r["units"], r["page_no"]) for r in got.collect()
    ) == sorted((r["series"], r["period"], r["value"], r["units"], r["page_no"]) for r in landing)
    sizes = {r["page_no"]: r["n"] for r in feed_files.page_sizes(spark, f"{tmp_path}/*.json").collect()}
    assert sizes == {p: len(d) for p, d in pages.items()}


def test_rate_files_united_by_column_name(spark, data_root, tmp_path):
    rows = read_table(spark, f"{data_root}/odd", "rate_rows").collect()
    orders = (["TIME_PERIOD", "CURRENCY", "OBS_VALUE", "FREQ"], ["FREQ", "OBS_VALUE", "CURRENCY", "TIME_PERIOD"])
    want = []
    for i, currency in enumerate(sorted({r["currency"] for r in rows})):
        header = orders[i % 2]
        name = f"rates_{currency}.csv"
        with open(tmp_path / name, "w", newline="") as out:
            w = csv.writer(out)
            w.writerow(header)
            for r in rows:
                if r["currency"] == currency:
                    record = {"TIME_PERIOD": r["time_period"], "CURRENCY": r["currency"], "OBS_VALUE": r["obs_value"],
                              "FREQ": r["freq"]}
                    w.writerow([record[h] for h in header])
                    want.append((name, r["currency"], r["time_period"], r["obs_value"] or None))
    got = feed_files.rate_rows_of(feed_files.read_rate_files(spark, f"{tmp_path}/*.csv"))
    def key(t):
        return tuple("" if v is None else v for v in t)

    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted(want, key=key)


def _gasoil(spark, folder, text):
    (folder / "gasoil.csv").write_text(text)
    return gasoil.read_manual_gasoil_csv(spark, str(folder / "gasoil.csv"))


def test_gasoil_file_with_comments(spark, tmp_path):
    text = "# kept by hand\nobs_date,usd_per_tonne\n2024-01-02,750.5\n# a holiday\n2024-01-03,\n2024-01-02,750.5\n2024-01-04,-1\n"
    day = dt.date(2024, 1, 2)
    assert sorted(map(tuple, _gasoil(spark, tmp_path, text).collect())) == [(day, 750.5), (day, 750.5), (dt.date(2024, 1, 4), -1.0)]


def test_gasoil_file_without_data(spark, tmp_path):
    assert gasoil.read_manual_gasoil_csv(spark, str(tmp_path / "absent.csv")).count() == 0
    assert _gasoil(spark, tmp_path, "# nothing yet\nobs_date,usd_per_tonne\n").collect() == []
    assert _gasoil(spark, tmp_path, "# only a comment\n").collect() == []


@pytest.mark.parametrize("line", ["2024-02-31,700", "2024-01-05,n.a.", ",700", "2024-01-05", "2024-01-05,700,800", "5.1.2024,700"])
def test_an_unreadable_gasoil_line_fails(spark, tmp_path, line):
    read = _gasoil(spark, tmp_path, f"obs_date,usd_per_tonne\n2024-01-02,750.5\n{line}\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read.select("usd_per_tonne").collect()
