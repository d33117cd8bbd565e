"""Bulletin workbooks (xlsx files) to landed cells.

An xlsx workbook is a zip archive of XML parts; one file cannot be split, so
each file is one unit of work and Spark spreads the files over tasks. The
executors read every file's bytes (``binaryFile``) and walk the named sheets
with the standard library's ``zipfile`` and streaming XML parser, emitting
one row per non-empty cell:

    file, sheet, row_no, col, text, error

Numbers are kept as the text stored in the sheet (``46244`` or ``46244.0``),
shared and inline strings are resolved, and booleans are ``TRUE``/``FALSE``.
A file that is not a workbook (for example an HTML error page saved under a
workbook name) yields one row with ``error`` set and no cells.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priceseries.functions.labels import SHEET_TAX

CELL_SCHEMA = "file string, sheet string, row_no int, col string, text string, error string"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _text_of(node) -> str:
    """Concatenated text of all <t> elements below a string item."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    out = []
    with archive.open("xl/sharedStrings.xml") as part:
        for _, node in ET.iterparse(part):
            if node.tag == f"{_MAIN}si":
                out.append(_text_of(node))
                node.clear()
    return out


def _sheet_parts(archive: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name to its part inside the archive, through the workbook's
    relationships (sheet order and part names need not agree)."""
    workbook = ET.fromstring(archive.read("xl/workbook.xml"))
    rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    parts = {}
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        target = targets.get(sheet.get(f"{_REL}id"))
        if target is None:
            continue
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        parts[sheet.get("name")] = path
    return parts


def _cells(archive: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, str, str]]:
    """(row_no, col, text) of every non-empty cell of one sheet part."""
    with archive.open(part) as stream:
        for _, node in ET.iterparse(stream):
            if node.tag != f"{_MAIN}c":
                continue
            match = _CELL_REF.match(node.get("r") or "")
            kind = node.get("t")
            if kind == "inlineStr":
                inline = node.find(f"{_MAIN}is")
                text = _text_of(inline) if inline is not None else None
            else:
                v = node.find(f"{_MAIN}v")
                text = v.text if v is not None else None
                if text is not None and kind == "s":
                    text = shared[int(text)]
                elif text is not None and kind == "b":
                    text = "TRUE" if text == "1" else "FALSE"
            node.clear()
            if match and text not in (None, ""):
                yield int(match.group(2)), match.group(1), text


def workbook_cells_of(name: str, content: bytes, sheets) -> Iterator[tuple]:
    """All cells of the named sheets of one workbook file, or one error row."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            shared = _shared_strings(archive)
            parts = _sheet_parts(archive)
            for sheet in sheets:
                if sheet in parts:
                    for row_no, col, text in _cells(archive, parts[sheet], shared):
                        yield name, sheet, row_no, col, text, None
    except (zipfile.BadZipFile, KeyError, ET.ParseError) as err:
        yield name, None, None, None, None, f"not a workbook: {type(err).__name__}"


def read_workbook_files(spark: SparkSession, path_glob: str, sheets=tuple(SHEET_TAX)) -> DataFrame:
    """Cells of the named sheets of every workbook matching ``path_glob``.

    Columns: file (base name of the file), sheet, row_no, col, text, error.
    Cell rows have ``error`` NULL; a rejected file has one row with only
    ``file`` and ``error``. Files are spread over tasks by Spark; each task
    holds one file's bytes at a time.
    """
    sheets = tuple(sheets)
    files = spark.read.format("binaryFile").load(path_glob).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("name"), "content"
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                rows = list(workbook_cells_of(name, bytes(content), sheets))
                yield pd.DataFrame(rows, columns=["file", "sheet", "row_no", "col", "text", "error"]).astype(
                    {"row_no": "Int32"}
                )

    return files.mapInPandas(parse, CELL_SCHEMA)


def landed_cells(read: DataFrame) -> DataFrame:
    """The cell rows of :func:`read_workbook_files`, shaped as landed
    workbook cells (file, sheet, row_no, col, text)."""
    return read.where(F.col("error").isNull()).select("file", "sheet", "row_no", "col", "text")


def rejected_files(read: DataFrame) -> DataFrame:
    """Files that were not workbooks: file, error."""
    return read.where(F.col("error").isNotNull()).select("file", "error")
