"""Workbook exports (.xlsx): one named sheet of every workbook in a folder, as text cells.

Each workbook is read whole as a binary file and parsed on an executor, many
files in parallel; only the cell values of the requested sheet leave the task.
A workbook is a zip of XML parts, so the parser needs nothing beyond the
standard library: the workbook part names the sheets, the relationship part
points to the sheet's XML, and shared strings hold most text cells.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")


def unescape_text(text: str) -> str:
    """Decode the ``_xHHHH_`` escapes spreadsheet XML uses for characters XML cannot hold."""
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(si: ET.Element) -> str:
    """Text of a string item: its own ``t`` or its rich-text runs, without phonetic hints."""
    parts = []
    for child in si:
        tag = child.tag.rsplit("}", 1)[-1]
        if tag == "t":
            parts.append(child.text or "")
        elif tag == "r":
            parts.extend(t.text or "" for t in child.findall(f"{{{MAIN_NS}}}t"))
    return unescape_text("".join(parts))


def _sheet_part(z: zipfile.ZipFile, sheet: str) -> str | None:
    workbook = ET.fromstring(z.read("xl/workbook.xml"))
    rel_id = None
    for s in workbook.iter(f"{{{MAIN_NS}}}sheet"):
        if s.get("name") == sheet:
            rel_id = s.get(f"{{{REL_NS}}}id")
    if rel_id is None:
        return None
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
    return None


def sheet_rows(data: bytes, sheet: str) -> Iterator[list[str | None]]:
    """Rows of cell text of ``sheet``, in sheet order; an empty cell is None.

    The sheet XML is streamed row by row, so memory holds one row plus the
    shared strings.
    """
    z = zipfile.ZipFile(io.BytesIO(data))
    part = _sheet_part(z, sheet)
    if part is None:
        return
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text_of(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml"))
                  .findall(f"{{{MAIN_NS}}}si")]
    with z.open(part) as stream:
        for _, elem in ET.iterparse(stream, events=("end",)):
            if elem.tag != f"{{{MAIN_NS}}}row":
                continue
            cells: dict[int, str | None] = {}
            for pos, c in enumerate(elem.findall(f"{{{MAIN_NS}}}c")):
                ref = c.get("r")
                idx = _column_index(ref) if ref else pos
                kind = c.get("t")
                if kind == "inlineStr":
                    is_elem = c.find(f"{{{MAIN_NS}}}is")
                    value = _text_of(is_elem) if is_elem is not None else None
                else:
                    v = c.find(f"{{{MAIN_NS}}}v")
                    raw = v.text if v is not None else None
                    if raw is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(raw)]
                    elif kind == "b":
                        value = "TRUE" if raw == "1" else "FALSE"
                    else:
                        value = unescape_text(raw)
                cells[idx] = value if value != "" else None
            width = max(cells) + 1 if cells else 0
            yield [cells.get(i) for i in range(width)]
            elem.clear()


def workbook_records(data: bytes, sheet: str, columns: list[str]) -> list[list[str | None]]:
    """Data rows of ``sheet`` mapped by the header row onto ``columns``; unknown headers are dropped."""
    rows = sheet_rows(data, sheet)
    header = next(rows, None)
    if header is None:
        return []
    position = {name: i for i, name in enumerate(header) if name is not None}
    picks = [position.get(c) for c in columns]
    out = []
    for row in rows:
        out.append([row[i] if i is not None and i < len(row) else None for i in picks])
    return out


def read_workbooks(spark: SparkSession, folder: str, sheet: str, columns: list[str],
                   name_column: str = "source_file") -> DataFrame:
    """One row per data row of ``sheet`` in every workbook of ``folder``, all columns text,
    tagged with the workbook's file name. Workbooks without the sheet add no rows."""
    schema = T.StructType([T.StructField(name_column, T.StringType())] +
                          [T.StructField(c, T.StringType()) for c in columns])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = posixpath.basename(path)
                records = workbook_records(bytes(content), sheet, columns)
                if records:
                    yield pd.DataFrame([[name] + r for r in records], columns=schema.fieldNames())

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
             .select(F.col("path"), F.col("content")))
    return files.mapInPandas(parse, schema)
