"""Reading report workbooks (Office Open XML ``.xlsx``) into a long cells table.

A folder of workbooks is read with Spark's ``binaryFile`` source, one row per
file, and each file is unpacked on an executor by ``mapInPandas`` with the
standard library's ``zipfile`` and ``xml.etree``.  A workbook cannot be split,
so parallelism comes from the number of files; every later tidying step is a
Spark job over the resulting cells.

Only stored values are read: shared and inline strings, numbers as their
stored text, booleans and formula results.  Styles, merged ranges and
formulas themselves are ignored.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELLS_SCHEMA = "source_file string, sheet_index int, source_sheet string, row int, col int, kind string, text string"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def column_index(letters: str) -> int:
    """0-based column of a spreadsheet column name (A = 0, Z = 25, AA = 26)."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def column_letters(index: int) -> str:
    """Spreadsheet column name of a 0-based column."""
    out = ""
    n = index + 1
    while n:
        n, rem = divmod(n - 1, 26)
        out = chr(ord("A") + rem) + out
    return out


def _text_of(node: ElementTree.Element) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(name: str, content: bytes) -> list[tuple]:
    """Every stored cell of one workbook as ``(file, sheet_index, sheet, row, col, kind, text)``."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.findall("m:si", _NS)]
        rels_root = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels_root.findall("rel:Relationship", _NS)}
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        out: list[tuple] = []
        for index, sheet in enumerate(book.findall("m:sheets/m:sheet", _NS)):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            path = target if target.startswith("xl/") else f"xl/{target}"
            data = ElementTree.fromstring(z.read(path))
            for c in data.iter(f"{{{_NS['m']}}}c"):
                match = _REF.match(c.get("r", ""))
                if not match:
                    continue
                col, row = column_index(match.group(1)), int(match.group(2)) - 1
                kind_attr = c.get("t", "n")
                value = c.find("m:v", _NS)
                if kind_attr == "inlineStr":
                    is_node = c.find("m:is", _NS)
                    text = _text_of(is_node) if is_node is not None else ""
                    kind = "text"
                elif kind_attr == "s":
                    text = shared[int(value.text)] if value is not None else ""
                    kind = "text"
                elif value is None:
                    continue
                elif kind_attr == "n":
                    text, kind = value.text or "", "number"
                else:
                    text, kind = value.text or "", "text"
                out.append((name, index, sheet.get("name"), row, col, kind, text))
        return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["source_file", "sheet_index", "source_sheet", "row", "col", "kind", "text"]
    for batch in batches:
        for name, content in zip(batch["source_file"], batch["content"]):
            try:
                rows = workbook_cells(name, bytes(content))
            except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, EOFError) as error:
                rows = [(name, -1, None, -1, -1, "unreadable", str(error))]
            yield pd.DataFrame(rows, columns=columns).astype({"sheet_index": "int32", "row": "int32", "col": "int32"})


def workbook_table_cells(files: DataFrame) -> DataFrame:
    """The cells of delivered workbooks with the columns ``source_file`` and ``content``.

    A file that is no whole workbook gives one row of kind ``unreadable`` with the reason,
    so a broken delivery is seen and does not stop the others.
    """
    dealt = files.select("source_file", "content").repartition("source_file")
    return dealt.mapInPandas(_parse_batches, CELLS_SCHEMA).where(F.col("text").isNotNull())


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """The cells of every workbook file under ``path``."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return workbook_table_cells(listing.select(F.element_at(F.split("path", "/"), -1).alias("source_file"), "content"))
