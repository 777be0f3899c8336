"""Equipment workbooks (.xlsx) as typed reading rows, decoded in parallel on the executors.

Spark has no spreadsheet source, so each file's bytes (from a table of
``path, content`` rows, or from ``binaryFile`` for files landing in a folder)
are decoded inside ``mapInArrow`` tasks with the standard library's
``zipfile`` and ``xml.etree``.  Only the first sheet counts.  A file is
ingested when it opens and its first row is exactly the expected header;
otherwise it is quarantined with the reason ``unreadable`` or
``unexpected_header``.  A cell that cannot be read, such as a number that is none
or one too large for its column, makes its file ``unreadable``.  A file with a
header and no further row is ingested and gives no rows.  Each file is handled by one task, files are spread over
tasks by a hash of their path, and nothing is collected to the driver.
"""

from __future__ import annotations

import io
import math
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from failcast import schemas
from failcast.session import listing_session

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{%s}id" % _NS["r"]
# Full names of what occurs in every cell: looking these up is several times faster than with a prefix.
_ROW, _CELL, _VALUE, _INLINE, _TEXT = (f"{{{_NS['m']}}}{name}" for name in ("row", "c", "v", "is", "t"))
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# Output columns of an ingested row, in header order (after path/unit/row number).
_FIELDS = ["cycle", "preset_1", "preset_2", "temp_c", "pressure_kpa", "vib_x", "vib_y",
           "vib_z", "freq_hz", "rpm", "fail", "note"]
_INTS = {"cycle": 64, "preset_1": 32, "preset_2": 32, "rpm": 32}  # and their bits
_FLOATS = {"temp_c", "pressure_kpa", "vib_x", "vib_y", "vib_z", "freq_hz"}


class Unreadable(Exception):
    """The bytes are not a spreadsheet that can be opened."""


@cache
def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.find("m:sheets", _NS)
    if sheets is None or len(sheets) == 0:
        raise Unreadable("no sheets")
    rid = sheets[0].get(_REL_ID)
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise Unreadable("first sheet not found")


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    try:
        raw = z.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ET.fromstring(raw)
    return ["".join(t.text or "" for t in si.iter(_TEXT))
            for si in root.findall("m:si", _NS)]


def _cell(c: ET.Element, shared: list[str]):
    """A cell as ``(kind, value)``: kind is 'bool', 'num', 'str' or None for blank."""
    t = c.get("t")
    if t == "inlineStr":
        is_ = c.find(_INLINE)
        if is_ is None:
            return None, None
        return "str", "".join(x.text or "" for x in is_.iter(_TEXT))
    v = c.find(_VALUE)
    if v is None or v.text is None:
        return None, None
    if t == "b":
        return "bool", v.text.strip() == "1"
    if t == "s":
        return "str", shared[int(v.text)]
    if t in ("str", "e"):
        return "str", v.text
    if not math.isfinite(float(v.text)):
        raise ValueError(f"cell {c.get('r')} is not a number")
    return "num", v.text


def read_first_sheet(content: bytes) -> list[tuple[int, dict[int, tuple]]]:
    """Rows of the first sheet as ``(row number, {column index: (kind, value)})``."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheet = _first_sheet_path(z)
        shared = _shared_strings(z)
        return _rows_of(ET.fromstring(z.read(sheet)), shared)
    except Unreadable:
        raise
    except Exception as exc:  # truncated archive, bad XML, missing member, malformed cell
        raise Unreadable(str(exc)) from exc


def _rows_of(root: ET.Element, shared: list[str]) -> list[tuple[int, dict[int, tuple]]]:
    data = root.find("m:sheetData", _NS)
    rows = []
    if data is None:
        return rows
    for i, r in enumerate(data.findall(_ROW)):
        rnum = int(r.get("r") or i + 1)
        cells = {}
        for j, c in enumerate(r.findall(_CELL)):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            cells[_col_index(m.group(1)) if m else j] = _cell(c, shared)
        rows.append((rnum, cells))
    return rows


def _num(kind, value, bits: int | None = None):
    """A number cell as a double, or as an integer of ``bits`` bits (None if it has a fraction)."""
    if kind != "num":
        return None
    x = float(value)
    if bits is None:
        return x
    if abs(x) >= 1 << bits - 1:
        raise Unreadable(f"{value} needs more than {bits} bits")
    return int(x) if x == int(x) else None


def _typed_row(cells: dict[int, tuple]) -> dict:
    out = {}
    for idx, name in enumerate(_FIELDS):
        kind, value = cells.get(idx, (None, None))
        if name in _INTS:
            out[name] = _num(kind, value, _INTS[name])
        elif name in _FLOATS:
            out[name] = _num(kind, value)
        elif name == "fail":
            out[name] = value if kind == "bool" else None
        else:
            out[name] = None if kind is None else str(value)
    return out


def _header(rows) -> list[str | None]:
    if not rows:
        return []
    cells = rows[0][1]
    width = max(cells) + 1 if cells else 0
    return [(str(cells[i][1]) if i in cells and cells[i][0] is not None else None)
            for i in range(width)]


def decode(path: str, content: bytes) -> tuple[str | None, list[dict]]:
    """``(reason, rows)``: reason is None for an ingested file, else why it was set aside."""
    try:
        rows = read_first_sheet(content)
        if _header(rows) != schemas.WORKBOOK_HEADER:
            return "unexpected_header", []
        return None, [{**_typed_row(cells), "row_number": rnum - 1} for rnum, cells in rows[1:]]
    except Unreadable:
        return "unreadable", []


_PARSED = ("path string, length bigint, reason string, row_number int, cycle bigint, "
           "preset_1 int, preset_2 int, temp_c double, pressure_kpa double, vib_x double, "
           "vib_y double, vib_z double, freq_hz double, rpm int, fail boolean, note string")
_PARSED_ARROW = pa.schema([
    ("path", pa.string()), ("length", pa.int64()), ("reason", pa.string()),
    ("row_number", pa.int32()), ("cycle", pa.int64()), ("preset_1", pa.int32()),
    ("preset_2", pa.int32()), ("temp_c", pa.float64()), ("pressure_kpa", pa.float64()),
    ("vib_x", pa.float64()), ("vib_y", pa.float64()), ("vib_z", pa.float64()),
    ("freq_hz", pa.float64()), ("rpm", pa.int32()), ("fail", pa.bool_()), ("note", pa.string())])


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        lengths = batch.column("length").to_pylist()
        for path, length, content in zip(paths, lengths, batch.column("content")):
            reason, rows = decode(path, content.as_py() or b"")
            if reason is not None:
                rows = [{}]
            for r in rows:
                r.update(path=path, length=length, reason=reason)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_PARSED_ARROW)


def parse_workbooks(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decode every file of a ``(path, length, content)`` table.

    One row per data row of an ingested file (``reason`` NULL) and one row per
    set-aside file (``reason`` set, values NULL).  Files are hash-partitioned by
    path first, so decoding runs in parallel however the table was stored; unless
    ``partitions`` is given, their number follows the session's shuffle settings
    and the bytes of the files.
    """
    return _spread(files.select("path", "length", "content"), partitions).mapInArrow(_parse_batches, _PARSED)


def _spread(files: DataFrame, partitions: int | None) -> DataFrame:
    return files.repartition(partitions, "path") if partitions else files.repartition("path")


def workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.xlsx`` files below ``folder`` as a table like ``workbooks``, with paths relative to it."""
    files = (listing_session(spark).read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.xlsx").load(folder))
    return files.select(relative_to(folder).alias("path"), F.col("modificationTime").alias("modified_at"),
                        "length", "content")


def ingested_rows(parsed: DataFrame) -> DataFrame:
    """Typed reading rows of the ingested files, with the unit taken from the path."""
    unit = F.regexp_extract("path", r"input/equipment/(\d+)/", 1)
    return (parsed.where(F.col("reason").isNull())
            .select("path", F.when(unit != "", unit.cast("bigint")).alias("unit_id"),
                    "row_number", *_FIELDS))


def quarantined(parsed: DataFrame) -> DataFrame:
    """Files that were set aside: path, length and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "length", "reason")


# --- schema inference across files ----------------------------------------------------

_HEADER_STATS = "path string, header string, n_bool bigint, n_whole bigint, n_frac bigint, n_str bigint"
_HEADER_ARROW = pa.schema([("path", pa.string()), ("header", pa.string()), ("n_bool", pa.int64()),
                           ("n_whole", pa.int64()), ("n_frac", pa.int64()), ("n_str", pa.int64())])


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        recs = []
        for path, content in zip(batch.column("path").to_pylist(),
                                 batch.column("content").to_pylist()):
            try:
                rows = read_first_sheet(content or b"")
            except Unreadable:
                continue
            if not rows:
                continue
            for idx, (kind, value) in sorted(rows[0][1].items()):
                if kind is None:
                    continue
                counts = {"bool": 0, "whole": 0, "frac": 0, "str": 0}
                for _, cells in rows[1:]:
                    k, v = cells.get(idx, (None, None))
                    if k is None:
                        continue
                    if k == "bool":
                        counts["bool"] += 1
                    elif k == "num":
                        x = float(v)
                        counts["whole" if x == int(x) else "frac"] += 1
                    else:
                        counts["str"] += 1
                recs.append({"path": path, "header": str(value), "n_bool": counts["bool"],
                             "n_whole": counts["whole"], "n_frac": counts["frac"],
                             "n_str": counts["str"]})
        if recs:
            yield pa.RecordBatch.from_pylist(recs, schema=_HEADER_ARROW)


def infer_schema(files: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per header text of the first rows: files holding it and the inferred type."""
    stats = _spread(files.select("path", "content"), partitions).mapInArrow(_header_batches, _HEADER_STATS)
    agg = stats.groupBy("header").agg(
        F.count_distinct("path").alias("n_files"),
        *[F.sum(c).alias(c) for c in ("n_bool", "n_whole", "n_frac", "n_str")])
    nums = F.col("n_whole") + F.col("n_frac")
    kind = (F.when((F.col("n_str") > 0) | ((F.col("n_bool") > 0) & (nums > 0)), F.lit("string"))
            .when(F.col("n_bool") > 0, F.lit("boolean"))
            .when((nums > 0) & (F.col("n_frac") == 0), F.lit("bigint"))
            .when(nums > 0, F.lit("double"))
            .otherwise(F.lit("string")))
    return agg.select("header", "n_files", kind.alias("inferred_type"))


_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def relative_to(root: str):
    """Column expression turning a landed file's URI back into its path under ``root``.

    Scheme and authority are ignored on both sides (``file:/x`` and
    ``file:///x`` name the same file).
    """
    prefix = re.sub(_SCHEME, "", root).rstrip("/") + "/"
    bare = F.regexp_replace(F.col("path"), _SCHEME, "")
    return F.when(bare.startswith(prefix),
                  F.substring(bare, len(prefix) + 1, 1 << 20)).otherwise(F.col("path"))
