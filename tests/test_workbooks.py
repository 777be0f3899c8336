"""Decoding spreadsheet bytes built in the test (made-up readings, not real files)."""

import io
import zipfile

import pytest

from failcast import schemas
from failcast.sources import workbooks as wb
from failcast.streaming import derived

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, v):
    if v is None:
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, str):
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
    return f'<c r="{ref}"><v>{v}</v></c>'


def _sheet(rows):
    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(_cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    return f'<worksheet {NS}><sheetData>{"".join(body)}</sheetData></worksheet>'


def make_xlsx(sheets):
    """An .xlsx with the given ``(name, rows)`` sheets, first one first."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                          for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets>{entries}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   f"{rels}</Relationships>")
        for i, (_, rows) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet(rows))
    return buf.getvalue()


DATA = [[3674, 3, 1, 73.2, 316, 0.95, 0.22, 0.311, 52.089, 1579, False, None],
        [3675, None, 1, 73, 284.7, None, 0.376, 0.2, 50.5, 1600, True, "  padded note "]]


def test_decode_typed_rows():
    reason, rows = wb.decode("p", make_xlsx([("readings", [schemas.WORKBOOK_HEADER, *DATA])]))
    assert reason is None and len(rows) == 2
    a, b = rows
    assert a["row_number"] == 1 and a["cycle"] == 3674 and a["pressure_kpa"] == 316.0
    assert a["fail"] is False and a["note"] is None
    assert b["preset_1"] is None and b["vib_x"] is None and b["temp_c"] == 73.0
    assert b["note"] == "  padded note " and b["fail"] is True


def test_quarantine_reasons():
    notes_first = make_xlsx([("notes", [["text"], ["hello"]]),
                             ("readings", [schemas.WORKBOOK_HEADER, *DATA])])
    assert wb.decode("p", notes_first)[0] == "unexpected_header"
    full = make_xlsx([("readings", [schemas.WORKBOOK_HEADER, *DATA])])
    assert wb.decode("p", full[: len(full) // 2])[0] == "unreadable"
    second_sheet = make_xlsx([("readings", [schemas.WORKBOOK_HEADER, *DATA]), ("notes", [["x"]])])
    assert wb.decode("p", second_sheet)[0] is None


@pytest.mark.parametrize("cell", ['<c r="A2"><v>12x</v></c>', '<c r="A2" t="s"><v>7</v></c>', '<c r="A2"><v>nan</v></c>',
                                  '<c r="B2"><v>3000000000</v></c>'])
def test_malformed_cell_sets_the_file_aside(cell):
    # The cells are damaged on purpose.
    book = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(make_xlsx([("readings", [schemas.WORKBOOK_HEADER])]))) as good, \
            zipfile.ZipFile(book, "w") as bad:
        for name in good.namelist():
            text = good.read(name).decode()
            bad.writestr(name, text.replace("</sheetData>", f'<row r="2">{cell}</row></sheetData>'))
    assert wb.decode("p", book.getvalue()) == ("unreadable", [])


def test_header_alone_is_ingested_without_rows():
    assert wb.decode("p", make_xlsx([("readings", [schemas.WORKBOOK_HEADER])])) == (None, [])


def test_folder_of_files(spark, tmp_path):
    file = tmp_path / "input" / "equipment" / "42" / "day.xlsx"
    file.parent.mkdir(parents=True)
    file.write_bytes(make_xlsx([("readings", [schemas.WORKBOOK_HEADER, *DATA])]))
    rows = wb.ingested_rows(wb.parse_workbooks(wb.workbook_folder(spark, str(tmp_path)))).collect()
    assert [(r["path"], r["unit_id"]) for r in rows] == [("input/equipment/42/day.xlsx", 42)] * 2


def test_parse_and_infer_on_spark(spark):
    files = [("input/equipment/42/a.xlsx", make_xlsx([("readings", [schemas.WORKBOOK_HEADER, *DATA])])),
             ("input/equipment/43/b.xlsx", b"not a zip"),
             ("input/equipment/44/c.xlsx", make_xlsx([("notes", [["Cycle", "Other"], [1.5, True]])]))]
    df = spark.createDataFrame([(p, len(c), c) for p, c in files], "path string, length long, content binary")
    parsed = wb.parse_workbooks(df, partitions=2)
    rows = wb.ingested_rows(parsed).collect()
    assert {r["unit_id"] for r in rows} == {42} and len(rows) == 2
    q = {r["path"]: r["reason"] for r in wb.quarantined(parsed).collect()}
    assert q == {"input/equipment/43/b.xlsx": "unreadable", "input/equipment/44/c.xlsx": "unexpected_header"}
    types = {r["header"]: (r["n_files"], r["inferred_type"]) for r in wb.infer_schema(df, 2).collect()}
    assert types["Cycle"] == (2, "double") and types["Fail"] == (1, "boolean")
    assert types["Note"] == (1, "string") and types["Preset_1"] == (1, "bigint")
    assert types["Other"] == (1, "boolean")


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    few = 4 * spark.sparkContext.defaultParallelism
    for k in range(max(few, 32) + 8):  # one made-up file in each folder
        (tmp_path / f"in/{k}").mkdir(parents=True)
        (tmp_path / f"in/{k}/a.xlsx").write_bytes(b"no workbook")
    query = derived.start_workbook_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert derived.read_quarantine(spark, f"{tmp_path}/out").count() == max(few, 32) + 8
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(query.runId) for s in tracker.getJobInfo(j).stageIds]
    listed = [s.numTasks for s in stages if s and s.numTasks > few]
    assert stages and not listed
