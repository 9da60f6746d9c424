"""Workbook cells from hand-built .xlsx files, through to district population."""

import os
import tempfile
import zipfile

from pawgrid.plans.population import population_load
from pawgrid.sources.sheets import read_sheets, sheet_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _sheet_xml(rows):
    out = []
    for r, cells in rows:
        cs = []
        for ref, kind, value in cells:
            if kind == "s":
                cs.append(f'<c r="{ref}{r}" t="s"><v>{value}</v></c>')
            elif kind == "inline":
                cs.append(f'<c r="{ref}{r}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                cs.append(f'<c r="{ref}{r}"><v>{value}</v></c>')
        out.append(f'<row r="{r}">{"".join(cs)}</row>')
    return f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{"".join(out)}</sheetData></worksheet>'


def write_workbook(path, sheets, shared):
    # A made-up census workbook: one sheet per city, four title rows, totals and notes at the end.
    with zipfile.ZipFile(path, "w") as z:
        sst = "".join(s if s.startswith("<r>") else f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {NS}>{sst}</sst>')
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {NS} {RNS}><sheets>' + "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships">' + "".join(
                       f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets))) + "</Relationships>")
        for i, (_, rows) in enumerate(sheets):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", _sheet_xml(rows))


def test_workbook_to_population(spark):
    d = tempfile.mkdtemp(prefix="pawgrid-xlsx-")
    shared = ["臺北市各區戶數及人口數", "單位：人", "區域別", "戶數", "人口數", "中正區", "大同區", "合計",
              "註：資料來源", "<si><r><t>※</t></r><r><t>大安區</t></r></si>"]
    taipei = [(1, [("A", "s", 0)]), (2, [("A", "s", 1)]), (4, [("A", "s", 2), ("B", "s", 3), ("C", "s", 4)]),
              (5, [("A", "s", 5), ("B", "n", 6000), ("C", "inline", "150,123")]),
              (6, [("A", "s", 6), ("B", "n", 5000), ("C", "n", 120456)]),
              (7, [("A", "s", 9), ("B", "n", 9000), ("C", "inline", "-")]),
              (8, [("A", "s", 7), ("C", "n", 270579)]), (9, [("A", "s", 8)])]
    taichung = [(1, [("A", "inline", "台中市")]), (5, [("A", "inline", " 西 區"), ("C", "n", 110000)])]
    write_workbook(os.path.join(d, "census.xlsx"), [("臺北市", taipei), ("台中市", taichung)], shared)
    cells = read_sheets(spark, d)
    got = {(r.sheet, r.row_no, r.col_no): r.value for r in cells.collect()}
    assert got[("臺北市", 4, 2)] == "150,123" and got[("臺北市", 6, 0)] == "※大安區"
    assert got[("臺北市", 5, 1)] == "5000" and ("臺北市", 2, 0) not in got
    rows = sheet_rows(cells, {0: "district", 1: "household", 2: "population"})
    pop, _ = population_load(rows)
    assert sorted(map(tuple, pop.select("city", "district", "population").collect())) == [
        ("臺中市", "西區", 110000), ("臺北市", "中正區", 150123), ("臺北市", "大同區", 120456), ("臺北市", "大安區", 0)]
