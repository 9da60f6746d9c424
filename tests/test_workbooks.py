"""Binary workbooks written here by hand, the given census workbooks, and the area workbook."""

import struct

import pytest

from pawgrid.plans import population as P
from pawgrid.sources import sheets, xls
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import Tables


def record(kind, data=b""):
    return struct.pack("<2H", kind, len(data)) + data


def string(text, wide=True, runs=0):
    data = text.encode("utf-16le" if wide else "latin-1")
    head = struct.pack("<HB", len(text.encode("utf-16le")) // 2, wide | (8 if runs else 0))
    return head + (struct.pack("<H", runs) if runs else b"") + data + b"\0" * 4 * runs


def compound_file(stream):
    """A compound file with ``stream`` as its workbook; streams under 4096 bytes lie in small sectors."""
    small = len(stream) < 4096
    size = 64 if small else 512
    body = stream + b"\0" * (-len(stream) % 512)
    sectors = len(body) // 512
    chain = [*range(1, sectors), 0xFFFFFFFE]
    table = chain + [0xFFFFFFFE, 0xFFFFFFFE, 0xFFFFFFFD]
    inner = [*range(1, -(-len(stream) // size)), 0xFFFFFFFE]

    def entry(name, kind, start, length):
        text = name.encode("utf-16le")
        return (text + b"\0" * (64 - len(text)) + struct.pack("<H", len(text) + 2) + bytes([kind]) + b"\0" * 49
                + struct.pack("<3I", start, length, 0))

    directory = entry("Root Entry", 5, 0 if small else 0xFFFFFFFE, len(body) if small else 0) + entry(
        "Workbook", 2, 0, len(stream))
    header = xls.SIGNATURE + b"\0" * 16 + struct.pack("<5H", 0x3E, 3, 0xFFFE, 9, 6) + b"\0" * 10 + struct.pack(
        "<9I", 1, sectors, 0, 4096, sectors + 1 if small else 0xFFFFFFFE, 1 if small else 0, 0xFFFFFFFE, 0, sectors + 2)

    def sector(numbers):
        return struct.pack(f"<{len(numbers)}I", *numbers) + b"\xff" * (512 - 4 * len(numbers))

    return (header + b"\xff" * (512 - len(header)) + body + directory + b"\0" * 256 + sector(inner if small else [])
            + sector(table))


@pytest.mark.parametrize("padding", [0, 5000])
def test_cells_of_a_binary_workbook(padding):
    long = "長" * 10 + "🐶" + "x" * 20
    whole = string("plain", wide=False) + string("粗體", runs=2) + string(long) + string("")
    # The table breaks off inside the long string and goes on in a record of its own, there in one byte a letter.
    cut = whole.index("x".encode("utf-16le") * 20) + 10
    rest = b"\0" + b"x" * 15 + string("")
    strings = record(xls.STRINGS, struct.pack("<2I", 4, 4) + whole[:cut]) + record(xls.CONTINUE, rest)
    filler = record(0x99, b"\0" * padding)

    def sheets_at(first, second):
        return (record(0x809, b"\0" * 16) + record(xls.SHEET, struct.pack("<I2xBB", first, 2, 1) + "甲乙".encode("utf-16le"))
                + record(xls.SHEET, struct.pack("<I2xBB", second, 1, 0) + b"B") + strings + filler + record(xls.END))

    one = record(0x809, b"\0" * 16) + b"".join(
        record(xls.TEXT, struct.pack("<3HI", i, 0, 0, i)) for i in range(4)) + record(
        xls.NUMBER, struct.pack("<3Hd", 4, 2, 0, 1234.5)) + record(xls.END)
    two = record(0x809, b"\0" * 16) + record(xls.RK, struct.pack("<3HI", 0, 1, 0, (-7 & 0x3FFFFFFF) << 2 | 2)) + record(
        xls.MANY_RK, struct.pack("<2H", 1, 3) + struct.pack("<HI", 0, 12345 << 2 | 3)
        + struct.pack("<HI", 0, struct.unpack("<2I", struct.pack("<d", 2.5))[1]) + struct.pack("<H", 4)) + record(xls.END)
    start = len(sheets_at(0, 0))
    content = compound_file(sheets_at(start, start + len(one)) + one + two)
    assert sheets.workbook_cells("f", content) == [
        ("f", "甲乙", 0, 0, "plain"), ("f", "甲乙", 1, 0, "粗體"), ("f", "甲乙", 2, 0, long), ("f", "甲乙", 4, 2, "1234.5"),
        ("f", "B", 0, 1, "-7"), ("f", "B", 1, 3, "123.45"), ("f", "B", 1, 4, "2.5")]


def test_census_workbooks(spark, root_mid, caplog):
    rows = P.census_workbook_load_job(spark, root_mid).collect()
    store = TableStore.for_input(spark, root_mid)
    districts = {(d.city, d.district): d.loc_id for d in Tables(spark, root_mid).districts.collect()}
    assert len({(r.file_name, r.loc_id) for r in rows}) == len(rows)
    assert all(districts[r.city, r.district] == r.loc_id for r in rows)
    assert sum(r.population > 0 for r in rows) > 0.9 * len(rows)
    # Each workbook gives its districts or says which ones it lacks, in a warning too.
    audit = store.read("census_audit").collect()
    assert {r.file_name for r in audit} == {r.file_name for r in Tables(spark, root_mid).census_workbooks.collect()}
    for r in audit:
        assert r.kept + len(r.missing) == len(districts)
        assert not r.missing or any(r.file_name in m and r.missing[0] in m for m in caplog.messages)
    assert all((r.city, r.district) not in districts for r in store.read("census_quarantine").collect())


def test_first_row_of_a_district_counts(spark, monkeypatch):
    # Made-up cells in place of a workbook: a repeated district, numbers in several forms, unknown names and sheets.
    lines = [("台北市", 4, " ※大安 區", "1,234"), ("台北市", 5, "大安區", "9"), ("台北市", 6, "中正區", "-"),
             ("台北市", 7, "舊區", "5"), ("台北市", 8, "合計", "7"), ("台北市", 9, "註：中正區", "7"),
             ("海口縣", 4, "大安區", "8"), ("台北市", 3, "中正區", "3")]
    cells = [("f.xls", s, row, c, v) for s, row, a, n in lines for c, v in ((0, a), (2, n))]
    monkeypatch.setattr(sheets, "cells_of", lambda files: spark.createDataFrame(cells, sheets.CELL_SCHEMA))
    files = spark.createDataFrame([("f.xls", b"")], "file_name string, content binary")
    districts = spark.createDataFrame([("TPE001", "臺北市", "中正區"), ("TPE002", "臺北市", "大安區")],
                                      "loc_id string, city string, district string")
    kept, rejected = P.census_rows(files, districts)
    assert sorted(map(tuple, kept.collect())) == [("f.xls", "TPE001", "臺北市", "中正區", 0),
                                                  ("f.xls", "TPE002", "臺北市", "大安區", 1234)]
    assert [r.district for r in rejected.collect()] == ["舊區"]


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_area_workbook(spark, request, which):
    root = request.getfixturevalue(which)
    t = Tables(spark, root)
    people = {(r.city, r.district): r.population for r in P.district_cells(t.population_sheet).collect()}
    want, city, totals, position = set(), None, 0, {}
    for row in sorted({tuple(r[:5]) for r in t.area_sheet.select("row_no", "location", "area", "sheet", "sheet").collect()}):
        name = "".join(row[1].replace("※", "").split()).replace("台", "臺")
        if totals < 2:
            totals += name == "總計"
        elif name[-1] in "市縣省":
            city = name
        elif (city, name) in people:
            position[city] = position.get(city, 0) + 1
            code = {"新北市": "NTP", "臺北市": "TPE", "桃園市": "TYN", "臺中市": "TXG", "臺南市": "TNN", "高雄市": "KHH"}[city]
            area = row[2] and row[2].replace(",", "")
            area = round(float(area), 3) if area and area.replace(".", "").isdigit() else None
            want.add((f"{code}{position[city]:03d}", city, name, area, people[city, name]))
    assert want and set(map(tuple, P.area_dimension_load_job(spark, root).collect())) == want
