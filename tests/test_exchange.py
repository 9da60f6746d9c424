"""Files that lose nothing: CSV and JSON round trips of awkward values, and lists with different headers."""

import csv
import datetime as dt
import glob
import io
import json
import os
from collections import Counter

import pytest

from pawgrid.plans import exchange
from pawgrid.sources import files
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import Tables

# Made-up values that careless CSV or JSON handling changes.
AWKWARD = [None, " lead", "trail ", " ", "\t", "　全形　", 'say "hi"', '"', '""', '"quoted"', "a,b", ",", "back\\slash", "end\\",
           '\\"', "line\nbreak", "\r", "cr\r\nlf", "\n", "NA", "nan", "null", "NULL", "None", "-", "#x", "'", "0912",
           "1e5", "𠮷野家🐶", "é", "﻿mark", "{}", "[]", "a" * 70000, "true", "<b>&amp;</b>", "2024-01-01"]


def test_csv_returns_every_value(spark, tmp_path):
    at = dt.datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [(i, v, v, 0.1 + i / 3, at + dt.timedelta(microseconds=i), at) for i, v in enumerate(AWKWARD)]
    rows += [(None, None, None, None, None, None), (90, "", "x", 1e-300, at, at), (91, "x", "", float("inf"), at, at)]
    df = spark.createDataFrame(rows, "i int, first string, last string, d double, t timestamp_ntz, z timestamp")
    df = df.select("first", "i", "d", "t", "z", "last")
    want = Counter(tuple(None if v == "" else v for v in r) for r in df.collect())
    for bom in (False, True):
        path = str(tmp_path / f"csv-{bom}")
        files.write_csv(df, path, bom=bom)
        assert Counter(map(tuple, files.read_csv(spark, path, df.schema).collect())) == want
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert Counter(map(tuple, files.read_csv(spark, path, df.schema).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("which", ["root_mid", "root_odd"])
def test_store_handover(spark, request, which):
    root = request.getfixturevalue(which)
    want = Counter(tuple(None if v == "" else v for v in r) for r in Tables(spark, root).pet_stores.collect())
    for _ in range(2):
        assert Counter(map(tuple, exchange.store_csv_handover_job(spark, root).collect())) == want


def test_json_arrays_return_every_record(spark, tmp_path):
    rows = [(v, "x", v, None, "N") for v in [*AWKWARD, ""]] + [(None,) * 5] * 3 + [("twice",) * 5] * 2
    df = spark.createDataFrame(rows, exchange.BOARDING_SCHEMA).repartition(3)
    store = TableStore(spark, str(tmp_path / "store"), "json")
    folder = str(tmp_path / "json")
    files.write_json_arrays(df, folder, df["state_flag"].isNull() | (df["legalname"] == "x"), records_per_file=5)
    texts = [open(p, encoding="utf-8").read() for p in glob.glob(f"{folder}/*/*.txt")]
    arrays = [json.loads(t) for t in texts]
    assert sum(map(len, arrays)) == len(rows) and max(map(len, arrays)) <= 5
    assert {} in [r for a in arrays for r in a] and any(r.get("animaltype", 1) is None for a in arrays for r in a)
    # An empty array, and one whose keys come in another order over several lines.
    os.makedirs(f"{folder}/file=90")
    for name, text in [("a", "[]"), ("b", '[\n{"state_flag": "Y",\n "legalname": "甲"}\n,\n{}\n]\n')]:
        with open(f"{folder}/file=90/{name}.txt", "w", encoding="utf-8") as f:
            f.write(text)
    got = Counter(map(tuple, exchange.load_boarding_register(spark, folder, store).collect()))
    assert got == Counter(rows) + Counter([("甲", None, None, None, "Y"), (None,) * 5])
