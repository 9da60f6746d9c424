"""File sources and sinks on small hand-made files."""

import os
import tempfile

from pyspark.sql import types as T

from pawgrid.plans.discovery import hits_from_payloads, places_from_payloads
from pawgrid.sources import files

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("phone", T.StringType()),
                       T.StructField("rating", T.DoubleType())])


def scratch():
    return tempfile.mkdtemp(prefix="pawgrid-src-")


def test_csv_with_bom_reordered_columns_and_multiline(spark):
    d = scratch()
    with open(os.path.join(d, "a.csv"), "w", encoding="utf-8") as f:
        f.write('\ufeffphone,rating,id\n"0912345678",4.5,s1\n"02-1234\n5678",,s2\n')
    rows = sorted(files.read_csv(spark, d, SCHEMA).collect())
    assert [tuple(r) for r in rows] == [("s1", "0912345678", 4.5), ("s2", "02-1234\n5678", None)]


def test_write_csv_with_bom_round_trip(spark):
    d = os.path.join(scratch(), "out")
    df = spark.createDataFrame([("s1", "0212345678", 4.0), ("s2", None, None)], SCHEMA)
    files.write_csv(df.coalesce(1), d, bom=True)
    part = [p for p in os.listdir(d) if p.endswith(".csv")][0]
    with open(os.path.join(d, part), "rb") as f:
        assert f.read(3) == b"\xef\xbb\xbf"
    assert sorted(map(tuple, files.read_csv(spark, d, SCHEMA).collect()), key=str) == sorted(
        map(tuple, df.collect()), key=str)


def test_read_or_empty(spark):
    missing = os.path.join(scratch(), "none")
    empty = files.read_or_empty(spark, missing, SCHEMA)
    assert empty.count() == 0 and empty.schema == SCHEMA


def test_json_records_and_envelopes(spark):
    d = scratch()
    with open(os.path.join(d, "s.json"), "w", encoding="utf-8") as f:
        f.write('[{"ID": "1", "Lon": 121.5}, {"ID": "2", "Lon": null}]')
    assert sorted(r.ID for r in files.read_json_records(spark, d).collect()) == ["1", "2"]
    rec = T.StructType([T.StructField("AreaID", T.IntegerType()), T.StructField("fld02", T.LongType())])
    env = spark.createDataFrame([
        ("A", '{"Message": "[{\\"AreaID\\": 100, \\"fld02\\": 3}, {\\"AreaID\\": 103, \\"fld02\\": 0}]"}'),
        ("V", '{"Message": "查無資料"}'),
        ("C", '{"Message": "server busy"}'),
        ("S", "not json"),
    ], "city string, payload string")
    got = sorted(tuple(r) for r in files.unwrap_envelope(env, rec, keep=["city"]).collect())
    assert got == [("A", 100, 3), ("A", 103, 0)]


def test_gml_hole_multipolygon_and_gml2(spark):
    # Made-up boundaries: a square with a hole (GML 3, lat lng order) and two GML 2 triangles.
    doc = """<ogr:FeatureCollection xmlns:ogr="x" xmlns:gml="y">
<gml:featureMember><ogr:F><ogr:geom><gml:MultiSurface><gml:surfaceMember><gml:Polygon>
<gml:exterior><gml:LinearRing><gml:posList>0 0 0 4 4 4 4 0 0 0</gml:posList></gml:LinearRing></gml:exterior>
<gml:interior><gml:LinearRing><gml:posList>1 1 2 1 2 2 1 1</gml:posList></gml:LinearRing></gml:interior>
</gml:Polygon></gml:surfaceMember></gml:MultiSurface></ogr:geom><ogr:名稱>甲市</ogr:名稱><ogr:行政區域代碼>1</ogr:行政區域代碼>
</ogr:F></gml:featureMember>
<gml:featureMember><ogr:F><ogr:名稱> 乙市 </ogr:名稱><ogr:geom><gml:MultiPolygon>
<gml:polygonMember><gml:Polygon><gml:outerBoundaryIs><gml:LinearRing><gml:coordinates>10,20 11,20 10,21 10,20</gml:coordinates></gml:LinearRing></gml:outerBoundaryIs></gml:Polygon></gml:polygonMember>
<gml:polygonMember><gml:Polygon><gml:outerBoundaryIs><gml:LinearRing><gml:coordinates>12,20 13,20 12,21 12,20</gml:coordinates></gml:LinearRing></gml:outerBoundaryIs></gml:Polygon></gml:polygonMember>
</gml:MultiPolygon></ogr:geom></ogr:F></gml:featureMember></ogr:FeatureCollection>"""
    d = scratch()
    with open(os.path.join(d, "b.gml"), "w", encoding="utf-8") as f:
        f.write(doc)
    got = {r.name: r for r in files.read_boundaries(spark, d).collect()}
    a, b = got["甲市"], got["乙市"]
    assert a.code == "1" and b.code is None
    assert [[(p.lng, p.lat) for p in ring] for ring in a.polygons[0]] == [
        [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (1, 2), (2, 2), (1, 1)]]
    assert len(b.polygons) == 2 and [(p.lng, p.lat) for p in b.polygons[1][0]] == [
        (12, 20), (13, 20), (12, 21), (12, 20)]


def test_register_views_layers(spark):
    base = spark.createDataFrame([(1, 2.0), (1, 4.0), (2, 1.0)], "k int, v double")
    files.register_views(spark, base_values=base)
    files.register_views(spark, per_key=spark.sql("SELECT k, avg(v) AS m FROM base_values GROUP BY k"))
    assert sorted(map(tuple, spark.sql("SELECT * FROM per_key").collect())) == [(1, 3.0), (2, 1.0)]


def test_search_and_detail_responses(spark):
    # Made-up API responses: three hits (one without a location), an error page and unreadable text.
    search = spark.createDataFrame([
        ("p1", '{"status": "OK", "results": [{"name": "甲", "place_id": "A", "business_status": "OPERATIONAL", '
               '"geometry": {"location": {"lat": 25.0, "lng": 121.5}}}, {"name": "乙", "place_id": "B"}, '
               '{"name": "丙", "place_id": "C", "business_status": "CLOSED_PERMANENTLY", '
               '"geometry": {"location": {"lng": 120.1, "lat": 22.9}}}]}'),
        ("p2", '{"status": "ZERO_RESULTS", "results": []}'),
        ("p3", "<html>busy</html>"),
    ], "point string, payload string")
    got = sorted(tuple(r) for r in hits_from_payloads(search, ["point"]).collect())
    assert got == [("p1", "丙", "C", "CLOSED_PERMANENTLY", 22.9, 120.1), ("p1", "乙", "B", None, None, None),
                   ("p1", "甲", "A", "OPERATIONAL", 25.0, 121.5)]
    details = spark.createDataFrame([
        ("A", "甲店", '{"status": "OK", "result": {"name": "甲", "adr_address": "<span class=\\"street-address\\">'
                      '中山路1號</span>, <span class=\\"locality\\">臺北市</span>", "formatted_phone_number": '
                      '"02 1234 5678", "reviews": [{"time": 5}, {"time": 9}]}}'),
        ("B", "乙店", '{"status": "NOT_FOUND"}'),
    ], "place_id string, name string, payload string")
    rows = {r.place_id: r for r in places_from_payloads(details).collect()}
    assert (rows["A"].name, rows["A"].address, rows["A"].phone, rows["A"].review_times) == (
        "甲", "中山路1號, 臺北市", "0212345678", [5, 9])
    assert rows["B"].name == "乙店" and rows["B"].address is None and rows["B"].review_times is None
