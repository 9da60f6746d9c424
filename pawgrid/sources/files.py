"""File sources and sinks: CSV, JSON records, API envelopes, GML boundaries, named views.

Readers match columns by name and conform them to an explicit schema, so a
file whose columns come in another order, or carry a byte-order mark on the
first header, still loads correctly. Every reader is a distributed Spark read;
nothing is loaded on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"
# Marker an empty API page carries instead of a JSON array ("no data found").
NO_DATA = "查無資料"

# CSV text is taken as it is: doubled quotes are the only escape, and white space is kept.
PLAIN_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their types; raise when one is missing.

    A byte-order mark or surrounding spaces on a column name are ignored.
    """
    names = {c.replace(BOM, "").strip(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name not in names]
    if missing:
        raise ValueError(f"missing columns {missing}; have {list(names)}")
    return df.select([F.col(f"`{names[f.name]}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """UTF-8 CSV with a header row, quoted multi-line fields allowed, conformed to ``schema``.

    Every field is read as text first and then cast, so phone numbers and
    ids keep their leading zeros when the schema says string.
    """
    reader = (spark.read.option("header", True).option("multiLine", True).option("encoding", "UTF-8")
              .option("mode", "FAILFAST"))
    for option, value in PLAIN_CSV.items():
        reader = reader.option(option, value)
    return conform_to(reader.csv(path), schema)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` conformed to ``schema``, or an empty table of that schema when absent."""
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return conform_to(spark.read.format(fmt).load(path), schema)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Open-data JSON: files holding one JSON array of records (or one record per line)."""
    reader = spark.read.option("multiLine", True).option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def unwrap_envelope(df: DataFrame, schema: T.StructType, col: str = "payload",
                    message_field: str = "Message", keep: Sequence[str] = ()) -> DataFrame:
    """Rows carried in API envelopes: ``{"Message": "<JSON array as a string>"}``.

    The array's records are parsed with ``schema`` and returned one per row,
    together with the ``keep`` columns of their envelope. An envelope whose
    message is the no-data marker, or is not a JSON array, gives no rows.
    """
    env = F.from_json(F.col(col), T.StructType([T.StructField(message_field, T.StringType())]))
    message = F.trim(env[message_field])
    records = F.when(message.startswith("[") & (message != F.lit(NO_DATA)),
                     F.from_json(message, T.ArrayType(schema)))
    exploded = df.select(*keep, F.explode(records).alias("_r"))
    return exploded.select(*keep, "_r.*")


def write_csv(df: DataFrame, path: str, header: bool = True, bom: bool = False, mode: str = "errorifexists") -> None:
    """Write UTF-8 CSV part files that lose nothing; with ``bom`` each file starts with a byte-order mark.

    Text keeps its white space, quotes, backslashes and line breaks, and
    ``read_csv`` returns it as it was, except that empty text becomes null. Times
    are written with microseconds, and instants with their offset from UTC. The mark is
    written by prefixing the first header name, so it needs ``header``. By default
    an existing ``path`` makes the write fail rather than be replaced.
    """
    def as_text(field: T.StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            column = F.date_format(column, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        return column.cast("string").alias(field.name)

    out = df.select([as_text(f) for f in df.schema.fields])
    if bom:
        if not header:
            raise ValueError("a byte-order mark is written with the header row")
        out = out.withColumnRenamed(df.columns[0], BOM + df.columns[0])
    writer = out.write.mode(mode).option("header", header).option("encoding", "UTF-8").option("lineSep", "\n")
    for option, value in PLAIN_CSV.items():
        writer = writer.option(option, value)
    writer.csv(path)


def write_json_arrays(df: DataFrame, path: str, leave_out_nulls: Column | None = None,
                      records_per_file: int = 4096) -> None:
    """Write JSON files that each hold one array of records, as open-data sites deliver them.

    Where ``leave_out_nulls`` is true, a record lacks the keys of its nulls; elsewhere
    they are written as null. Each file lies in a folder of its own and has so
    many records at most, so no task gathers more than that. ``read_json_records``
    reads them back.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    short = F.to_json(record, {"ignoreNullFields": "true"})
    text = F.to_json(record, {"ignoreNullFields": "false"})
    if leave_out_nulls is not None:
        text = F.when(leave_out_nulls, short).otherwise(text)
    numbered = df.select(text.alias("record"), F.monotonically_increasing_id().alias("row"))
    files = numbered.groupBy(F.expr(f"row div {records_per_file}").alias("file")).agg(
        F.concat(F.lit("["), F.array_join(F.collect_list("record"), ",\n"), F.lit("]")).alias("value"))
    files.write.partitionBy("file").text(path)


def register_views(spark: SparkSession, **frames: DataFrame) -> list[str]:
    """Register each frame as a temporary view under its keyword name; later views may query earlier ones."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)


# ---------------------------------------------------------------- GML boundaries

_RING_XML = "struct<LinearRing: struct<posList: string>>"
_POLYGON_XML = f"struct<exterior: {_RING_XML}, interior: array<{_RING_XML}>>"


def boundary_features(docs: DataFrame, text_col: str = "value", keep: Sequence[str] = (),
                      feature_tag: str = "PUB_行政區域", name_tag: str = "名稱", code_tag: str = "行政區域代碼",
                      shape_tag: str = "涵蓋範圍") -> DataFrame:
    """(keep..., name, code, polygons) per area of GML 3 documents, with points in longitude, latitude order.

    Spark's XML parser reads the areas; polygons have the shape that
    ``parse_boundaries`` gives, each with its outer ring first.
    """
    shape = f"struct<MultiSurface: struct<surfaceMember: array<struct<Polygon: {_POLYGON_XML}>>>>"
    feature = f"struct<`{name_tag}`: string, `{code_tag}`: string, `{shape_tag}`: {shape}>"
    schema = f"featureMember array<struct<`{feature_tag}`: array<{feature}>>>"
    read = F.from_xml(F.col(text_col), schema, {"ignoreNamespace": "true", "mode": "FAILFAST"})
    members = docs.select(*keep, F.explode(read["featureMember"]).alias("_m"))
    areas = members.select(*keep, F.explode(F.col(f"_m.`{feature_tag}`")).alias("_a"))

    def ring(r: Column) -> Column:
        numbers = F.split(F.trim(F.regexp_replace(r["LinearRing"]["posList"], r"\s+", " ")), " ")
        return F.transform(F.sequence(F.lit(1), F.size(numbers), F.lit(2)), lambda k: F.struct(
            F.element_at(numbers, k).cast("double").alias("lng"),
            F.element_at(numbers, k + 1).cast("double").alias("lat")))

    def rings(member: Column) -> Column:
        polygon = member["Polygon"]
        holes = F.coalesce(polygon["interior"], F.array().cast(f"array<{_RING_XML}>"))
        return F.transform(F.concat(F.array(polygon["exterior"]), holes), ring)

    area = F.col("_a")
    return areas.select(*keep, F.trim(area[name_tag]).alias("name"), F.trim(area[code_tag]).alias("code"),
                        F.transform(area[shape_tag]["MultiSurface"]["surfaceMember"], rings).alias("polygons"))


_FEATURE = r"(?s)<(?:\w+:)?featureMember\b[^>]*>(.*?)</(?:\w+:)?featureMember\s*>"
_POLYGON = r"(?s)<(?:\w+:)?Polygon\b[^>]*>.*?</(?:\w+:)?Polygon\s*>"
_RING = r"(?s)<(?:\w+:)?(?:exterior|interior|outerBoundaryIs|innerBoundaryIs)\b[^>]*>(.*?)" \
        r"</(?:\w+:)?(?:exterior|interior|outerBoundaryIs|innerBoundaryIs)\s*>"
_POS_LIST = r"(?s)<(?:\w+:)?(?:posList|coordinates)\b[^>]*>(.*?)</(?:\w+:)?(?:posList|coordinates)\s*>"


def _property(feature: Column, name: str) -> Column:
    pattern = r"(?s)<(?:\w+:)?" + name + r"(?=[\s/>])[^>]*>\s*(.*?)\s*</(?:\w+:)?" + name + r"\s*>"
    return F.nullif(F.regexp_extract(feature, pattern, 1), F.lit(""))


def _ring_points(ring: Column, lat_first: bool) -> Column:
    """Points of one ring from a posList ("a b a b ...") or GML 2 coordinates ("x,y x,y ...")."""
    text = F.regexp_extract(ring, _POS_LIST, 1)
    nums = F.filter(F.split(F.regexp_replace(F.trim(text), r"[,\s]+", " "), " "), lambda s: s != "")
    vals = F.transform(nums, lambda s: s.cast("double"))
    is_gml2 = ring.rlike(r"<(?:\w+:)?coordinates\b")
    first_is_lat = F.lit(lat_first) & ~is_gml2

    def point(k):
        a, b = F.element_at(vals, k * 2 + 1), F.element_at(vals, k * 2 + 2)
        return F.struct(F.when(first_is_lat, b).otherwise(a).alias("lng"),
                        F.when(first_is_lat, a).otherwise(b).alias("lat"))
    last = (F.size(vals) / 2 - 1).cast("int")
    return F.when(F.size(vals) >= 2, F.transform(F.sequence(F.lit(0), last), point))


def parse_boundaries(docs: DataFrame, name_tag: str, code_tag: str, text_col: str = "value",
                     lat_first: bool = True) -> DataFrame:
    """(name, code, polygons) per GML feature of the documents in ``text_col``.

    polygons is array<array<array<struct<lng, lat>>>>: polygons -> rings ->
    points, the outer ring first. GML 3 posLists are read in (lat, lng)
    order when ``lat_first`` (EPSG:4326 axis order), GML 2 coordinates are
    (lng, lat).
    """
    features = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(_FEATURE), 1)).alias("f"))
    polys = F.regexp_extract_all(F.col("f"), F.lit(_POLYGON), 0)
    rings = F.transform(polys, lambda p: F.transform(F.regexp_extract_all(p, F.lit(_RING), 1),
                                                     lambda r: _ring_points(r, lat_first)))
    return features.select(_property(F.col("f"), name_tag).alias("name"),
                           _property(F.col("f"), code_tag).alias("code"), rings.alias("polygons"))


def read_boundaries(spark: SparkSession, path: str, name_tag: str = "名稱", code_tag: str = "行政區域代碼",
                    lat_first: bool = True) -> DataFrame:
    """Named multipolygons from GML files; each file is read whole, files in parallel."""
    docs = spark.read.text(path, wholetext=True)
    return parse_boundaries(docs, name_tag, code_tag, "value", lat_first)
