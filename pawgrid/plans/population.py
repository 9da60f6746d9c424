"""Census workbook cells to district population, district codes and the district dimension."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.functions import text
from pawgrid.operators import ids
from pawgrid.operators.audit import RowAudit
from pawgrid.operators.common import broadcast_checked, first_by
from pawgrid.operators.filters import drop_summary_rows, drop_through_marker
from pawgrid.sources import sheets
from pawgrid.sources.store import TableStore
from pawgrid.sources.tables import Tables

log = logging.getLogger("pawgrid.population")

TITLE_ROWS = 4          # title, unit, blank and header rows at the top of each sheet
EXPECTED_DISTRICTS = 158


def district_cells(cells: DataFrame, audit: RowAudit | None = None) -> DataFrame:
    """Census cells to (city, district, population, row_no), one row per district row.

    Title rows are skipped, total/note rows and rows without a district are
    dropped, names are cleaned (※ and white space removed, 台 -> 臺) and
    population text is read as an integer (anything else -> 0).
    """
    c = cells.dropDuplicates(["sheet", "row_no"])
    if audit:
        c = audit.before(c)
    body = drop_summary_rows(c.filter(F.col("row_no") >= TITLE_ROWS), "district")
    out = body.select(F.translate("sheet", "台", "臺").alias("city"), text.clean_region("district").alias("district"),
                      text.parse_integer_text("population").alias("population"), "row_no")
    return audit.after(out) if audit else out


def population_load(cells: DataFrame, expected: int = EXPECTED_DISTRICTS) -> tuple[DataFrame, RowAudit]:
    audit = RowAudit("population_load", expected)
    return district_cells(cells, audit), audit


def population_load_job(spark: SparkSession, root: str) -> DataFrame:
    """One population figure per district, with a rows read/kept/dropped audit."""
    t = Tables(spark, root)
    df, audit = population_load(t.population_sheet)
    store = TableStore.for_input(spark, root)
    written = store.replace(df.select("city", "district", "population"), "population")
    audit.report()
    return written


def district_codes(districts: DataFrame) -> DataFrame:
    """loc_id = city code + three-digit position of the district within its city (sheet order)."""
    coded = districts.withColumn("_code", text.map_codes("city", text.CITY_CODE))
    pos = ids.group_positions(coded, ["city"], ["row_no", "district"], "_pos")
    return pos.select("city", "district", F.format_string("%s%03d", F.col("_code"), F.col("_pos")).alias("loc_id"))


def district_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """District codes from the census sheet order."""
    return district_codes(district_cells(Tables(spark, root).population_sheet))


def refresh_districts(districts: DataFrame, population: DataFrame) -> DataFrame:
    """District dimension with the latest census population; unmatched districts drop."""
    pop = population.select("city", "district", F.col("population").alias("_pop"))
    return (districts.join(pop, ["city", "district"], "inner")
            .select("loc_id", "city", "district", "area", F.col("_pop").cast("long").alias("population")))


def district_dimension_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and replace the stored district dimension with the latest population."""
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    return store.replace(refresh_districts(t.districts, district_cells(t.population_sheet)), "districts")


# A sheet's title row ("XX市各區戶數及人口數") or a bare city row names the city for the rows below it.
CITY_HEADER = r"^\s*([^\s\d]{2}[市縣])"


def fill_down_city_headers_job(spark: SparkSession, root: str) -> DataFrame:
    """Carry each city header down to the rows below it, in sheet order."""
    cells = Tables(spark, root).population_sheet.dropDuplicates(["sheet", "row_no"])
    header = F.nullif(F.regexp_extract(F.translate(F.col("district"), "台", "臺"), CITY_HEADER, 1), F.lit(""))
    marked = cells.withColumn("header", F.when(F.col("district").rlike("戶數|人口|^\\s*" + "[^\\s\\d]{2}[市縣]\\s*$"),
                                               header))
    filled = ids.fill_down(marked, "header", ["sheet"], ["row_no"], "city")
    return filled.select("sheet", "row_no", "district", "city", F.col("header").isNotNull().alias("is_header"))


# In the area workbook, a location ending in one of these heads the districts below it.
AREA_HEADER = "[市縣省]$"
AREA_TOTAL = "總計"


def area_dimension(cells: DataFrame, population: DataFrame) -> DataFrame:
    """District dimension (loc_id, city, district, area, population) from area-workbook rows.

    ``cells`` holds (sheet, row_no, location, area) in sheet order; everything
    through the second total of a sheet is header material and dropped, and a
    sheet with fewer totals fails by name. Names lose ※ and white space and 台
    becomes 臺. Headers are carried down to the rows below them. Districts
    without a census population are dropped; codes are the city code plus the
    district's three-digit position in its city.
    """
    named = cells.dropDuplicates(["sheet", "row_no"]).withColumn("_loc", text.clean_region("location"))
    named = named.withColumn("_total", F.when(F.col("_loc") == AREA_TOTAL, F.col("_loc")))
    body = drop_through_marker(named, "_total", AREA_TOTAL, 2, ["sheet"], ["row_no"])
    marked = body.withColumn("_header", F.when(F.col("_loc").rlike(AREA_HEADER), F.col("_loc")))
    filled = ids.fill_down(marked, "_header", ["sheet"], ["row_no"], "city")
    dims = filled.filter("_header is null").select(
        "city", F.col("_loc").alias("district"), text.parse_decimal_text("area", 3).alias("area"), "row_no")
    rows = dims.join(population.select("city", "district", F.col("population").cast("long")), ["city", "district"])
    coded = rows.withColumn("_code", text.map_codes("city", text.CITY_CODE))
    placed = ids.group_positions(coded, ["city"], ["row_no"], "_pos")
    return placed.select(F.format_string("%s%03d", "_code", "_pos").alias("loc_id"), "city", "district", "area",
                         "population")


def area_dimension_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the district dimension from the area workbook and the census, and replace the stored table."""
    t = Tables(spark, root)
    out = area_dimension(t.area_sheet, district_cells(t.population_sheet))
    return TableStore.for_input(spark, root).replace(out, "districts")


def census_rows(files: DataFrame, districts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """District population by workbook, and the rows that name no known district.

    ``files`` (file_name, content) are census workbooks with one sheet per city
    in any order; sheets of other names are ignored. Of rows that name the same
    district of a workbook the first counts.
    """
    cells = sheets.cells_of(files.select(F.col("file_name").alias("path"), "content"))
    rows = drop_summary_rows(sheets.sheet_rows(cells, {0: "district", 2: "population"}, TITLE_ROWS), "district")
    named = rows.select(F.col("path").alias("file_name"), F.translate("sheet", "台", "臺").alias("city"),
                        text.clean_region("district").alias("district"),
                        text.parse_integer_text("population").alias("population"), "row_no")
    dims = broadcast_checked(districts.select("loc_id", "city", "district"))
    known = named.join(broadcast_checked(districts.select("city").distinct()), "city", "left_semi")
    first = first_by(known, ["file_name", "city", "district"], ["row_no"], ["population"])
    matched = first.join(dims, ["city", "district"], "left")
    columns = ["file_name", "loc_id", "city", "district", "population"]
    return matched.filter("loc_id is not null").select(columns), matched.filter("loc_id is null").drop("loc_id")


def census_audit(files: DataFrame, kept: DataFrame, districts: DataFrame) -> DataFrame:
    """(file_name, kept, missing) per workbook: its number of districts, and those that it lacks."""
    name = F.concat("city", "district")
    every = districts.select(F.array_sort(F.collect_set(name))).scalar()
    found = kept.groupBy("file_name").agg(F.count("*").alias("kept"), F.collect_set(name).alias("_found"))
    return files.select("file_name").distinct().join(found, "file_name", "left").select(
        "file_name", F.coalesce("kept", F.lit(0)).alias("kept"),
        F.array_except(every, F.coalesce("_found", F.array().cast("array<string>"))).alias("missing"))


def census_workbook_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Population by workbook and district from the monthly census workbooks.

    Rows that name no known district are kept in the table census_quarantine,
    and census_audit tells for each workbook how many districts it gave; a
    warning names those that it lacks.
    """
    t = Tables(spark, root)
    store = TableStore.for_input(spark, root)
    rows, rejected = census_rows(t.census_workbooks, t.districts)
    kept = store.replace(rows, "census_population")
    store.replace(rejected, "census_quarantine")
    audit = store.replace(census_audit(t.census_workbooks, kept, t.districts), "census_audit")
    for r in audit.filter(F.size("missing") > 0).toLocalIterator():
        log.warning("%s has %s districts and lacks %s", r.file_name, r.kept, "、".join(r.missing))
    return kept
