"""Column functions for addresses, names, phones and scraped labels.

All are built-in Spark expressions (regexp, translate, replace), so they stay
inside whole-stage code generation. Java regexes need ``(?U)`` for ``\\d`` and
``\\s`` to mean Unicode digits and white space.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pawgrid.functions import chinese

# Ordered fixes applied to addresses after character conversion.
ADDRESS_REPLACEMENTS = [
    ("台灣", "臺灣"), ("霧峯", "霧峰"), ("中壢市", "中壢區"), ("省", ""), ("萬裏", "萬里"),
    ("區區", "區"), ("台南", "臺南"), ("台北", "臺北"), ("台中", "臺中"),
]

# Store names holding any of these words announce a closure.
CLOSURE_WORDS = ["停業", "歇業", "暫停營業", "暫停服務", "停止營業", "停止服務"]

# Text read as missing (compared trimmed and case-blind).
NULL_TOKENS = ["nan", "none", ""]
NO_INFO = "無此資訊"

# Address patterns: normal "XX市YYY區", reversed "XX區, XX市", district only "灣YY區".
CITY_DISTRICT = r"(?U)([^\d\s]{2}市)([^\d\s]{1,3}區)"
DISTRICT_CITY = r"(?U)([^\d\s]{2}區)([^\d\s]{2}市)"
DISTRICT_ONLY = r"(?U)灣([^\d\s]{1,2}區)"
# Road-type characters that leak into a district capture; 路竹 is a real district.
DISTRICT_NOISE = r"路(?!竹)|[街巷弄段道]"

# Registry city codes and city names; census/registry city name codes for district ids.
REGISTRY_CITY = {"A": "新北市", "V": "臺北市", "C": "桃園市", "S": "臺中市", "U": "臺南市", "W": "高雄市"}
CITY_CODE = {"新北市": "NTP", "臺北市": "TPE", "桃園市": "TYN", "臺中市": "TXG", "臺南市": "TNN", "高雄市": "KHH"}
# Postcodes that tell which city a cityless 北區 / 南區 belongs to.
POSTCODE_CITY = {"704": "臺南市", "702": "臺南市", "404": "臺中市", "402": "臺中市"}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def literal_map(mapping: dict) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def map_codes(col, mapping: dict) -> Column:
    """Code -> value through a literal map; unknown codes give null."""
    return F.try_element_at(literal_map(mapping), _c(col))


def to_traditional(col) -> Column:
    """Simplified characters to traditional; 后 -> 後 except in 后里."""
    c = F.regexp_replace(_c(col), "后(?!里)", "後")
    return F.translate(c, *chinese.conversion())


def normalize_address(col) -> Column:
    """One traditional-character spelling of an address (null stays null)."""
    c = to_traditional(col)
    for old, new in ADDRESS_REPLACEMENTS:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def _extract(col: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(col, pattern, group), F.lit(""))


def clean_district(col) -> Column:
    """Remove 路 街 巷 弄 段 道 from a district capture, keeping 路 of 路竹."""
    return F.regexp_replace(_c(col), DISTRICT_NOISE, "")


def city_district(address) -> Column:
    """struct(city, district) read from a normalized address.

    Normal form first, then the reversed form overrides it, then a
    district-only form after 灣 overrides the district.
    """
    a = _c(address)
    a_city, a_dist = _extract(a, CITY_DISTRICT, 1), _extract(a, CITY_DISTRICT, 2)
    b_dist, b_city = _extract(a, DISTRICT_CITY, 1), _extract(a, DISTRICT_CITY, 2)
    c_dist = _extract(a, DISTRICT_ONLY, 1)
    b_hit = a.rlike(DISTRICT_CITY)
    city = F.when(b_hit, b_city).otherwise(a_city)
    district = F.coalesce(c_dist, F.when(b_hit, b_dist).otherwise(a_dist))
    return F.struct(city.alias("city"), clean_district(district).alias("district"))


def strip_decorations(col) -> Column:
    """Drop a leading 3-5 digit postcode, bracketed notes and a leading 臺灣/台灣; trim."""
    c = F.regexp_replace(_c(col), r"^[0-9]{3,5}", "")
    c = F.regexp_replace(c, r"\([^)]*\)|（[^）]*）", "")
    c = F.regexp_replace(c, r"^(臺灣|台灣)", "")
    return F.trim(c)


def strip_label(col) -> Column:
    """Text after the last full-width colon, without white space; empty -> null."""
    c = F.substring_index(_c(col), "：", -1)
    return F.nullif(F.regexp_replace(c, r"(?U)\s+", ""), F.lit(""))


def clean_region(col) -> Column:
    """Remove ※ and all white space, unify 台 to 臺."""
    return F.translate(F.regexp_replace(_c(col), r"(?U)[※\s]", ""), "台", "臺")


def normalize_phone(col) -> Column:
    """Digits only; 9 digits without a leading 0 gain one; keep 9-10 digits starting with 0."""
    d = F.nullif(F.regexp_replace(_c(col), r"[^0-9]", ""), F.lit(""))
    d = F.when((F.length(d) == 9) & ~d.startswith("0"), F.concat(F.lit("0"), d)).otherwise(d)
    return F.when(F.length(d).isin(9, 10) & d.startswith("0"), d)


def without_space(col) -> Column:
    """Text without any white space, full-width included."""
    return F.regexp_replace(_c(col), r"(?U)\s", "")


def parse_integer_text(col) -> Column:
    """Number text with optional thousands commas to long; anything else -> 0."""
    return F.coalesce(F.regexp_replace(F.trim(_c(col)), ",", "").try_cast("long"), F.lit(0).cast("long"))


def parse_decimal_text(col, places: int = 3) -> Column:
    """Number text with optional thousands commas to a double with ``places`` decimals, halves to even; else null."""
    value = F.regexp_replace(F.trim(_c(col)), ",", "").try_cast("decimal(38,12)")
    return F.bround(value, places).cast("double")


def is_null_like(col, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null, or text that trimmed and lower-cased is one of ``tokens``."""
    c = _c(col)
    return c.isNull() | F.lower(F.trim(c)).isin(list(tokens))


def nullify_tokens(col, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Null-like text (nan, none, empty; trimmed, case-blind) becomes null."""
    return F.when(~is_null_like(col, tokens), _c(col))


def has_any(col, words: Sequence[str]) -> Column:
    """True when the text contains any of ``words`` (null text gives false)."""
    pattern = "|".join(words)
    return F.coalesce(_c(col).rlike(pattern), F.lit(False))
