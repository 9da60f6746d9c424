"""CSV files held as text in a column: their records and the values of a record, as JVM string functions.

Values may be quoted and then hold commas, line breaks and doubled quotes. The
patterns never go back over what they have matched, so long values are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED}|\r(?!\n)|")++'
_VALUE = rf',({_QUOTED}|[^,]*+)'
BOM = "﻿"


def records(text: Column) -> Column:
    """Records of a CSV text, the header first; lines end in LF or CRLF, empty lines and a byte-order mark are skipped."""
    return F.regexp_extract_all(F.regexp_replace(text, f"^{BOM}", ""), F.lit(_RECORD), 0)


def values(record: Column) -> Column:
    """Values of one record, character for character; an empty value is null."""
    def plain(value: Column) -> Column:
        inner = F.replace(F.substring(value, 2, F.length(value) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(value.startswith('"') & value.endswith('"') & (F.length(value) > 1), inner)
                        .otherwise(value), F.lit(""))
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_VALUE), 1), plain)


def position(header: Column, names: Sequence[str]) -> Column:
    """Place from 1 of the first of ``names`` that the header has, else null."""
    return F.coalesce(*[F.nullif(F.array_position(header, name), F.lit(0)) for name in names])
