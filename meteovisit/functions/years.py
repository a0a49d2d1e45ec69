"""Report years: from the year cell or, failing that, from the file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteovisit.functions.text import utrim

# 19 or 20 followed by two digits, anywhere in the base name.
_YEAR_IN_NAME = r"(19|20)[0-9]{2}"
_INTEGER = r"^[+-]?[0-9]+$"


def base_name(path: Column) -> Column:
    """Text after the last slash of a path, not percent-decoded."""
    return F.substring_index(path, "/", -1)


def year_from_filename(path: Column) -> Column:
    """First 19xx or 20xx in the base name of ``path``; folder names never count."""
    found = F.regexp_extract(base_name(path), _YEAR_IN_NAME, 0)
    return F.when(found != "", found.cast("int"))


def year_from_cell(text: Column) -> Column:
    """Integer value of the first four characters of a year cell, white space allowed; else NULL."""
    head = utrim(F.substring(text, 1, 4))
    return F.when(head.rlike(_INTEGER), head.try_cast("int"))


def resolve_year(text: Column, file_year: Column) -> Column:
    """Year of a report row: the readable year cell, else the file's year."""
    return F.coalesce(year_from_cell(text), file_year)
