"""Reading month cells of visitor reports as month numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteovisit.functions.calendar import ENGLISH_MONTH_NAMES
from meteovisit.functions.text import bind, utrim

# Ukrainian month names in the nominative case, January to December.
UKRAINIAN_MONTH_NAMES = [
    "січень", "лютий", "березень", "квітень", "травень", "червень",
    "липень", "серпень", "вересень", "жовтень", "листопад", "грудень",
]


def _name_map(names, abbreviate: bool = False) -> Column:
    """Map of lower-cased month name (and, with ``abbreviate``, its first three letters) to 1-12."""
    entries = {}
    for number, name in enumerate(names, start=1):
        entries[name.lower()] = number
        if abbreviate:
            entries[name.lower()[:3]] = number
    pairs = []
    for name, number in entries.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


def _ukrainian() -> Column:
    return _name_map(UKRAINIAN_MONTH_NAMES)


def _english_full() -> Column:
    return _name_map(ENGLISH_MONTH_NAMES)


def _english_any() -> Column:
    """Full English month names and their three-letter forms."""
    return _name_map(ENGLISH_MONTH_NAMES, abbreviate=True)


def _shapes(*patterns: str) -> list[str]:
    """Expand ``D`` (one or two digits) in shape patterns: ``D.D.9999`` -> ``9.9.9999``, ``99.9.9999``..."""
    out = []
    for pattern in patterns:
        variants = [""]
        for ch in pattern:
            variants = [v + x for v in variants for x in (("9", "99") if ch == "D" else (ch,))]
        out += variants
    return [v for v in out if v]


# Accepted date forms by shape: digits become 9, a run of letters becomes a.
# D stands for one or two digits.  Day first wherever day and month could swap.
DAY_MONTH_YEAR = _shapes("D.D.9999", "D/D/9999", "D-D-9999")   # d.M.yyyy, d/M/yyyy, d-M-yyyy
DAY_MONTH_YY = _shapes("D.D.99")                               # d.M.yy
ISO_DATE = ["9999-99-99"]                                      # yyyy-MM-dd
ISO_STAMP = ["9999-99-99 99:99:99"]                            # yyyy-MM-dd HH:mm:ss
ISO_MONTH = ["9999-99"]                                        # yyyy-MM
MONTH_YEAR = _shapes("D.9999", "D/9999")                       # M.yyyy, M/yyyy
DAY_NAME_YEAR = _shapes("D a 9999")                            # d MMMM yyyy
NAME_YEAR = ["a 9999"]                                         # MMMM yyyy, MMM yyyy


def _valid_day(year: Column, month: Column, day: Column) -> Column:
    """True when year-month-day is a real calendar date."""
    first = F.make_date(year, month, F.lit(1))
    in_range = year.between(1, 9999) & month.between(1, 12) & (day >= 1)
    return F.when(in_range, day <= F.dayofmonth(F.last_day(first))).otherwise(F.lit(False))


def _from_shape(r: Column) -> Column:
    """Month of a date text, dispatched on its shape; NULL when no form fits or the date is not real."""
    shape, n, word = r.getField("shape"), r.getField("nums"), r.getField("word")

    def num(i):
        return F.try_element_at(n, F.lit(i))

    def checked(year, month, day):
        return F.when(_valid_day(year, month, day), month)

    full_name = F.try_element_at(_english_full(), word)
    stamp_ok = (num(4) <= 23) & (num(5) <= 59) & (num(6) <= 59)
    return (
        F.when(shape.isin(*DAY_MONTH_YEAR), checked(num(3), num(2), num(1)))
        .when(shape.isin(*DAY_MONTH_YY), checked(num(3) + 2000, num(2), num(1)))
        .when(shape.isin(*ISO_DATE), checked(num(1), num(2), num(3)))
        .when(shape.isin(*ISO_STAMP), F.when(stamp_ok, checked(num(1), num(2), num(3))))
        .when(shape.isin(*ISO_MONTH), F.when(num(2).between(1, 12), num(2)))
        .when(shape.isin(*MONTH_YEAR), F.when(num(1).between(1, 12), num(1)))
        .when(shape.isin(*DAY_NAME_YEAR), checked(num(2), full_name, num(1)))
        .when(shape.isin(*NAME_YEAR), F.try_element_at(_english_any(), word))
    )


def _parse_trimmed(s: Column) -> Column:
    low = F.lower(s)
    digits = s.try_cast("int")
    facts = F.struct(
        F.regexp_replace(F.regexp_replace(low, "[0-9]", "9"), "[a-z]+", "a").alias("shape"),
        F.transform(F.regexp_extract_all(low, F.lit("[0-9]+"), 0), lambda x: x.try_cast("int")).alias("nums"),
        F.regexp_extract(low, "[a-z]+", 0).alias("word"),
    )
    # -1 marks "one or two digits but not a month": the digit rule wins and gives NULL
    by_digits = F.when(s.rlike(r"^[0-9]{1,2}$"), F.when(digits.between(1, 12), digits).otherwise(F.lit(-1)))
    found = F.coalesce(
        by_digits,
        F.try_element_at(_ukrainian(), low),
        bind(facts, _from_shape),
        F.try_element_at(_english_any(), low),
    )
    return F.when(found > 0, found)


def parse_month(text: Column) -> Column:
    """Month number 1-12 of a month cell, or NULL.

    After trimming Unicode white space the first matching rule wins:
    one or two digits (1-12, anything else is NULL with no fallback); a
    Ukrainian nominative month name in any case; a date in one of the
    accepted forms (day first); a bare English month name, full or three
    letters, in any case.
    """
    return bind(utrim(text), _parse_trimmed)
