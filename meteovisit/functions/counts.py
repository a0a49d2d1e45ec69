"""Reading visitor counts typed by hand into report cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteovisit.functions.text import utrim

# Characters removed before a count is read: space, no-break space, comma,
# apostrophe and right single quote.  They are thousands separators in the
# reports; a comma is never a decimal mark.
COUNT_SEPARATORS = " \u00a0,'\u2019"

# A finite decimal number: optional sign, digits with an optional fraction,
# optional exponent.  Spark's own cast would also accept "12d", "Infinity"
# and "NaN", so the text is checked first.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_count(text: Column) -> Column:
    """Whole-number value of a count cell, truncated toward zero; NULL when unreadable or outside int."""
    cleaned = utrim(F.translate(text, COUNT_SEPARATORS, ""))
    as_double = F.when(cleaned.rlike(_DECIMAL_NUMBER), cleaned.try_cast("double"))
    # try_cast from double to int truncates toward zero and gives NULL on overflow
    return as_double.try_cast("int")
