"""Text helpers shared by the report and payload readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's UNICODE_CHARACTER_CLASS makes \s match every Unicode white-space
# character, including tabs and the no-break space, like Python's str.strip.
_EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"


def utrim(text: Column) -> Column:
    """Remove Unicode white space from both ends of ``text`` (Spark's ``trim`` only removes U+0020)."""
    return F.regexp_replace(text, _EDGE_WHITE_SPACE, "")


def ulower_trim(text: Column) -> Column:
    """Trimmed, lower-cased text, the form used for header and region matching."""
    return F.lower(utrim(text))


def contains_any(text: Column, tokens) -> Column:
    """True when ``text`` contains any of ``tokens`` as a substring (NULL text gives NULL)."""
    cond = None
    for token in tokens:
        part = text.contains(token)
        cond = part if cond is None else (cond | part)
    return cond


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Without this, every use of ``value`` inside ``body`` would repeat its
    whole expression tree, which slows planning and evaluation alike.
    """
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))
