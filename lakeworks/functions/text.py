"""Text normalisation for label columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space at either end of a text (tabs and no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(text: Column) -> Column:
    """Remove white space from both ends; NULL stays NULL."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def title_case(text: Column) -> Column:
    """Upper-case the first letter of every maximal run of letters and lower-case the rest.

    Other characters are left as they are, so ``st-john o'neil`` becomes ``St-John O'Neil``.
    Spark's ``initcap`` only starts words after spaces, so a space is put after every
    non-letter, ``initcap`` is applied, and those added spaces are taken out again; each
    non-letter is followed by exactly one added space, which makes the removal exact.
    """
    spaced = F.regexp_replace(text, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")
