"""Tolerant, time-zone free event-time parsing and truncation.

Raw event times arrive as text in several layouts. A text is read by the first layout whose
shape it matches exactly (every field with exactly the digits shown, nothing before or after)
and whose fields form a real calendar date and time. Results are ``timestamp_ntz`` values
built from their fields, so neither parsing nor truncation depends on the session time zone
(``date_trunc`` on a zone-less timestamp would round-trip through it and shift at daylight
saving gaps).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The layout that texts are rewritten to before they become timestamps.
CANONICAL = "yyyy-MM-dd HH:mm:ss"
# Accepted event-time layouts, in the order they are tried.
DEFAULT_FORMATS: tuple[str, ...] = (
    CANONICAL,
    "dd/MM/yyyy HH:mm",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm",
)

# Pattern letters understood by the parser, with the field each one fills.
_FIELDS = {"yyyy": "year", "MM": "month", "dd": "day", "HH": "hour", "mm": "minute", "ss": "second"}


def _layout(fmt: str) -> tuple[str, list[str]]:
    """Turn a datetime pattern into an anchored regex and the field order of its groups."""
    regex, fields, i = [], [], 0
    while i < len(fmt):
        if fmt[i] == "'":
            end = fmt.index("'", i + 1)
            regex.append(_escape(fmt[i + 1 : end]))
            i = end + 1
            continue
        for letters, field in _FIELDS.items():
            if fmt.startswith(letters, i):
                regex.append("([0-9]{%d})" % len(letters))
                fields.append(field)
                i += len(letters)
                break
        else:
            regex.append(_escape(fmt[i]))
            i += 1
    return "^" + "".join(regex) + "$", fields


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def _canonical(text: Column, fmt: str) -> Column:
    """``text`` rewritten as ``yyyy-MM-dd HH:mm:ss`` if it has ``fmt``'s exact shape, else NULL."""
    regex, fields = _layout(fmt)
    group = {f: "$%d" % (i + 1) for i, f in enumerate(fields)}
    template = "{year}-{month}-{day} {hour}:{minute}:{second}".format(
        **{f: group.get(f, "00") for f in _FIELDS.values()}
    )
    # A trailing line break would satisfy "$", so the length must also match exactly.
    width = len(fmt.replace("'", ""))
    rewritten = text if fmt == CANONICAL else F.regexp_replace(text, regex, template)
    return F.when((F.length(text) == width) & text.rlike(regex), rewritten)


def _from_canonical(canon: Column) -> Column:
    """Canonical text as a timestamp; NULL unless the fields form a real date and time.

    The cast rejects impossible dates and times (day 30 of February, hour 99, second 60).
    """
    return canon.try_cast("timestamp_ntz")


def _parse_one(text: Column, fmt: str) -> Column:
    return _from_canonical(_canonical(text, fmt))


def parse_timestamp(text: Column, formats: Sequence[str] = DEFAULT_FORMATS) -> Column:
    """Read ``text`` with the first fitting layout; NULL when none fits (or the text is NULL).

    The text is rewritten to canonical form by the first layout whose shape it has, and the
    timestamp is built once from that. The default layouts have mutually exclusive shapes, so
    this is the same as trying each layout in turn, at a fraction of the cost.
    """
    return _from_canonical(F.coalesce(*[_canonical(text, f) for f in formats]))


def matched_format(text: Column, formats: Sequence[str] = DEFAULT_FORMATS) -> Column:
    """The pattern text of the layout that reads ``text`` (see :func:`parse_timestamp`), or NULL."""
    shape = F.lit(None).cast("string")
    for fmt in reversed(formats):
        shape = F.when(_canonical(text, fmt).isNotNull(), F.lit(fmt)).otherwise(shape)
    return F.when(parse_timestamp(text, formats).isNotNull(), shape)


def hour_start(ts: Column) -> Column:
    """``ts`` cut to the start of its hour, as timestamp_ntz."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def day_start(ts: Column) -> Column:
    """``ts`` at midnight of its date, as timestamp_ntz."""
    return ts.cast("date").cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """Midnight of the first day of ``ts``'s month, as timestamp_ntz."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
