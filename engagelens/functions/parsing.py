"""Column expressions that turn export text into typed values.

Every rule is a guard plus a ``try_cast``: the guard fixes which texts are accepted,
the ``try_cast`` turns impossible values (overflow, 30 February, hour 24) into null
instead of failing the job under ANSI mode. All of them stay inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain ASCII digits, optionally followed by one final line break (LF or CRLF).
# ``\z`` anchors at the very end, so a second line break is rejected.
DIGITS_PATTERN = r"^[0-9]+(\r?\n)?\z"

# A wall-clock time written yyyy-MM-dd HH:mm:ss with two-digit fields.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A trending date written yy.dd.mm.
TRENDING_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_count_text(c) -> Column:
    """True when the text parses as a counter: digits only, at most a final line break."""
    return F.coalesce(_col(c).rlike(DIGITS_PATTERN), F.lit(False))


def read_count(c, dtype: str = "bigint") -> Column:
    """Counter text to a number, null for anything but plain digits and for an overflow."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast(dtype))


def parse_count(c, dtype: str = "bigint") -> Column:
    """Counter text to a number; anything but plain digits, or an overflow, gives 0.

    ``'007'`` gives 7 and ``'12\\n'`` gives 12; signs, spaces, decimal points,
    separators, exponents, empty text and null give 0.
    """
    return F.coalesce(read_count(c, dtype), F.lit(0).cast(dtype))


def parse_category(c) -> Column:
    """Category text to an int id by the counter rule; anything else gives 0."""
    return parse_count(c, "int")


def parse_publish_time(c) -> Column:
    """Publish-time text to a zone-free timestamp.

    The first 19 characters are taken and every ``T`` becomes a space; when the
    result reads as ``yyyy-MM-dd HH:mm:ss`` with a real date (year 1 or later) and
    an hour 0-23 it is that wall-clock time, otherwise null. Fractions and zone
    offsets are cut off, never applied, so the result does not depend on the
    session time zone.
    """
    head = F.translate(F.substring(_col(c), 1, 19), "T", " ")
    readable = head.rlike(WALL_CLOCK_PATTERN) & (F.substring(head, 1, 4) != F.lit("0000"))
    return F.when(readable, head.try_cast("timestamp_ntz"))


def parse_trending_day(c) -> Column:
    """Trending-date text ``yy.dd.mm`` to a date in year 20yy; null unless a real date."""
    c = _col(c)
    iso = F.concat(
        F.lit("20"),
        F.substring(c, 1, 2),
        F.lit("-"),
        F.substring(c, 7, 2),
        F.lit("-"),
        F.substring(c, 4, 2),
    )
    return F.when(c.rlike(TRENDING_DATE_PATTERN), iso.try_cast("date"))


def fill_flag(c, default: str = "False") -> Column:
    """Null flag text becomes ``'False'``; every other text is kept exactly."""
    return F.coalesce(_col(c), F.lit(default))


def publish_hour(ts) -> Column:
    """Wall-clock hour 0-23 of a zone-free timestamp; null for null."""
    return F.hour(_col(ts))


def publish_day(ts) -> Column:
    """English three-letter weekday (``Mon`` .. ``Sun``) in any session time zone; null for null."""
    names = F.array(*map(F.lit, ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")))
    return F.when(_col(ts).isNotNull(), F.element_at(names, F.weekday(_col(ts)) + 1))


def engagement(likes="likes", comments="comment_count") -> Column:
    """Engagement of a snapshot: likes plus comments, null beyond bigint; dislikes play no part."""
    return F.try_add(_col(likes), _col(comments))


def rate(num, den) -> Column:
    """``num / den`` when ``den > 0``, else 0.0."""
    return F.when(_col(den) > 0, _col(num) / _col(den)).otherwise(F.lit(0.0))
