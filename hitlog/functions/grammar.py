"""Column expressions for the access-log line grammar and its timestamps.

Lines follow the Combined Log Format::

    client ident userid [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD path HTTP/x" status size "referer" "agent"

The expressions here are built-in Spark functions only, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine captured fields, in the order of the capture groups below.
REQUEST_FIELDS = (
    "client",
    "userid",
    "datetime",
    "method",
    "request",
    "status",
    "size_in_bytes",
    "referer",
    "user_agent",
)

# Combined Log Format, anchored at the start only: anything after the agent's
# text (closing quote, extra fields) is ignored, and a line cut inside the agent
# still matches.  (?U) makes \S treat every Unicode white space as blank.
LINE_PATTERN = (
    r'(?U)^(\S+) \S+ (\S+) \[([^\]]+)\] "([A-Z]+) ([^ "]*) HTTP/[0-9.]+" '
    r'([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)'
)

# Common Log Format: the same up to the size, where the line ends.
COMMON_PATTERN = LINE_PATTERN[: LINE_PATTERN.index(' "([^"]*)" ')] + r"\z"
COMMON_FIELDS = REQUEST_FIELDS[:7]

# Timestamp text as logged, e.g. 22/Jan/2019:03:56:14 +0330.  The shape check
# keeps the month case-sensitive and English; the parser then rejects
# impossible dates and times.
TIMESTAMP_SHAPE = (
    r"^[0-9]{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
    r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
)
TIMESTAMP_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"

# Separator used to split the rewritten line into its fields.  A matched line
# holding this character falls back to one extraction per field.
_SEP = "\u0000"
_REWRITE = "(?s)" + LINE_PATTERN + ".*"
_TEMPLATE = _SEP.join(f"${i}" for i in range(1, len(REQUEST_FIELDS) + 1))


def line_matches(line: Column) -> Column:
    """True when the line matches the access-log grammar from its start."""
    return line.rlike(LINE_PATTERN)


def line_parts(line: Column) -> Column:
    """The line rewritten as its nine fields joined by a separator, then split.

    One regex rewrite plus a split is several times cheaper than one
    ``regexp_extract`` per field.  A line that doesn't match is not rewritten and so
    stays one part; only a line that holds the separator itself has to be matched first.
    """
    parts = F.split(F.regexp_replace(line, _REWRITE, _TEMPLATE), _SEP, -1)
    return F.when(~line.contains(_SEP) | line_matches(line), parts)


def fields_from_parts(line: Column, parts: Column) -> Column:
    """The nine captured texts: ``parts``, or one extraction per field for the
    rare matching line that holds the separator character; null for other lines."""
    per_field = F.array(
        *[F.regexp_extract(line, LINE_PATTERN, i) for i in range(1, len(REQUEST_FIELDS) + 1)]
    )
    return F.when(F.size(parts) == len(REQUEST_FIELDS), parts).when(F.size(parts) > 1, per_field)


def size_value(size_text: Column) -> Column:
    """Response size as BIGINT: '-' is 0, digits beyond BIGINT give null."""
    return F.when(size_text == "-", F.lit(0).cast("bigint")).otherwise(size_text.try_cast("bigint"))


def parse_log_timestamp(text: Column) -> Column:
    """UTC instant of an access-log timestamp, null for any invalid text.

    The offset is applied, so equal instants written with different offsets
    compare equal.  Never raises, even under ANSI mode.
    """
    return F.when(
        text.rlike(TIMESTAMP_SHAPE), F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT))
    )


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)
