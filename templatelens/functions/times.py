"""Wall-clock times (``timestamp_ntz``).

Spark's own truncating and formatting functions pass such times through the session time zone,
which moves those that fall into a daylight-saving gap. The results here never depend on the zone.
"""

from templatelens.functions.sql import literal

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MAX_TIMESTAMP = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999'"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_TIME = rf"\A({_DATE}T{_TIME_OF_DAY}(?:\.[0-9]+)?)Z?\z"
_SQL_TIME = rf"\A({_DATE}(?: {_TIME_OF_DAY}(?:\.[0-9]{{1,9}})?)?)\z"


def round_to_millis(timestamp: str) -> str:
    """Round half up to the nearest millisecond.

    The last instant of the year 9999, a common sentinel value, is clamped to stay in that year.
    """
    # Zone offsets are whole seconds, so the cast cannot change the sub-millisecond digits.
    remainder_micros = (
        f"pmod(unix_micros(CAST({timestamp} AS TIMESTAMP_LTZ)) + 500, 1000)"
    )
    rounded = f"timestampadd(MICROSECOND, 500 - {remainder_micros}, {timestamp})"
    return f"IF({timestamp} > {_MAX_TIMESTAMP}, {_MAX_TIMESTAMP}, {rounded})"


def format_millis(timestamp: str) -> str:
    """Format an already rounded timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    # The cast drops trailing zeros. Add one microsecond to preserve them, then truncate it.
    return f"substr(CAST({timestamp} + INTERVAL 1 MICROSECOND AS STRING), 1, 23)"


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to wall-clock microseconds since 1970-01-01."""
    return f"CAST(CAST({timestamp} - {_EPOCH} AS DECIMAL(19, 6)) * 1000000 AS BIGINT)"


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_micros`."""
    return f"timestampadd(MICROSECOND, {micros}, {_EPOCH})"


def parse_iso_time(text: str) -> str:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.f][Z]`` without time zone conversion; null for anything else."""
    return _parse(text, _ISO_TIME)


def parse_sql_time(text: str) -> str:
    """Parse ``yyyy-MM-dd[ HH:mm:ss[.f]]``; null for anything else."""
    return _parse(text, _SQL_TIME)


def _parse(text: str, pattern: str) -> str:
    return f"try_cast(regexp_extract({text}, {literal(pattern)}, 1) AS TIMESTAMP_NTZ)"
