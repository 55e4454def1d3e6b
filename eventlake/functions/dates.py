"""Date and time expressions over producer-sent timestamp text, written as Spark SQL."""

from __future__ import annotations

from eventlake.functions.json import lit

# Forms of event timestamp text, as producers send them.
ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
ISO_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?[+-][0-9]{2}:[0-9]{2}\z"
ISO_NAIVE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
SPACE_NAIVE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Any of the above: a date, optionally 'T' or a space and a time with optional fraction and zone.
EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
LEADING_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"


def leading_date(text: str) -> str:
    """The calendar date that starts ``text`` (``yyyy-MM-dd`` then end, ``T`` or a space).

    Impossible dates such as ``2024-02-30`` and any other text give ``NULL``.
    """
    shaped = f"{text} RLIKE {lit(LEADING_DATE)} AND (length({text}) = 10 OR substring({text}, 11, 1) IN ('T', ' '))"
    return f"CASE WHEN {shaped} THEN try_to_date(substring({text}, 1, 10), 'yyyy-MM-dd') END"


def starts_with_date(text: str) -> str:
    """The calendar date in the first ten characters of ``text``, whatever follows; else ``NULL``."""
    return f"CASE WHEN {text} RLIKE {lit(LEADING_DATE)} THEN try_to_date(substring({text}, 1, 10), 'yyyy-MM-dd') END"


def event_time(text: str) -> str:
    """The instant an event timestamp text names; no zone means UTC and a date alone midnight.

    Only the ISO-like forms of ``EVENT_TIME`` are read; impossible dates give ``NULL``. The
    session time zone must be UTC.
    """
    return f"CASE WHEN {text} RLIKE {lit(EVENT_TIME)} THEN try_cast({text} AS TIMESTAMP) END"


def timestamp_form(text: str, kind: str) -> str:
    """Form of a timestamp value: null, number, iso_utc, iso_offset, iso_naive, space, date_only or other."""
    return (
        f"CASE WHEN {kind} = 'null' THEN 'null' "
        f"WHEN {kind} IN ('integer', 'number') THEN 'number' "
        f"WHEN {text} RLIKE {lit(ISO_UTC)} THEN 'iso_utc' "
        f"WHEN {text} RLIKE {lit(ISO_OFFSET)} THEN 'iso_offset' "
        f"WHEN {text} RLIKE {lit(ISO_NAIVE)} THEN 'iso_naive' "
        f"WHEN {text} RLIKE {lit(SPACE_NAIVE)} THEN 'space' "
        f"WHEN {text} RLIKE {lit(DATE_ONLY)} THEN 'date_only' "
        "ELSE 'other' END"
    )


def iso_text(ts: str) -> str:
    """ISO text of a timestamp without zone: ``yyyy-MM-ddTHH:mm:ss`` plus ``.ffffff`` when nonzero."""
    whole = f"date_format({ts}, \"yyyy-MM-dd'T'HH:mm:ss\")"
    micros = f"date_format({ts}, 'SSSSSS')"
    return f"CASE WHEN {micros} = '000000' THEN {whole} ELSE concat({whole}, '.', {micros}) END"


def date_parts(date: str, prefix: str = "") -> list[str]:
    """``year``, ``month`` and ``day`` of a date as INT, as ``expr AS name`` SQL."""
    return [
        f"cast(year({date}) AS INT) AS {prefix}year",
        f"cast(month({date}) AS INT) AS {prefix}month",
        f"cast(dayofmonth({date}) AS INT) AS {prefix}day",
    ]
