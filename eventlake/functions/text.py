"""Text expressions: names, keys and byte payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(raw: Column) -> Column:
    """Trim surrounding white space, lower-case, and turn each remaining space into ``_``."""
    return F.replace(F.lower(strip(raw)), F.lit(" "), F.lit("_"))


def strip(raw: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, Unicode spaces)."""
    return F.regexp_replace(raw, r"(?U)^\s+|\s+$", "")


def swap_extension(key: Column, extension: str = ".parquet") -> Column:
    """Cut ``key`` at its last dot, anywhere in the key, and add ``extension``."""
    return F.concat(F.regexp_replace(key, r"\.[^.]*$", ""), F.lit(extension))


def utf8_text(data: Column) -> Column:
    """Bytes as text when they are valid UTF-8, else ``NULL``."""
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def base64_bytes(text: Column) -> Column:
    """Decode base64 text; ``NULL`` when invalid.

    Line breaks are ignored and padding is optional; any other character outside the base64
    alphabet (spaces and tabs included) makes the text invalid.
    """
    broken = text.contains("\n") | text.contains("\r")
    joined = F.when(broken, F.regexp_replace(text, r"[\r\n]", "")).otherwise(text)
    bare = F.rtrim(joined, F.lit("="))
    well_formed = joined.rlike(r"^[A-Za-z0-9+/]*={0,2}$") & (F.length(bare) % 4 != 1)
    padded = F.concat(bare, F.repeat(F.lit("="), (F.lit(4) - F.length(bare) % 4) % 4))
    return F.when(well_formed, F.try_to_binary(padded, F.lit("base64")))
