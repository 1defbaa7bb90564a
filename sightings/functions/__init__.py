"""Column expressions shared by the operators; all run JVM-side inside whole-stage codegen."""

from sightings.functions.text import (
    WS,
    collapse_ws,
    is_short,
    norm_text,
    percent_encode_path,
    strip_ws,
)
from sightings.functions.time import naive_as_utc, utc_date, utc_week_start

__all__ = [
    "WS",
    "collapse_ws",
    "is_short",
    "norm_text",
    "percent_encode_path",
    "strip_ws",
    "naive_as_utc",
    "utc_date",
    "utc_week_start",
]
