"""Column expressions shared by the jobs; all built-in Spark functions."""

from keytally.functions.keys import DELIMITER, last_field, malformed_reason, names_client, normal_form
from keytally.functions.timefmt import (
    epoch_ms,
    floor_time,
    format_utc,
    parse_duration,
    shift_micros,
    utc_date,
)
from keytally.functions.wire import (
    bytes_to_long,
    long_to_bytes,
    utf8_text,
    utf8_valid,
    window_key_bytes,
)

__all__ = [
    "DELIMITER", "last_field", "malformed_reason", "names_client", "normal_form",
    "epoch_ms", "floor_time", "format_utc", "parse_duration", "shift_micros", "utc_date",
    "bytes_to_long", "long_to_bytes", "utf8_text", "utf8_valid", "window_key_bytes",
]
