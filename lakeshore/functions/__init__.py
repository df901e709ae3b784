"""Column expressions shared by the operators and jobs."""

from lakeshore.functions.arrays import element
from lakeshore.functions.json import decode_object, encode, is_json, is_json_object, python_literal_to_json
from lakeshore.functions.text import (
    has_token,
    is_plain_integer,
    md5_hex,
    normalize_key,
    normalized_hash,
    split_token,
    trim_spaces,
)
from lakeshore.functions.time import (
    day_path,
    day_start_epoch,
    event_date,
    int_div,
    micros_to_seconds_ts,
    micros_to_ts,
    millis_to_seconds_ts,
    millis_to_ts,
    month_key,
    parse_local_timestamp,
    parse_timestamp_text,
)

__all__ = [
    "day_path", "day_start_epoch", "decode_object", "element", "encode",
    "event_date", "has_token", "int_div", "is_json", "is_json_object", "is_plain_integer",
    "md5_hex", "micros_to_seconds_ts", "micros_to_ts", "millis_to_seconds_ts", "millis_to_ts",
    "month_key", "normalize_key", "normalized_hash", "parse_local_timestamp", "parse_timestamp_text",
    "python_literal_to_json", "split_token", "trim_spaces",
]
