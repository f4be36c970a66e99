"""Column expressions used across ratecast."""

from ratecast.functions.columns import (
    account_age,
    clamp,
    comma_tokens,
    count_20,
    count_substring,
    is_header,
    is_id,
    is_plain_decimal,
    map_total,
    parse_stars,
    round12,
    safe_ratio,
    snap_band,
    trimmed,
)

__all__ = [
    "account_age", "clamp", "comma_tokens", "count_20", "count_substring",
    "is_header", "is_id", "is_plain_decimal", "map_total", "parse_stars",
    "round12", "safe_ratio", "snap_band", "trimmed",
]
