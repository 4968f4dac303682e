"""Column expressions; each runs inside whole-stage code generation."""

from sparkwright.functions.text import EMOJI_RANGES, emoji_class, strip_emoji
from sparkwright.functions.time import (
    datetime_number,
    epoch_minute_label,
    hour_label,
    parse_iso_timestamp,
)
from sparkwright.functions.paths import period_key, period_uri, split_period_key
from sparkwright.functions.arrays import negate_in_range, negate_in_range_array, non_constant
from sparkwright.functions.notifications import notification_keys

__all__ = [
    "EMOJI_RANGES", "emoji_class", "strip_emoji", "datetime_number", "epoch_minute_label",
    "hour_label", "parse_iso_timestamp", "period_key", "period_uri", "split_period_key",
    "negate_in_range", "negate_in_range_array", "non_constant", "notification_keys",
]
