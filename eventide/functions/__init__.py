"""Column expressions shared by the operators."""

from eventide.functions.hashing import bitmap_offset
from eventide.functions.text import space_tokens
from eventide.functions.timecols import (
    duration_us, epoch_us, floor_to, format_compact, format_report, from_epoch_us, utc_day,
)

__all__ = [
    "bitmap_offset", "duration_us", "epoch_us", "floor_to", "format_compact", "format_report",
    "from_epoch_us", "space_tokens", "utc_day",
]
