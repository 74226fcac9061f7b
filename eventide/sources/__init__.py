"""Readers and strict parsers for raw event logs."""

from eventide.sources.lines import scan_text_lines, source_kafka
from eventide.sources.parsers import (
    parse_access_log, parse_keyed_times, parse_transaction_lines, parse_user_behavior,
    render_payment_lines, render_receipt_lines,
)
from eventide.sources.tables import read_table

__all__ = [
    "parse_access_log", "parse_keyed_times", "parse_transaction_lines", "parse_user_behavior",
    "read_table", "render_payment_lines", "render_receipt_lines", "scan_text_lines",
    "source_kafka",
]
