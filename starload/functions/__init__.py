"""Column expressions: LSN text, calendar parts, money and text normalisation."""

from starload.functions.dates import (
    date_key,
    day_name,
    event_date,
    is_weekend,
    month_label,
    quarter_label,
    week_label,
)
from starload.functions.lsn import lsn_from_hex, lsn_hex, lsn_literal
from starload.functions.money import line_amount
from starload.functions.text import nfc_trim_lower

__all__ = [
    "date_key",
    "day_name",
    "event_date",
    "is_weekend",
    "line_amount",
    "lsn_from_hex",
    "lsn_hex",
    "lsn_literal",
    "month_label",
    "nfc_trim_lower",
    "quarter_label",
    "week_label",
]
