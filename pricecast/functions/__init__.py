"""Column expressions shared by the operators."""

from pricecast.functions.columns import (
    clip,
    guarded_ratio,
    month_end,
    normalize_text,
    parse_board_date,
    parse_board_price,
    strip_spaces,
)

__all__ = [
    "clip",
    "guarded_ratio",
    "month_end",
    "normalize_text",
    "parse_board_date",
    "parse_board_price",
    "strip_spaces",
]
