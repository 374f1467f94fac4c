"""Column expressions shared by the operators."""

from demandlab.functions.parsing import normalize_status, parse_decimal, parse_wallclock, wallclock_text_before

__all__ = [
    "parse_decimal",
    "parse_wallclock",
    "normalize_status",
    "wallclock_text_before",
]
