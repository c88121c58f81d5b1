"""Column expressions used by the operators. All run inside the JVM (no Python UDFs)."""

from parcelmend.functions.address import (
    address_type,
    format_address,
    lot_key,
    match_key,
    property_status,
    suburb_label,
)
from parcelmend.functions.text import blank, integer_text, not_blank, title_case

__all__ = [
    "address_type",
    "blank",
    "format_address",
    "integer_text",
    "lot_key",
    "match_key",
    "not_blank",
    "property_status",
    "suburb_label",
    "title_case",
]
