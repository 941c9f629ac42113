"""Column expressions: validity of counters, reproducible draws, scaling and parsing."""

from flowsni.functions.columns import (
    all_valid,
    counter_from_text,
    draw,
    draw_bits,
    has_name,
    invalid_slots,
    is_labelled,
    ms_text_to_timestamp,
    scaled,
    valid_counter,
)

__all__ = [
    "all_valid",
    "counter_from_text",
    "draw",
    "draw_bits",
    "has_name",
    "invalid_slots",
    "is_labelled",
    "ms_text_to_timestamp",
    "scaled",
    "valid_counter",
]
