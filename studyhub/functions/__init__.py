"""Column expressions shared by the staging sets, analytics and reports."""

from studyhub.functions.columns import (
    first_element,
    full_date,
    month_diff,
    partial_date,
    round_half_away,
    text_to_double,
    text_to_rounded_int,
    whole_percent_half_even,
)
from studyhub.functions.codes import concat_label, normalize_phase, phase_order
from studyhub.functions.fingerprint import canonical_json, content_hash, fingerprint, section_hashes

__all__ = [
    "canonical_json",
    "concat_label",
    "content_hash",
    "fingerprint",
    "first_element",
    "full_date",
    "month_diff",
    "normalize_phase",
    "partial_date",
    "phase_order",
    "round_half_away",
    "section_hashes",
    "text_to_double",
    "text_to_rounded_int",
    "whole_percent_half_even",
]
