"""Column expressions used by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from strata.functions.numbers import scaled
from strata.functions.stamps import stamp_value, utc_day
from strata.functions.text import ascii_blank_trim, int_text_is_valid, int_text_value, name_key
from strata.functions.thresholds import below_threshold, threshold_label

__all__ = [
    "ascii_blank_trim",
    "below_threshold",
    "int_text_is_valid",
    "int_text_value",
    "name_key",
    "scaled",
    "stamp_value",
    "threshold_label",
    "utc_day",
]
