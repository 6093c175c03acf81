"""Column expressions: rounding, number reading, text rendering, JSON decoding, exact means."""

from fragline.functions.aggregates import exact_mean, nan_to_null
from fragline.functions.numbers import clean_text_number, csv_cell_number, numeric_text_value
from fragline.functions.rounding import round_exact, round_product_half_even, round_text_half_up
from fragline.functions.text import fixed_decimals, float_text, json_double, json_string

__all__ = [
    "exact_mean", "nan_to_null", "clean_text_number", "csv_cell_number", "numeric_text_value",
    "round_exact", "round_product_half_even", "round_text_half_up",
    "fixed_decimals", "float_text", "json_double", "json_string",
]
