"""Reading numbers out of dirty text, as column expressions.

Stat senders write numbers as text with thousands separators, padding and
junk.  ``numeric_text_value`` reads a text the way Python's ``float()``
reads it after the consumer removed commas and stripped white space: an
optional sign, digits with single underscores between them, an optional
point and fraction, an optional exponent, or ``nan``/``inf``/``infinity``
in any case.  Anything else is not a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fragline.functions.text import with_value

# White space as Python's str.strip() removes it (str.isspace() characters).
PY_WHITESPACE = ("\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
                 "\\u2028\\u2029\\u202f\\u205f\\u3000")

_DIGITS = r"[0-9](?:_?[0-9])*"
# Python float() syntax for finite numbers.
FLOAT_PATTERN = (r"^[+-]?(?:" + _DIGITS + r"(?:\." + "(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
                 r"(?:[eE][+-]?" + _DIGITS + r")?$")
# Python float() syntax for the special values.
SPECIAL_PATTERN = r"^(?i)[+-]?(?:nan|inf|infinity)$"
# A plain decimal number as a CSV type sniffer sees it: sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"

# Cells that CSV exports use for a missing number.
MISSING_CELLS = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")


def strip_py_whitespace(s: Column) -> Column:
    """Remove leading and trailing white space the way ``str.strip()`` does."""
    return F.regexp_replace(s, f"^[{PY_WHITESPACE}]+|[{PY_WHITESPACE}]+$", "")


def numeric_text_value(s: Column) -> Column:
    """The double that ``float(s)`` gives, or NULL when ``s`` is not a number."""
    special = F.lower(F.regexp_replace(s, "^[+-]", ""))
    negative = s.startswith("-")
    return (F.when(s.rlike(FLOAT_PATTERN),
                   F.regexp_replace(s, "_", "").try_cast("double"))
             .when(s.rlike(SPECIAL_PATTERN),
                   F.when(special == "nan", F.lit(float("nan")))
                    .when(negative, F.lit(float("-inf")))
                    .otherwise(F.lit(float("inf")))))


def _text_number(s: Column) -> Column:
    """The consumer's rule for a text: drop commas, strip, read; NULL when that is not a number."""
    def read(cleaned: Column) -> Column:
        # Most texts are plain digits, which need no other pattern.
        return F.when(cleaned.rlike("^[0-9]{1,15}$"), cleaned.try_cast("double")).otherwise(
            with_value(strip_py_whitespace(cleaned), numeric_text_value))

    return with_value(F.translate(s, ",", ""), read)


def clean_text_number(s: Column) -> Column:
    """The consumer's rule for a text value: drop commas, strip, read, else 0.0."""
    return F.coalesce(_text_number(s), F.lit(0.0))


def is_numeric_text(s: Column) -> Column:
    """True when the consumer's text rule reads ``s`` as a number."""
    return _text_number(s).isNotNull()


def csv_cell_number(cell: Column) -> Column:
    """A numeric CSV cell as DOUBLE: missing markers give NaN, other text the consumer's rule."""
    return (F.when(cell.isNull() | cell.isin(*MISSING_CELLS), F.lit(float("nan")))
             .otherwise(clean_text_number(cell)))
