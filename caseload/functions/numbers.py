"""Error-tolerant number parsing and rounding for display."""

# Spark's cast alone would also accept `NaN`, `Infinity`, hexadecimal and `40.7d`.
_NUMBER_PATTERN = r"^\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"


def readable_number(text: str) -> str:
    """Parse a decimal string with optional sign and exponent as a double; null if invalid."""
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({text} AS double) END"


def round_double(number: str, decimals: int) -> str:
    """Round a double using floating-point arithmetic, with ties away from zero.

    Spark's `round(x, n)` uses the decimal representation, so it rounds 1.005 to 1.01, whereas a
    browser or spreadsheet reading the same double shows 1.00.
    """
    return f"(round(({number}) * 1e{decimals}) / 1e{decimals})"
