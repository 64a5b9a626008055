"""SQL expressions for cleaning free-text labels."""

from collections.abc import Iterable, Mapping

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = (
    " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


def quoted(value: str) -> str:
    """Escape and quote `value` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether the string exactly matches one of `values`."""
    return f"({text} IN ({', '.join(map(quoted, values))}))"


def trim_spaces(text: str) -> str:
    """Trim leading and trailing Unicode space separators.

    Spark's plain `trim` only removes U+0020. That is sufficient for ASCII text, and much faster.
    """
    is_ascii = f"length({text}) = octet_length({text})"
    return f"if({is_ascii}, trim({text}), btrim({text}, '{SPACE_SEPARATORS}'))"


def trim_upper(text: str) -> str:
    """Trim the string and convert it to uppercase."""
    return f"upper({trim_spaces(text)})"


def default_if_empty(text: str, default: str) -> str:
    """Replace a null or empty string with `default`."""
    return f"coalesce(nullif({text}, ''), {quoted(default)})"


def map_with_default(text: str, mapping: Mapping[str, str], default: str) -> str:
    """Look up the string in `mapping`, returning `default` for null or unmapped values."""
    entries = ", ".join(
        f"{quoted(key)}, {quoted(value)}" for key, value in mapping.items()
    )
    return f"coalesce(try_element_at(map({entries}), {text}), {quoted(default)})"


def zip_code(text: str) -> str:
    """Extract the leading five ASCII digits of the trimmed string; null if there is no match."""
    return f"regexp_substr({trim_spaces(text)}, '^[0-9]{{5}}')"
