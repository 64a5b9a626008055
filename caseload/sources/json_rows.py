"""Strict parsing of the source's JSON into the all-string schema.

Spark's parser handles most input, but has three limitations that matter here. It re-serializes
values read as strings (40.70 becomes 40.7), ignores anything after the first value, and accepts a
single object as an array. Input that could be affected is first normalized with Python's parser.
"""

import json
from collections.abc import Iterable
from functools import partial
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.schemas import FEED_FIELDS, SOURCE_COLUMNS
from caseload.shipping import ship_package

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WHITESPACE = " \t\r\n"

# Matches an array whose only closing bracket is at the end of the input.
_FLAT_ARRAY_PATTERN = rf"\A[{_JSON_WHITESPACE}]*+\[[^\]]*+\][{_JSON_WHITESPACE}]*+\z"
# Lossy values: nested objects, and numbers except integers and short decimals with no trailing zero.
_PLAIN_NUMBER_PATTERN = r"(?:0|-?[1-9]\d{0,17}+|-?[1-9]\d{0,5}+\.\d{1,9}+(?<!0))[\s,}]"
_LOSSY_VALUE_PATTERN = rf':(?<=["\s]:)\s*+(?:\{{|(?=[-\d])(?!{_PLAIN_NUMBER_PATTERN}))'


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_DECODER = json.JSONDecoder(
    parse_int=str, parse_float=str, parse_constant=_reject_json_constant
)


def row_schema(columns: Iterable[str] = SOURCE_COLUMNS) -> str:
    """Return the struct type of an API record with the fields that map to `columns`."""
    fields = ", ".join(f"`{FEED_FIELDS[column]}`: string" for column in columns)
    return f"struct<{fields}>"


def source_field_expr(record: str, column: str) -> str:
    """Return the SQL expression for the field of a parsed record that maps to `column`."""
    return f"{record}.`{FEED_FIELDS[column]}`"


def source_column_exprs(record: str) -> list[str]:
    """Return SQL expressions that flatten a parsed record into the 17 source columns."""
    return [
        f"{source_field_expr(record, column)} AS {column}" for column in SOURCE_COLUMNS
    ]


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse JSON with Spark's non-standard extensions disabled."""
    return F.from_json(text, data_type, _STRICT_JSON_OPTIONS)


def with_parsed_rows(df: DataFrame, body: str, columns: Iterable[str]) -> DataFrame:
    """Parse the `body` column into `elements`, which is null unless it is a JSON array of objects."""
    ship_package(df.sparkSession)

    @F.pandas_udf("string")
    def normalize_json(bodies: pd.Series) -> pd.Series:
        return bodies.map(
            partial(values_as_text, opening="[", depth=2), na_action="ignore"
        )

    plain_expr = F.col(body).rlike(_FLAT_ARRAY_PATTERN) & ~F.col(body).rlike(
        _LOSSY_VALUE_PATTERN
    )
    # Emit the flag from a generator so that Spark evaluates it once instead of inlining each use.
    flagged = df.withColumn("is_plain", F.explode(F.array(plain_expr)))
    is_plain = F.col("is_plain")
    text = F.coalesce(
        F.when(is_plain, F.col(body)), normalize_json(F.when(~is_plain, F.col(body)))
    )
    parsed = flagged.withColumn(
        "parsed", parse_json_strict(text, f"array<{row_schema(columns)}>")
    )
    elements_expr = (
        "if(exists(parsed, element -> element IS NULL), NULL, parsed) AS elements"
    )
    return parsed.selectExpr(*df.columns, elements_expr)


def values_as_text(text: str, opening: str, depth: int) -> str | None:
    """Rewrite JSON so that every value at `depth` is a string holding its original text.

    Return None unless the input is exactly one JSON value that starts with `opening`.
    """
    text = text.strip(_JSON_WHITESPACE)
    try:
        value, end = _read(text, 0, depth)
    except (ValueError, StopIteration, RecursionError):
        return None
    return json.dumps(value) if end == len(text) and text[0] == opening else None


def _read(text: str, at: int, depth: int) -> tuple[Any, int]:
    read_nested = partial(_read, depth=depth - 1)
    opening = text[at : at + 1]
    if depth and opening == "[":
        return _DECODER.parse_array((text, at + 1), read_nested)
    value, end = _DECODER.scan_once(text, at)
    if depth and opening == "{":
        if all(map(_is_string_or_null, value.values())):
            return value, end
        return _DECODER.parse_object((text, at + 1), True, read_nested, None, None)
    return value if _is_string_or_null(value) else text[at:end], end


def _is_string_or_null(value: Any) -> bool:
    return value is None or isinstance(value, str)
