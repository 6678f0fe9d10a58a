"""Expressions that parse numbers and names from scraped text. Malformed input yields null."""

import re
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ASCII_SPACE = " \t\n\v\f\r"
_PERCENT = r"\A\s*([0-9]+)\s*%\s*\z"


def parse_path_id(href: Column) -> Column:
    """Extract a URL's trailing id as a string without leading zeros: ``/Product/0102`` -> ``102``."""
    digits = F.regexp_extract(F.substring_index(href, "/", -1), r"\A([0-9]{1,18})\z", 1)
    return digits.try_cast("bigint").cast("string")


def parse_grouped_int(text: Column) -> Column:
    """Parse an integer with optional thousands separators and padding: ``30,000`` -> 30000."""
    digits = F.regexp_extract(
        F.replace(text, F.lit(",")), r"\A\s*([0-9]{1,18})\s*\z", 1
    )
    return digits.try_cast("bigint")


def parse_percent(text: Column) -> Column:
    """Parse an integer percentage: ``70%`` -> 70.0, while ``70`` and ``12.5%`` yield null."""
    return F.regexp_extract(text, _PERCENT, 1).try_cast("double")


def is_percent(text: Column) -> Column:
    """Check whether ``parse_percent`` can parse ``text``."""
    return text.rlike(_PERCENT)


def strip_space(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def normalize_nfc(text: Column) -> Column:
    """Normalize ``text`` to Unicode NFC. This uses a pandas UDF, so apply it after aggregating."""

    @F.pandas_udf(StringType())
    def nfc(values: pd.Series) -> pd.Series:
        return values.astype("string").str.normalize("NFC")

    return nfc(text)


def _sql_string_literal(value: int | str) -> str:
    if isinstance(value, int):
        return str(value)
    return "'" + re.sub(r"(['\\])", r"\\\1", value) + "'"


def contains_any(column: str, substrings: Iterable[str]) -> Column:
    """Check whether the named column contains any of ``substrings``. Null input yields null."""
    return F.expr(
        " OR ".join(f"contains({column}, {_sql_string_literal(s)})" for s in substrings)
    )


def is_one_of(column: str, values: Iterable[str]) -> Column:
    """Check whether the named column equals one of ``values``. Null input yields false."""
    return F.expr(
        f"{column} IS NOT NULL AND {column} IN ({', '.join(map(_sql_string_literal, values))})"
    )


def lookup_value(column: str, mapping: Mapping[str, int | str]) -> Column:
    """Look up the named column in a small ``mapping``, yielding null if no key matches exactly."""
    cases = (
        f"WHEN {_sql_string_literal(key)} THEN {_sql_string_literal(value)}"
        for key, value in mapping.items()
    )
    return F.expr(f"CASE {column} {' '.join(cases)} END")
