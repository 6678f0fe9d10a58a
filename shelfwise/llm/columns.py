"""Column helpers for isolating input columns from internal ones and building document join keys."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Non-null join key that identifies a document even if ids are null or duplicated.
# Null ids sort last.
DOC_KEY = ["doc", "tag"]
NULL_ID = (1 << 63) - 1


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def doc_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Build the ``DOC_KEY`` expressions from an integer id column and a text column."""
    doc_id = named(id_col).cast("long")
    text = named(text_col).cast("string")
    return {
        "doc": F.coalesce(doc_id, F.lit(NULL_ID)),
        "tag": F.xxhash64(doc_id.isNull(), text.isNull(), text),
    }


def text_or_empty(text_col: str) -> Column:
    """Cast the text column to string, replacing nulls with the empty string."""
    return F.coalesce(named(text_col).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def project(df: DataFrame, **columns: Column) -> DataFrame:
    """Select only the given columns, aliased to their keyword names."""
    return df.select(*(column.alias(name) for name, column in columns.items()))


def with_materialized_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row instead of being inlined downstream.

    The optimizer would otherwise inline their expressions into filters and lambdas, where a
    text would be re-tokenized for each of its words.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


class PassthroughRows:
    """Pass input columns through under aliases that avoid collisions with ``working_columns``."""

    def __init__(self, df: DataFrame, **working_columns: Column):
        self._names = df.columns
        self._slots = [f"carried_{i}" for i in range(len(self._names))]
        self.frame = df.select("*", *working_columns.values()).toDF(
            *self._slots, *working_columns
        )

    def slot(self, name: str) -> str:
        """Return the alias that the input column ``name`` has in ``frame``."""
        return self._slots[
            [input_name.lower() for input_name in self._names].index(name.lower())
        ]

    def restore(self, df: DataFrame, /, **results: Column) -> DataFrame:
        """Select the input columns under their original names and add ``results``.

        A result replaces the input column with the same name, or is appended if there is none.
        """
        remaining_results = {
            name.lower(): column.alias(name) for name, column in results.items()
        }
        restored_columns = [
            remaining_results.pop(name.lower(), F.col(internal_name).alias(name))
            for internal_name, name in zip(self._slots, self._names, strict=True)
        ]
        return df.select(*restored_columns, *remaining_results.values())
