"""Operators that turn a corpus of documents into training data for language models.

The rest of shelfwise does not depend on this subpackage. Unless documented otherwise:

* Operators return the input columns followed by their output columns. An input column with the
  same name as an output column is overwritten; no other name collisions are possible.
* Operators return one row per input row, so duplicates are preserved and empty input produces
  empty output.
* Ids may be null or duplicated. Rows are the same document only if both id and text are equal.
"""
