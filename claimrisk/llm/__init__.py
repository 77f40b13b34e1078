"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a ``text`` column and, where documented, ``doc_id``,
``lang`` or ``source``. Unless an operator documents otherwise:

- it returns one row per input row, so duplicates are preserved and empty input gives empty output;
- null text is treated as empty, and a null ID, language or source is treated as a regular value;
- other columns pass through, but result columns overwrite input columns of the same name;
- texts are never truncated;
- results depend only on the data and the seed, not on row order, partitioning or task retries.
"""
