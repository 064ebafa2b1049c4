"""Operators that prepare a text corpus for language-model training.

Each operator takes a DataFrame with a ``text`` column (and an integer ``doc_id`` where documents
are compared) and returns the same rows with its output columns added. For all operators:

- other columns pass through, and output columns overwrite input columns of the same name;
- empty input produces an empty DataFrame with the same output columns;
- character-level operations decode invalid UTF-8 bytes as U+FFFD;
- a null ``doc_id`` sorts last, and rows with the same ``doc_id`` are distinguished by their text.

Nothing else in the library imports this package.
"""
