"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame operator; `jobs` applies them to the tables in a data directory.
The rest of the library does not depend on this package.

All operators follow the same conventions. Null text is treated as empty, and invalid UTF-8 bytes as
U+FFFD. A *word* is a run of characters other than ASCII whitespace. Ids are integers. An operator
that adds columns overwrites input columns of the same name and leaves all others unchanged. Empty
input produces an empty result.
"""
