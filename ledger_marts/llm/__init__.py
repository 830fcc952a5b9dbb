"""Prepare text for training language models: filter, deduplicate, scrub, tokenize and pack it.

Nothing else in the library depends on this package. Per-document operations are column-to-column
functions, so they work in any ``select`` without column name collisions. Corpus-level operations
take and return a DataFrame.

Throughout the package, a word is a sequence of characters other than space and U+0009 to U+000D.
Positions are zero-based code point offsets, and end offsets are exclusive.
"""
