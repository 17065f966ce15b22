"""Prepare text corpora for training language models: extract, clean, deduplicate, mix and pack.

Nothing else in ``retailcast`` depends on this package. Unless documented otherwise, an operator
returns one row per input row, with all input columns followed by its output columns. An output
column replaces an input column of the same name, and empty input produces empty output.
"""
