"""Prepare a text corpus for model training: filtering, deduplication, redaction and packing.

Operators take a DataFrame of documents with a ``text`` column and, if they compare documents, an
integer ``doc_id``. Unless documented otherwise, they return every input row with their output
columns added. Input columns with the same names are replaced and all others pass through. Null text
is treated as empty, and empty input produces empty output. Very long texts are never split or
truncated: tasks process about a megabyte of text at a time, or a single text if it is larger.
"""
