"""Prepare text corpora for language model training: extraction, filtering, mixing and encoding.

A document table has an integer ``doc_id`` column and a ``text`` column. Unless an operator documents
otherwise, null text is treated as empty, invalid UTF-8 is replaced with U+FFFD, each input row produces
one output row even if its id is null or duplicated, extra columns are ignored regardless of name, and
empty input produces empty output. Documents are processed whole, so each must fit in a task's memory.
"""
