"""Operators that turn a table of raw documents into training data.

Each module holds one operator over a table with a document id and a text:
quality rules, line, passage and near-duplicate removal, secret scanning,
language identification, benchmark decontamination, token files and packing.
``queries`` applies them to the ``documents`` table of a folder.
"""
