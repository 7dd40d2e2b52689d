"""Operators that prepare training corpora: extraction, deduplication,
filtering, secret scans, search, tokenization and packing.

Each module holds one operator with its general interface and the thin query
that applies it to a folder of tables. Nothing else in the library imports
this subpackage.
"""
