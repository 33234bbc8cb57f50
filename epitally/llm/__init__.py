"""Prepare text corpora for language-model training: filtering, deduplication, scanning, mixing and tokenization.

Nothing else in the library depends on this package. Each operator reads only its configured columns, so other
columns may have any name. An empty input produces an empty result with the usual schema.
"""
