"""Preparing text corpora for language-model training: labelling, filtering, dedup, tokens.

Each module holds one operator as a ``DataFrame -> DataFrame`` function and, at its
end, the ready-to-run ``(spark, folder)`` job that applies it to a whole table.
"""
