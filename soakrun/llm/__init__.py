"""Corpus preparation for language-model training.

Each module holds one operator over a table of texts, vectors or urls, with
a job function taking ``(spark, folder_of_tables)`` at its end.
"""
