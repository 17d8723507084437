"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; the functions that
take ``(spark, data_dir)`` apply one operator to the ``documents`` table of a
data folder.
"""
