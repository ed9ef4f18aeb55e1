"""Operators that prepare text corpora for language-model training.

Nothing outside this package imports it. Every operator takes and returns DataFrames; the functions of
``(spark, data_dir)`` in each module apply one operator to a folder of tables.
"""
