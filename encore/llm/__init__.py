"""Operators that prepare web text for language-model training.

Each module holds one operator over DataFrames and a job of ``(spark, data_dir)``
that applies it to the tables of a folder.
"""
