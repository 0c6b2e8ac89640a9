"""Operators for preparing language-model training text.

Each module holds one operator as a function over DataFrames, and the job that
applies it to a folder of tables, ``f(spark, tables_folder) -> DataFrame``.
"""
