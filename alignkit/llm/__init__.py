"""Operators that turn raw documents into language-model training data.

Every operator takes a DataFrame of documents and names its id and text
columns by parameter; the small functions taking ``(spark, tables_dir)`` apply
it to the whole ``documents`` table. Nothing outside this package imports it.
"""
