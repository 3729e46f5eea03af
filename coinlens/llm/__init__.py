"""Preparing text corpora for language-model training, one module per operation.

Every module offers functions over DataFrames and, last, a function of
``(spark, data_dir)`` that applies them to the tables of a corpus folder: ``documents``
(doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``pages`` (page_id,
url, html) and ``conversations`` (conv_id, turn, role, text).
"""
