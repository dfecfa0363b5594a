"""Operators that prepare text corpora for training language models.

Documents, web pages and conversations are ordinary Spark tables here. Each module holds one
operator with its general interface, and one function of ``(spark, data_dir)`` that applies it
to a whole table of a data folder.
"""
