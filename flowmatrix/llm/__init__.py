"""Preparing text corpora for language-model training, on Spark.

Each module holds one operator with an interface of its own; ``queries``
applies them to a folder of tables. Nothing else in the library imports this
subpackage.
"""
