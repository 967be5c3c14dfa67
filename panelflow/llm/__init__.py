"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents or conversations;
``jobs`` has one entry point per job, taking ``(spark, folder)``.
"""
