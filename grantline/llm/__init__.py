"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a job
``job(spark, folder)`` that applies it to the tables of ``folder``. Words are
runs of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; a null text has none.
"""
