"""Operators that prepare text for training language models.

Every operator takes DataFrames and returns DataFrames.  ``queries`` applies each of them to a folder of tables.
"""
