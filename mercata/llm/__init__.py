"""Operators that prepare text corpora for training language models.

One module per operator; ``jobs`` applies each of them to the tables in a folder.
Every operator takes DataFrames, reads only the columns it names (further columns
may have any name) and returns a DataFrame.
"""
