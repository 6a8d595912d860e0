"""Jobs that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them to the standard tables.  Operators take DataFrames with an id and a text
column and return DataFrames keyed by that id, so extra columns of the input
never clash with theirs.
"""
