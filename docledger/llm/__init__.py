"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies them to the tables ``documents``, ``pages`` and
``benchmark``; ``corpus_pipeline`` at the top of the repository chains them.

Rules that hold for all of them: a null text counts as an empty one, rows that
share an id are copies of one document, a null id sorts after every other id,
and columns that an operator doesn't read may have any name.
"""
