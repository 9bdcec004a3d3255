"""Operators that prepare text for training language models, each one a function of DataFrames."""
