"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out) and the job that applies it to the tables of a data folder.
"""
