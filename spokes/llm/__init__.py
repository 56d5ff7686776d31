"""Preparation of text and vectors for training language models: near-duplicate removal,
secret scanning, quality scoring, source mixing, tokenising, web archives, vector search.

Each module holds one operator on DataFrames and a job that applies it to a folder of tables.
"""
