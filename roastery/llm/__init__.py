"""Operators that prepare text, web pages and embeddings for language-model training.

Every operator takes DataFrames and returns a DataFrame; ``roastery.llm.jobs`` binds
them to a folder of Parquet tables.
"""
