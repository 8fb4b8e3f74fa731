"""Training-data operators over text corpora, web pages and embeddings.

Each module holds one operator: DataFrames in, DataFrames out. ``queries``
applies them to a folder of Parquet tables.
"""
