"""Training-data operators: cleaning, deduplication, extraction, formatting,
token counting and packing of text corpora.

Every operator takes DataFrames and returns DataFrames. ``jobs`` holds the
entry points that read a folder of tables.
"""
