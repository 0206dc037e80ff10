"""Operators that turn raw text into training data: shard, mix, search, filter, deduplicate, encode.

Every operator takes and returns DataFrames, reads only the columns it names in
its signature, and ignores any other column of its input, whatever it is called.
"""
