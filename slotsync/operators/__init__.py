"""Generic DataFrame operators, parameterized by keys, sort order and column lists.

Keys may be heavily skewed, so the operators pre-aggregate before shuffling and never require all
rows for a key in a single task.
"""
