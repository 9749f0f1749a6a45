"""Data sinks: the warehouse, the text mirror and file exports.

Writes never modify or delete existing files. New files are committed atomically once complete,
so a failed or interrupted write leaves the destination unchanged.
"""
