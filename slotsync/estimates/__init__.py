"""Approximate queries using bounded-size sketches, for when exact results are too expensive."""
