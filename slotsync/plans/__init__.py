"""Appointment pipelines that transform raw extracts into published changes."""
