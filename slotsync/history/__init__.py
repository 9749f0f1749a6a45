"""Appointment change history derived from successive snapshots."""
