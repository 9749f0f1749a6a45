"""Clean, reconcile and publish snapshots of clinic appointments with Spark."""

__version__ = "0.1.0"
