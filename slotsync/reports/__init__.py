"""Reports built on the warehouse appointments table."""
