"""Isolated, writable shallow clones of a data directory's destinations.

A clone initially references the source files, so creating one copies no data, and writing to it
never modifies the source.
"""

from slotsync.schema import TABLE_SCHEMAS
from slotsync.sinks.mirror import Mirror
from slotsync.sinks.warehouse import Warehouse
from slotsync.sources.tables import table_path
from slotsync.workspace import Workspace


def copy_mirror(workspace: Workspace, data_dir: str) -> Mirror:
    """Create a mirror initialized from the data directory's ``appt_mirror``."""
    mirror = Mirror(workspace.spark, workspace.path("mirror"))
    mirror.table.create(
        TABLE_SCHEMAS["appt_mirror"], table_path(data_dir, "appt_mirror")
    )
    return mirror


def copy_warehouse(workspace: Workspace, data_dir: str) -> Warehouse:
    """Create a warehouse whose target is initialized from the data directory's ``appt_target``."""
    warehouse = Warehouse(workspace.spark, workspace.path("warehouse"))
    return warehouse.create(target_files=table_path(data_dir, "appt_target"))
