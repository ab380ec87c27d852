"""Table storage backends: directories of Parquet or CSV files, and relational databases."""

from trialveil.sources.csv import CsvStore
from trialveil.sources.folder import FolderStore
from trialveil.sources.locations import Location, open_folder, open_source, open_target
from trialveil.sources.store import Overlay, Renamed, TableStore

__all__ = [
    "CsvStore",
    "FolderStore",
    "Location",
    "Overlay",
    "Renamed",
    "TableStore",
    "open_folder",
    "open_source",
    "open_target",
]
