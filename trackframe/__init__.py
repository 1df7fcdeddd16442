"""Ingest, clean and analyse large music catalogs with PySpark.

This module re-exports the most common entry points. Reports are in :mod:`trackframe.plans`.
"""

from trackframe.errors import (
    ConcurrentWriteError,
    InvalidSearchError,
    SourceError,
    StaleResultsError,
)
from trackframe.jobs.dashboard import (
    build_dashboard,
    build_dashboard_from_archives,
    live_dashboard,
    refresh_dashboard,
)
from trackframe.jobs.exports import export_artists, export_catalog, publish_view
from trackframe.jobs.ingest import (
    ingest_archives,
    ingest_new_files,
    ingest_tree,
    read_songs,
    upsert_songs,
)
from trackframe.jobs.unpack import audit_archives, unpack_archives
from trackframe.plans.catalog import catalog
from trackframe.plans.explore import CatalogFilter, explore
from trackframe.plans.songs import song_table
from trackframe.session import build_session
from trackframe.sources.archives import is_archive_path
from trackframe.sources.csv_files import read_csv, write_csv
from trackframe.sources.trees import discover_files, pack_tree
from trackframe.sources.versions import current

__all__ = [
    "CatalogFilter",
    "ConcurrentWriteError",
    "InvalidSearchError",
    "SourceError",
    "StaleResultsError",
    "audit_archives",
    "build_dashboard",
    "build_dashboard_from_archives",
    "build_session",
    "catalog",
    "current",
    "discover_files",
    "explore",
    "export_artists",
    "export_catalog",
    "ingest_archives",
    "ingest_new_files",
    "ingest_tree",
    "is_archive_path",
    "live_dashboard",
    "pack_tree",
    "publish_view",
    "read_csv",
    "read_songs",
    "refresh_dashboard",
    "song_table",
    "unpack_archives",
    "upsert_songs",
    "write_csv",
]
