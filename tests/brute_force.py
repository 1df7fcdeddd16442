"""Single-process reference implementations of the file jobs, sharing no logic with the jobs under test."""

import gzip
import io
import math
import tarfile
import zlib
from collections import defaultdict
from collections.abc import Iterable
from zipfile import BadZipFile

import numpy as np
import pyarrow.parquet as pq

from trackframe.schemas import (
    ANALYSIS_FIELDS,
    METADATA_FIELDS,
    SONG_VALUE_FIELDS,
    TIMING_FIELDS,
)

TABLES = ("metadata/songs", "analysis/songs", "musicbrainz/songs")


def table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def song_files(data_dir: str, three_deep: bool = False) -> dict[str, bytes]:
    files = {
        row["source_file"]: row["content"] for row in table_rows(data_dir, "song_files")
    }
    h5_paths = (path for path in sorted(files) if path.endswith(".h5"))
    return {
        path: files[path] for path in h5_paths if path.count("/") == 3 or not three_deep
    }


def load_datasets(content: bytes) -> dict[str, np.ndarray] | None:
    try:
        return dict(np.load(io.BytesIO(content)))
    except (BadZipFile, EOFError, ValueError):
        return None


def records(datasets: dict | None, path: str) -> list[dict]:
    """Return the rows of the dataset at ``path``, decoding bytes to strings."""
    return [
        {
            n: v.decode(errors="replace") if isinstance(v, bytes) else v
            for n, v in zip(row.dtype.names, row.item())
        }
        for row in (datasets or {}).get(path, [])
    ]


def read_first_row_values(content: bytes) -> dict:
    """Merge a file's timing arrays and the first row of each of its tables into one dict."""
    datasets = load_datasets(content) or {}
    values = {
        name: datasets[f"analysis/{name}"].tolist()
        for name in TIMING_FIELDS
        if f"analysis/{name}" in datasets
    }
    for path in TABLES:
        values |= next(iter(records(datasets, path)), {})
    return values


def extract(files: dict[str, bytes], fields: Iterable[str]) -> list[tuple]:
    values_by_path = {
        path: {"year": None, **read_first_row_values(content)}
        for path, content in files.items()
    }
    return [
        (path, *map(values.get, fields))
        for path, values in values_by_path.items()
        if set(fields) <= set(values)
    ]


def reject_reason(content: bytes) -> str | None:
    datasets = load_datasets(content)
    metadata, analysis, years = (records(datasets, path) for path in TABLES)
    if datasets is None:
        return "unreadable"
    if not metadata:
        return "no_metadata"
    if not analysis:
        return "no_analysis"
    required_fields = set(SONG_VALUE_FIELDS) & {
        *METADATA_FIELDS,
        *ANALYSIS_FIELDS,
        *["year"] * bool(years),
    }
    return (
        "missing_field"
        if required_fields - set(read_first_row_values(content))
        else None
    )


def cleaned(name: str, value):
    if isinstance(value, str):
        return value.replace("\0", "").strip() or None
    if value is None or math.isnan(value) or (name == "year" and value < 1):
        return None
    return value


def clean_records(files: dict[str, bytes]) -> list[tuple]:
    """Return the 17 cleaned song columns for each valid file, sorted by path."""
    valid = {
        path: files[path] for path in sorted(files) if not reject_reason(files[path])
    }
    return [
        (*map(cleaned, SONG_VALUE_FIELDS, values), path)
        for path, *values in extract(valid, SONG_VALUE_FIELDS)
    ]


def song_table(files: dict[str, bytes]) -> list[tuple]:
    return list(
        {record[0]: record for record in reversed(clean_records(files))}.values()
    )


def _is_unsafe_path(name: str) -> bool:
    depth = 0
    for part in name.split("/"):
        depth += {"..": -1, ".": 0, "": 0}.get(part, 1)
        if depth < 0:
            return True
    return name.startswith("/")


def open_archive(
    path: str, content: bytes
) -> tuple[str, str | None, dict[str, bytes] | None]:
    """Return an archive's status, root directory and song files."""
    if not path.lower().endswith((".tar", ".tar.gz", ".tgz")):
        return "not_archive", None, None
    try:
        tar_bytes = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
        archive = tarfile.open(fileobj=io.BytesIO(tar_bytes), mode="r:")
        members = archive.getmembers()
    except (tarfile.TarError, EOFError, OSError, zlib.error):
        return "damaged", None, None
    if tar_bytes[archive.offset : archive.offset + 512] != bytes(512):
        return "damaged", None, None
    if not members:
        return "empty", None, None
    if any(_is_unsafe_path(member.name) for member in members):
        return "unsafe", None, None
    songs = {
        m.name: archive.extractfile(m).read()
        for m in members
        if m.isfile() and m.name.endswith(".h5")
    }
    parts = (
        part
        for member in members
        for part in member.name.split("/")
        if part not in ("", ".")
    )
    return "ok" if songs else "no_songs", next(parts, None), songs


def extract_archived_files(archives: dict[str, bytes]) -> dict[str, bytes]:
    songs_by_archive = {
        path: open_archive(path, content)[2] or {} for path, content in archives.items()
    }
    return {
        f"{path}!{name}": data
        for path, songs in songs_by_archive.items()
        for name, data in songs.items()
    }


def components(edges: Iterable[tuple]) -> dict:
    """Map each node in the (node, key) pairs to its connected component. Nodes that share a key are connected."""
    keys_by_node = defaultdict(set)
    nodes_by_key = defaultdict(set)
    for node, key in edges:
        keys_by_node[node].add(key)
        nodes_by_key[key].add(node)
    component_by_node = {}
    for start in keys_by_node:
        component = set()
        frontier = [] if start in component_by_node else [start]
        while frontier:
            node = frontier.pop()
            component.add(node)
            component_by_node[node] = component
            frontier += [
                neighbor
                for key in keys_by_node[node]
                for neighbor in nodes_by_key.pop(key, ())
            ]
    return component_by_node
