"""Builders for test song files and archives. All songs and data corruption are synthetic."""

import gzip
import io
import tarfile
from pathlib import Path

import numpy as np

from trackframe.schemas import ANALYSIS_FIELDS, METADATA_FIELDS, TIMING_FIELDS

_DEFAULTS_BY_TYPE = {"string": "", "int": 0, "double": 0.0}


def table(rows: list[dict], defaults: dict) -> np.ndarray:
    """Build a structured array. ``defaults`` defines the fields and fills in missing values."""

    def encode_value(value):
        return value.encode() if isinstance(value, str) else value

    values = [
        tuple(
            encode_value(row.get(name, default)) for name, default in defaults.items()
        )
        for row in rows
    ]
    width = (
        max(
            [len(value) for row in values for value in row if isinstance(value, bytes)],
            default=0,
        )
        + 3
    )
    dtypes = {str: f"S{width}", int: "<i4", float: "<f8"}
    return np.array(
        values,
        dtype=[(name, dtypes[type(default)]) for name, default in defaults.items()],
    )


def song_datasets(*songs: dict, without: tuple[str, ...] = ()) -> dict[str, np.ndarray]:
    """Build the datasets for a file containing ``songs``, omitting the fields or datasets named in ``without``."""

    def get_defaults(fields) -> dict:
        return {
            name: _DEFAULTS_BY_TYPE[data_type]
            for name, data_type in fields.items()
            if name not in without
        }

    first_song = songs[0] if songs else {}
    datasets = {
        "metadata/songs": table(list(songs), get_defaults(METADATA_FIELDS)),
        "analysis/songs": table(list(songs), get_defaults(ANALYSIS_FIELDS)),
        "musicbrainz/songs": table(
            [s for s in songs if "year" in s],
            get_defaults({"idx_tags": "int", "year": "int"}),
        ),
        **{
            f"analysis/{name}": np.array(first_song.get(name, []), dtype=float)
            for name in TIMING_FIELDS
        },
    }
    return {path: array for path, array in datasets.items() if path not in without}


def npz(datasets: dict[str, np.ndarray], compressed: bool = False) -> bytes:
    stream = io.BytesIO()
    (np.savez_compressed if compressed else np.savez)(stream, **datasets)
    return stream.getvalue()


def song_file(song_id: str, without: tuple[str, ...] = (), **values) -> bytes:
    return npz(song_datasets({"song_id": song_id, **values}, without=without))


def tar(members: list[tuple[str, bytes | str | None]], gzipped: bool = False) -> bytes:
    """Build a tar archive. Member content is bytes for a file, a target path for a symlink, or None for a directory."""
    stream = io.BytesIO()
    with tarfile.open(fileobj=stream, mode="w") as archive:
        for name, content in members:
            member = tarfile.TarInfo(name)
            if isinstance(content, bytes):
                member.size = len(content)
            else:
                member.type, member.linkname = (
                    (tarfile.SYMTYPE, content) if content else (tarfile.DIRTYPE, "")
                )
            archive.addfile(member, io.BytesIO(content) if member.isreg() else None)
    return gzip.compress(stream.getvalue()) if gzipped else stream.getvalue()


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)
