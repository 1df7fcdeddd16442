"""Open song files, which store named arrays in an HDF5 or NPZ container.

The format is detected from the file signature. HDF5 is read with ``h5py``, which is imported lazily.
"""

import io
import math
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from tokenize import TokenError

import numpy as np

METADATA = "metadata/songs"
ANALYSIS = "analysis/songs"
YEARS = "musicbrainz/songs"
TABLES = (METADATA, ANALYSIS, YEARS)

_ZIP_SIGNATURE = b"PK"
HDF5_SIGNATURE = b"\x89HDF\r\n\x1a\n"
# The HDF5 signature is at offset 0 or, after a user block, at a power-of-two offset of at least 512.
_SIGNATURE_OFFSETS = (0, *(512 << power for power in range(12)))

# Errors that a corrupt file can raise. ImportError is excluded: a missing dependency is not a data error.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    KeyError,
    OSError,
    OverflowError,
    RuntimeError,
    SyntaxError,
    TokenError,
    TypeError,
    ValueError,
)

# Loads a dataset by its path within the file, or returns None if it does not exist.
DatasetLoader = Callable[[str], np.ndarray | None]


def detect_container_format(content: bytes) -> str:
    if content.startswith(_ZIP_SIGNATURE):
        return "npz"
    if any(content.startswith(HDF5_SIGNATURE, offset) for offset in _SIGNATURE_OFFSETS):
        return "hdf5"
    raise ValueError(
        "neither an HDF5 nor an NPZ container" if content else "the file is empty"
    )


def as_bytes(value: object) -> bytes:
    return (
        value if isinstance(value, bytes) else str(value).encode(errors="surrogatepass")
    )


def format_error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}".encode(errors="replace").decode()


class ContainerReader:
    """Per-task reader for song files.

    Parsed array headers are cached because header parsing dominates the read time of a small
    NPZ file, and there are few distinct headers across files.
    """

    MAX_REMEMBERED = 4_096

    def __init__(self) -> None:
        self._headers: dict[bytes, tuple] = {}

    @contextmanager
    def open(self, content: bytes) -> Iterator[DatasetLoader]:
        if detect_container_format(content) == "hdf5":
            with _import_hdf5_library().File(io.BytesIO(content), "r") as hdf5:
                yield lambda path: np.ravel(hdf5[path][()]) if path in hdf5 else None
        else:
            with zipfile.ZipFile(io.BytesIO(content)) as npz:
                members = {name.removesuffix(".npy"): name for name in npz.namelist()}
                yield lambda path: (
                    self._array(npz.read(members[path])) if path in members else None
                )

    def _array(self, stored: bytes) -> np.ndarray:
        stream = io.BytesIO(stored)
        major_version, _ = np.lib.format.read_magic(stream)
        if major_version > 1:
            return np.load(io.BytesIO(stored), allow_pickle=False).ravel()
        header = stored[: stored.index(b"\n", stream.tell() + 2) + 1]
        if header not in self._headers:
            if len(self._headers) >= self.MAX_REMEMBERED:
                self._headers.clear()
            self._headers[header] = np.lib.format.read_array_header_1_0(stream)
        shape, _, dtype = self._headers[header]
        return np.frombuffer(stored, dtype, count=math.prod(shape), offset=len(header))


def _import_hdf5_library():
    """Import ``h5py``, re-raising any failure as ``ImportError``.

    A broken installation can raise any exception, which must not be caught by ``CORRUPT_FILE_ERRORS``.
    """
    try:
        import h5py
    except Exception as exc:
        raise ImportError(
            f"HDF5 song files need the h5py package on every executor ({format_error(exc)})"
        ) from exc
    return h5py
