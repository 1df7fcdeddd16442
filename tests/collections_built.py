"""Builders for small test collections. All rows, dirty text and corrupt bytes are synthetic."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import npz, song_datasets, song_file, table, tar
from trackframe import schemas

START = datetime(2024, 3, 30, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
_LINE_FIELDS = {"line_no": "bigint", "line": "string"}
TABLE_SCHEMAS = {
    "song_records": schemas.RECORD_FIELDS,
    "rhythm_records": schemas.RHYTHM_RECORD_FIELDS,
    "song_deliveries": schemas.DELIVERY_FIELDS,
    "explore_requests": schemas.REQUEST_FIELDS,
    "song_files": schemas.packed_file_fields("source_file"),
    "song_archives": schemas.packed_file_fields("archive_path"),
    "analysis_csv": {"export_id": "bigint", **_LINE_FIELDS},
    "metadata_csv": {"export_id": "bigint", **_LINE_FIELDS},
    "indicator_csv": {"file_id": "bigint", **_LINE_FIELDS},
}

INDICATOR_HEADER = [
    "Description",
    "Harvest index",
    "Population (GB+NI)",
    "Prices, all goods",
    "Unemployment rate",
]

EDGE_CASE_TEXTS = [
    "Intro",
    "intro",
    " Intro\u3000",
    "In\0tro",
    "",
    " ",
    "\0\u00a0\x1f",
    "\u200bzero width",
    "CAFÉ",
    "cafe\u0301",
    "НОЧЬ",
    "\U0001f3b5 note",
    "\uff5e wide",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "#hash",
    "Untitled",
    "Unknown artist",
    "null",
    "x" * 5000,
]


def write_table(path: Path, fields, rows: list[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields.items()]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_collection(folder: Path, **tables: list[dict]) -> str:
    """Write a collection with the given rows. Omitted tables are empty, and omitted values are null."""
    for name, fields in TABLE_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", fields, tables.get(name, []))
    return str(folder)


def packed(path_column: str, files: dict[str, bytes]) -> list[dict]:
    """Build file table rows with modification times that span the March/April boundary."""
    timestamps = [START + timedelta(hours=i * 7 % 96) for i in range(len(files))]
    return [
        {
            path_column: name,
            "modified_at": modified_at,
            "size_bytes": len(content),
            "content": content,
        }
        for (name, content), modified_at in zip(files.items(), timestamps)
    ]


def csv_line(fields: list) -> str:
    stream = io.StringIO()
    csv.writer(stream).writerow(fields)
    return stream.getvalue().removesuffix("\r\n")


def _random_song(rng: random.Random, nulls: bool = True) -> dict:
    def one_of(*options):
        return rng.choice([*options, *[None] * nulls])

    scores = (
        nan,
        0.0,
        0.5,
        0.4996,
        0.4995,
        0.0625,
        1.0,
        1.0,
        0.9996,
        rng.random(),
        rng.random(),
    )
    return {
        "song_id": one_of(
            "",
            " S1",
            "s1",
            "HOT",
            "HOT",
            *(f"S{rng.randrange(600)}" for _ in range(20)),
        ),
        "track_id": one_of("T1", "T2"),
        "title": one_of(
            *EDGE_CASE_TEXTS, *(f"Song {rng.randrange(400)}" for _ in range(20))
        ),
        "artist_id": one_of(
            "", "AHOT", "AHOT", *(f"A{rng.randrange(150)}" for _ in range(5))
        ),
        "artist_name": one_of(
            "",
            rng.choice(EDGE_CASE_TEXTS),
            *(f"Band {rng.randrange(900)}" for _ in range(3)),
        ),
        "release": one_of(*EDGE_CASE_TEXTS),
        "artist_location": one_of("", " Oslo", "Oslo", "Lima"),
        "genre": one_of("", "rock", "Rock", "rock "),
        "song_hotttnesss": one_of(*scores),
        "year": one_of(0, -1, 1, 1969, 1970, 1995, 2009, 2010, 2**31 - 1),
        "artist_familiarity": one_of(nan, inf, rng.random(), rng.random()),
        "artist_hotttnesss": one_of(nan, rng.random()),
        "tempo": one_of(
            nan,
            0.0,
            -5.0,
            inf,
            120.25,
            120.75,
            139.99,
            140.0,
            2.0**31,
            rng.uniform(40, 220),
        ),
        "duration": one_of(
            nan, 0.0, 59.96, 60.0, 2.0**31 - 1, rng.uniform(5, 600), rng.uniform(5, 600)
        ),
        "loudness": one_of(nan, -inf, -0.04, -7.25, rng.uniform(-30, 0)),
        "key": one_of(-1, 0, 1, 11, 12, 13),
        "mode": one_of(0, 1, 1, 2),
        "time_signature": one_of(0, 3, 4, 7),
    }


def make_edge_case_files() -> dict[str, bytes]:
    rng = random.Random(2)

    def make_song(index: int) -> dict:
        timings = {
            name: [rng.random() for _ in range(rng.randrange(4))]
            for name in schemas.TIMING_FIELDS
        }
        return {
            **_random_song(rng, nulls=False),
            **timings,
            "title": EDGE_CASE_TEXTS[index % len(EDGE_CASE_TEXTS)],
        }

    files = {
        f"{n % 3}/b/c/{n}.h5": npz(song_datasets(make_song(n)), compressed=n % 5 == 0)
        for n in range(60)
    }
    valid_file = song_file(
        "WHOLE", title="Whole", year=1999, song_hotttnesss=0.75, tempo=99.0
    )
    multi_song = song_datasets(make_song(0), make_song(1), make_song(2))
    custom_fields = {"mood": "", "plays": 0, "gain": 0.0} | dict.fromkeys(
        ["title", "song_id"], ""
    )
    edge_cases = {
        "no bytes": b"",
        "cut short": valid_file[:-40],
        "no container": b"not a song",
        "copy 100%": valid_file,
        "_underscore": valid_file,
        ".hidden": song_file("HIDDEN"),
        "bad text": song_file("BAD", title=b"a\xffb\xe2\x82 \xed\xa0\x80"),
        "no metadata": song_file("X", without=("metadata/songs",)),
        "no analysis": song_file(
            "NOAN", without=("analysis/songs",), year=2001, song_hotttnesss=1.0
        ),
        "no year table": song_file("NOYT", without=("musicbrainz/songs",)),
        "no year rows": song_file("NOYR", without=("year",)),
        "no year field": song_file("NOYF", without=("year",), year=2001),
        "no release": song_file("NORE", without=("release",)),
        "no genre": song_file("NOGE", without=("genre",)),
        "no tempo": song_file("NOTE", without=("tempo",)),
        "no tatums": song_file("NOTA", without=("analysis/tatums_start",)),
        "no rows": npz(song_datasets()),
        "few years": npz(
            {**multi_song, "musicbrainz/songs": table([{"year": 1980}], {"year": 0})}
        ),
        "surplus years": npz(
            {
                **multi_song,
                "musicbrainz/songs": table([{"year": 1981}] * 5, {"year": 0}),
            }
        ),
        "other fields": npz(
            {
                **multi_song,
                "metadata/songs": table([{"mood": "calm", "gain": nan}], custom_fields),
            }
        ),
        "pickled": npz(
            dict.fromkeys(multi_song, np.array([{"no": "pickles"}], dtype=object))
        ),
    }
    files |= {f"x/y/z/{name}.h5": content for name, content in edge_cases.items()}
    nonstandard_paths = (
        "top.h5",
        "x/shallow.h5",
        "x/y/z/deeper/still.h5",
        "x/y/z/upper.H5",
        "x/y/z/part.h5.tmp",
    )
    return files | {
        name: song_file(name, year=1990, song_hotttnesss=0.9)
        for name in nonstandard_paths
    }


def make_edge_case_archives() -> dict[str, bytes]:
    song1, song2, song3 = (
        song_file(f"S{n}", title=f"Take {n}", year=2000 + n) for n in (1, 2, 3)
    )
    valid_members = [("top", None), ("top/a.h5", song1), ("top/b.h5", song2)]
    uncompressed = tar(valid_members)
    gzipped = tar(valid_members, gzipped=True)
    second_header_offset = uncompressed.index(b"top/b.h5")
    return {
        "plain.tar": uncompressed,
        "gzipped.TAR.GZ": gzipped,
        "gzip named plain.tar": tar(
            [(".", None), ("./dot/c.h5", song3), ("./dot/empty.h5", b"")], gzipped=True
        ),
        "twice.tgz": tar(
            [
                ("t/a.h5", song1),
                ("t/notes.txt", b"hi"),
                ("t/a.h5", song_file("LAST")),
                ("t/l.h5", "a.h5"),
            ]
        ),
        "inside.tar": tar(
            [
                ("in/x/../moved..once.h5", song_file("MOVED")),
                ("in/" + "long" * 50 + "é.h5", song1),
            ]
        ),
        "no songs.tar": tar(
            [
                ("docs/readme.txt", b"hi"),
                ("docs/upper.H5", song1),
                ("docs/folder.h5", None),
            ]
        ),
        "only dot.tar": tar([(".", None)]),
        "empty.tar": tar([]),
        "climbs.tar": tar([("ok/a.h5", song_file("CLIMB")), ("ok/../../b.txt", b"")]),
        "absolute.tgz": tar(
            [("ok/a.h5", song_file("ABS")), ("/etc/b.h5", song2)], gzipped=True
        ),
        "no bytes.tar": b"",
        "noise.tar": b"noise" * 300,
        "gzipped noise.tgz": gzipped[:10] + b"noise" * 300,
        "cut in content.tar": uncompressed[: second_header_offset + 600],
        "cut in header.tar": uncompressed[: second_header_offset + 100],
        "cut at header.tar": uncompressed[:second_header_offset],
        "cut gzip.tgz": gzipped[:-4],
        "backup.tar.bak": tar([("top/z.h5", song_file("BACKUP"))]),
    }


def _export_lines(rng: random.Random, fields, row_counts: dict[int, int]) -> list[dict]:
    options = {
        "string": EDGE_CASE_TEXTS,
        "int": ["", 0, -1, "+7", 22050],
        "double": ["", 0.0, -7.5, 1e-05, 3],
    }
    rows = []
    for export_id, row_count in row_counts.items():
        lines = [["", *fields]]
        lines += [
            [i, *(rng.choice(options[data_type]) for data_type in fields.values())]
            for i in range(row_count)
        ]
        if row_count > 5:
            lines[2], lines[3], lines[4][4], lines[5] = (
                lines[2][:6],
                [*lines[3], "surplus"],
                "n/a",
                [],
            )
        rows += [
            {"export_id": export_id, "line_no": n, "line": csv_line(line)}
            for n, line in enumerate(lines)
        ]
    return rows


def _indicator_lines(rng: random.Random) -> list[dict]:
    values = [
        "",
        " ",
        "n/a",
        "NaN",
        "inf",
        "1851*",
        "12,345",
        "1d",
        "0x1F",
        "1900",
        " 1901 ",
    ]
    values += ["-3.9", "+.5", "7.", "2e3", "3e9", "1e30", "1e-400", "Units", "units"]
    rows = []
    for file_id in (1, 2):
        lines = [
            INDICATOR_HEADER,
            ["Units", "index", "000s", "index", "%"],
            [],
            ["1900", "1"],
        ]
        lines += [rng.choices(values, k=5) for _ in range(60)] + [
            ["1950", "", "1", "", "2"]
        ] * 2
        rows += [
            {"file_id": file_id, "line_no": n, "line": csv_line(line)}
            for n, line in enumerate(lines)
        ]
    return rows


def make_edge_case_deliveries() -> list[dict]:
    rng = random.Random(3)
    deliveries = []
    for i in range(300):
        modified_at = START + timedelta(
            hours=12 * rng.randrange(8), microseconds=-rng.randrange(2)
        )
        delay = timedelta(hours=rng.choice([0, 24, 480]), microseconds=rng.randrange(2))
        origin = {"delivery_id": 2**40 + i, "source_file": f"feed/{i}.h5"}
        deliveries.append(
            {
                **_random_song(rng),
                **origin,
                "modified_at": modified_at,
                "arrived_at": modified_at + delay,
            }
        )
    return deliveries + rng.sample(deliveries, 40)


def make_edge_case_requests() -> list[dict]:
    filters = [
        (None, None, None, None),
        (None, None, 0.0, " \u3000"),
        (1970, 2009, 0.5, ""),
        (1970, 2009, 0.5, ""),
        (2009, 1970, 0.0, None),
        (None, 1970, -1.0, None),
        (1995, None, nan, None),
        (None, None, 1.0, None),
        (None, None, None, "\u00a0café "),
        (None, None, 0.25, "ночь|^intro$"),
        (None, None, None, "unknown"),
        (None, None, None, "("),
        (None, None, None, "[demo"),
        (None, None, None, "no such words"),
        (None, None, None, r"band \d{2}$"),
    ]
    return [
        dict(zip(schemas.REQUEST_FIELDS, (2**33 + n, *values)))
        for n, values in enumerate(filters)
    ]


def write_edge_case_collection(folder: Path) -> str:
    """Write a collection with many nulls, ties, boundary values, duplicate keys and corrupt inputs."""
    rng = random.Random(1)
    timings = [
        None,
        [],
        [1.0],
        [2.0, 2.0],
        [3.0, None, nan, 0.5, inf, 1.25],
        [n / 2 for n in range(2000)],
    ]
    rhythm_rows = [
        {
            **_random_song(rng),
            "source_file": f"r/{n}.h5",
            **{name: rng.choice(timings) for name in schemas.TIMING_FIELDS},
        }
        for n in range(80)
    ]
    return write_collection(
        folder,
        song_records=[
            {**_random_song(rng), "source_file": f"{rng.choice('aBé')}/{n}.h5"}
            for n in range(900)
        ],
        rhythm_records=rhythm_rows,
        song_deliveries=make_edge_case_deliveries(),
        explore_requests=make_edge_case_requests(),
        song_files=packed("source_file", make_edge_case_files()),
        song_archives=packed("archive_path", make_edge_case_archives()),
        analysis_csv=_export_lines(
            rng, schemas.ANALYSIS_FIELDS, {1: 30, 2: 3, 3: 8, 5: 0}
        ),
        metadata_csv=_export_lines(
            rng, schemas.METADATA_FIELDS, {1: 25, 2: 9, 4: 4, 5: 2}
        ),
        indicator_csv=_indicator_lines(rng),
    )


def write_sparse_collection(folder: Path) -> str:
    """Write a collection with a few rows per table and all optional values missing."""
    path_rows = [{"source_file": f"{i}.h5"} for i in range(3)]

    def make_blank_csv_rows(id_column: str, header) -> list[dict]:
        return [
            {id_column: 1, "line_no": line_no, "line": line}
            for line_no, line in enumerate([csv_line(header), ""])
        ]

    return write_collection(
        folder,
        song_records=path_rows,
        rhythm_records=path_rows,
        song_deliveries=[
            {
                **path_rows[0],
                "delivery_id": 1,
                "modified_at": START,
                "arrived_at": START,
            }
        ]
        * 2,
        explore_requests=make_edge_case_requests(),
        song_files=packed(
            "source_file", {"a/b/c/blank.h5": song_file("", song_hotttnesss=nan)}
        ),
        song_archives=packed(
            "archive_path", {"blank.tar": tar([("blank.h5", song_file(""))])}
        ),
        analysis_csv=make_blank_csv_rows("export_id", ["", *schemas.ANALYSIS_FIELDS]),
        metadata_csv=make_blank_csv_rows("export_id", ["", *schemas.METADATA_FIELDS]),
        indicator_csv=make_blank_csv_rows("file_id", INDICATOR_HEADER),
    )
