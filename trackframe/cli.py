"""Run the library's jobs and queries from the command line."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackframe import queries
from trackframe.errors import (
    ConcurrentWriteError,
    InvalidSearchError,
    SourceError,
    StaleResultsError,
)
from trackframe.jobs import csv_tables, dashboard, exports, ingest, unpack
from trackframe.plans.explore import CatalogFilter
from trackframe.schemas import ANALYSIS_FIELDS, DELIVERY_FIELDS, METADATA_FIELDS, to_ddl
from trackframe.session import build_session
from trackframe.sources.csv_files import read_csv, write_csv
from trackframe.sources.trees import THREE_LEVEL_GLOB, pack_tree, require_path
from trackframe.sources.versions import Version, current
from trackframe.streaming import deliveries, feeds, files

EXTRACT_FIELDS = {"metadata": METADATA_FIELDS, "analysis": ANALYSIS_FIELDS}
DELIVERY_JOBS = {
    "songs": deliveries.start_song_upsert,
    "trends": deliveries.start_yearly_trends,
    "artists": deliveries.start_top_artists,
    "coverage": deliveries.start_daily_coverage,
}

Arguments = argparse.Namespace


def _print_published_tables(published: Version) -> None:
    print(f"{published.target} is at version {published.number}")
    for table in sorted(published.tables):
        print(f"  {table}: {' '.join(published.folders(table))}")


def _read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(to_ddl(DELIVERY_FIELDS)).parquet(require_path(spark, path))


def _build_catalog_filter(args: Arguments) -> CatalogFilter:
    return CatalogFilter(
        args.year_from, args.year_to, args.min_score, args.search, regex=not args.plain
    )


def _pack(spark: SparkSession, args: Arguments) -> None:
    """Copy a tree of song files into one Parquet table, which every job takes in place of the folder."""
    pack_tree(spark, args.root, args.path)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a tree of song files into a song table."""
    _print_published_tables(
        ingest.ingest_tree(spark, args.root, args.target, args.strict)
    )


def _ingest_new(spark: SparkSession, args: Arguments) -> None:
    """Add the files of a tree that a song table hasn't seen yet."""
    _print_published_tables(ingest.ingest_new_files(spark, args.root, args.target))


def _ingest_archives(spark: SparkSession, args: Arguments) -> None:
    """Load a tar archive, or a folder of them, into a song table."""
    _print_published_tables(
        ingest.ingest_archives(
            spark, args.source, args.staging, args.target, args.strict
        )
    )


def _audit_archives(spark: SparkSession, args: Arguments) -> None:
    """Show which archives are fit to unpack."""
    unpack.audit_archives(spark, args.source).orderBy("archive_path").show(
        args.rows, truncate=False
    )


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge a Parquet feed of deliveries into a song table."""
    _print_published_tables(
        ingest.upsert_songs(_read_deliveries(spark, args.feed), args.target)
    )


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Publish all dashboard results for a tree, an archive or, with --staging, an inbox of archives."""
    if args.staging:
        _print_published_tables(
            dashboard.build_dashboard_from_archives(
                spark, args.source, args.staging, args.target
            )
        )
    else:
        _print_published_tables(
            dashboard.build_dashboard(spark, args.source, args.target)
        )


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Apply a Parquet feed of deliveries to a published dashboard."""
    _print_published_tables(
        dashboard.refresh_dashboard(_read_deliveries(spark, args.feed), args.target)
    )


def _view(spark: SparkSession, args: Arguments) -> None:
    """Publish the metrics, rankings, first page and both CSV exports of the filtered catalog."""
    _print_published_tables(
        exports.publish_view(
            spark, args.songs, args.target, _build_catalog_filter(args)
        )
    )


def _export_catalog(spark: SparkSession, args: Arguments) -> None:
    """Export the filtered catalog of a song table as CSV."""
    songs = ingest.read_songs(spark, args.songs)
    print(
        exports.export_catalog(
            songs, args.target, _build_catalog_filter(args), args.single_file
        ).folder
    )


def _export_artists(spark: SparkSession, args: Arguments) -> None:
    """Export the leading artists of the filtered catalog as CSV."""
    print(
        exports.export_artists(
            ingest.read_songs(spark, args.songs),
            args.target,
            _build_catalog_filter(args),
        ).folder
    )


def _export_extract(spark: SparkSession, args: Arguments) -> None:
    """Export one table of every song file as a row-numbered CSV."""
    fields = EXTRACT_FIELDS[args.table]
    done = exports.export_extract(
        spark, args.root, fields, args.target, args.pattern, args.single_file
    )
    print(done.written.folder)


def _merge_exports(spark: SparkSession, args: Arguments) -> None:
    """Merge the analysis and metadata exports by row position."""
    print(
        csv_tables.merge_exports(
            spark, args.analysis, args.metadata, args.target, args.single_file
        ).folder
    )


def _stack_exports(spark: SparkSession, args: Arguments) -> None:
    """Stack the analysis and metadata exports into one numbered CSV."""
    print(
        write_csv(
            csv_tables.stack_exports(spark, args.analysis, args.metadata), args.target
        ).folder
    )


def _clean_indicators(spark: SparkSession, args: Arguments) -> None:
    """Reduce yearly indicator CSV files to complete rows of three columns."""
    done = csv_tables.clean_indicator_csv(
        spark, args.source, args.target, single_file=args.single_file
    )
    print(done.written.folder)


def _stream_files(spark: SparkSession, args: Arguments) -> None:
    """Decode song files as they land below a folder."""
    files.ingest_directory(
        spark, args.root, args.target, args.every, args.files_per_batch
    )


def _stream_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current from Parquet deliveries that land in a folder."""
    landing = feeds.read_parquet_stream(
        spark, args.feed, DELIVERY_FIELDS, args.files_per_batch
    )
    DELIVERY_JOBS[args.keep](landing, args.target, args.every).awaitTermination()


def _show(spark: SparkSession, args: Arguments) -> None:
    """List the tables published at a target, or print rows of one."""
    published = current(spark, args.target)
    if args.table:
        is_csv = args.table.endswith("csv")
        rows = (
            read_csv(spark, *published.folders(args.table))
            if is_csv
            else published.read(args.table)
        )
        rows.show(args.rows, truncate=False)
    else:
        _print_published_tables(published)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a collection folder."""
    rows = queries.get_queries_by_name()[args.name](spark, args.data_dir)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    options = {
        "--strict": {
            "action": "store_true",
            "help": "fail if any file has to be skipped",
        },
        "--single-file": {
            "action": "store_true",
            "help": "write one file, through one task",
        },
        "--staging": {
            "help": "folder that archives are unpacked to once, for any number of dashboards"
        },
        "--rows": {"type": int, "default": 20, "help": "rows to print"},
        "--year-from": {"type": int},
        "--year-to": {"type": int},
        "--min-score": {"type": float},
        "--search": {"help": "regular expression to find in artist name or title"},
        "--plain": {
            "action": "store_true",
            "help": "take the search term as plain text",
        },
        "--pattern": {
            "default": THREE_LEVEL_GLOB,
            "help": "files to read (default: %(default)s)",
        },
        "--every": {
            "help": 'keep running, with a batch this often, such as "1 minute"'
        },
        "--files-per-batch": {"type": int},
        "--output": {"help": "new Parquet folder for the whole result"},
    }
    filtering = ("--year-from", "--year-to", "--min-score", "--search", "--plain")
    streaming = ("--every", "--files-per-batch")

    parser = argparse.ArgumentParser(prog="trackframe", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit chose"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *arguments: str) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for argument in arguments:
            added.add_argument(argument, **options.get(argument, {}))
        return added

    command(_pack, "root", "path")
    command(_ingest, "root", "target", "--strict")
    command(_ingest_new, "root", "target")
    command(_ingest_archives, "source", "staging", "target", "--strict")
    command(_audit_archives, "source", "--rows")
    command(_upsert, "feed", "target")
    command(_dashboard, "source", "target", "--staging")
    command(_refresh, "feed", "target")
    command(_view, "songs", "target", *filtering)
    command(_export_catalog, "songs", "target", *filtering, "--single-file")
    command(_export_artists, "songs", "target", *filtering)
    extract = command(_export_extract, "root", "target", "--pattern", "--single-file")
    extract.add_argument("--table", choices=EXTRACT_FIELDS, required=True)
    command(_merge_exports, "analysis", "metadata", "target", "--single-file")
    command(_stack_exports, "analysis", "metadata", "target")
    command(_clean_indicators, "source", "target", "--single-file")
    command(_stream_files, "root", "target", *streaming)
    follow = command(_stream_deliveries, "feed", "target", *streaming)
    follow.add_argument("--keep", choices=DELIVERY_JOBS, required=True)
    command(_show, "target", "--rows").add_argument("table", nargs="?")

    named = queries.get_queries_by_name()
    query = command(_query, "data_dir", "--rows", "--output")
    query.add_argument("name", choices=named, metavar="name")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(
        f"  {n:28} {inspect.getdoc(run)}" for n, run in named.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(build_session(args.master), args)
    except (
        SourceError,
        InvalidSearchError,
        StaleResultsError,
        ConcurrentWriteError,
    ) as fault:
        print(f"trackframe: {fault}", file=sys.stderr)
        return 1
    return 0
