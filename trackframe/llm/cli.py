"""Prepare a text corpus from the command line. Every command writes to a new path, which the next can read."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackframe import storage
from trackframe.errors import SourceError
from trackframe.llm import (
    byte_bpe,
    jaccard_join,
    packing,
    quality,
    queries,
    secret_scan,
    sharding,
    toxicity,
)
from trackframe.session import build_session
from trackframe.sources.trees import require_path

POLICIES = {
    policy.version: policy
    for policy in (quality.BASE, quality.STANDARD, quality.STRICT)
}
REPORTS = {
    report.__name__: report
    for report in (
        queries.quality_verdicts,
        queries.quality_ablations,
        queries.document_token_counts,
        queries.encoding_digests,
        queries.similarity_classes,
        queries.document_shards,
        queries.language_model_scores,
        queries.packed_pieces,
        queries.secret_spans,
        queries.nearest_vectors,
        queries.toxicity_scores,
    )
}

Arguments = argparse.Namespace


def _read_documents(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.parquet(args.source)


def _report(spark: SparkSession, args: Arguments) -> None:
    """Write one of the reports on a corpus folder."""
    REPORTS[args.name](spark, args.source).write.parquet(args.output)


def _train_toxicity(spark: SparkSession, args: Arguments) -> None:
    """Fit a severity model to the labelled documents of a corpus folder, and save it as a JSON file."""
    toxicity.save_model(spark, queries.toxicity_model(spark, args.source), args.output)


def _keep_quality(spark: SparkSession, args: Arguments) -> None:
    """Keep the documents that pass a quality policy."""
    quality.filter_by_policy(
        _read_documents(spark, args), POLICIES[args.policy]
    ).write.parquet(args.output)


def _drop_toxic(spark: SparkSession, args: Arguments) -> None:
    """Drop the documents that a saved severity model calls toxic."""
    model = toxicity.load_model(spark, require_path(spark, args.model))
    toxicity.drop_toxic(_read_documents(spark, args), model).write.parquet(args.output)


def _drop_duplicates(spark: SparkSession, args: Arguments) -> None:
    """Keep one document of each class of near duplicates."""
    similarity = jaccard_join.Similarity(args.threshold)
    jaccard_join.drop_near_duplicates(
        _read_documents(spark, args), similarity
    ).write.parquet(args.output)


def _redact(spark: SparkSession, args: Arguments) -> None:
    """Replace the secrets in the documents by a marker."""
    secret_scan.redact_secrets(_read_documents(spark, args)).write.parquet(args.output)


def _shard(spark: SparkSession, args: Arguments) -> None:
    """Write the documents in shards of near equal bytes and similar metadata."""
    sharding.write_shards(
        _read_documents(spark, args),
        args.output,
        args.by,
        args.shards,
        args.target_bytes,
    )


def _pack(spark: SparkSession, args: Arguments) -> None:
    """Encode the documents and write their ids as packed training sequences."""
    codec = byte_bpe.load_codec(spark, args.vocabulary)
    pieces = packing.split_into_pieces(
        _read_documents(spark, args), codec, args.tokens, args.end_id
    )
    packing.assemble_sequences(packing.pack(pieces, args.tokens)).write.parquet(
        args.output
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit chose"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        added.add_argument("source")
        added.add_argument("output")
        return added

    command(_report).add_argument("--name", choices=REPORTS, required=True)
    command(_train_toxicity)
    command(_keep_quality).add_argument(
        "--policy", choices=POLICIES, default=quality.STANDARD.version
    )
    command(_drop_toxic).add_argument("--model", required=True)
    command(_drop_duplicates).add_argument(
        "--threshold", type=float, default=jaccard_join.Similarity.threshold
    )
    command(_redact)

    shard = command(_shard)
    shard.add_argument(
        "--by", nargs="+", default=queries.SHARD_DIMENSIONS, metavar="COLUMN"
    )
    size = shard.add_mutually_exclusive_group()
    size.add_argument("--shards", type=int)
    size.add_argument("--target-bytes", type=int, default=sharding.TARGET_BYTES)

    pack = command(_pack)
    pack.add_argument(
        "--vocabulary",
        required=True,
        help="a .tiktoken rank file or a byte-level .json tokenizer",
    )
    pack.add_argument(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    pack.add_argument("--tokens", type=int, default=queries.SEQUENCE_TOKENS)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    try:
        require_path(spark, args.source)
        if storage.exists(spark, args.output):
            raise FileExistsError(f"{args.output} exists already")
        args.run(spark, args)
    except (SourceError, FileExistsError) as fault:
        print(f"{__package__}: {fault}", file=sys.stderr)
        return 1
    return 0
