"""Apply a corpus operator to a folder of tables and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from reelwright.llm import exports, queries
from reelwright.session import build_session
from reelwright.sources.workspace import clean_up_scratch

JOBS = (
    queries.page_texts,
    queries.document_languages,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.near_copy_groups,
    queries.repeated_passages,
    queries.embedding_neighbors,
    queries.bpe_round_trip,
    queries.token_counts,
    queries.packed_sequences,
    exports.near_copy_pairs,
    exports.texts_without_repeats,
    exports.token_ids,
    exports.training_sequences,
)


def main(jobs: Sequence[Callable] = JOBS) -> None:
    """Run the job selected on the command line in a dedicated Spark session."""
    args = build_parser(jobs).parse_args()
    with build_session(f"reelwright {args.job.__name__}") as spark:
        try:
            run(spark, args)
        finally:
            clean_up_scratch(spark)


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per parameter with a default."""
    parser = argparse.ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--source", required=True, help="a folder of <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
        for name, default in _get_job_defaults(job).items():
            flag = f"--{name.replace('_', '-')}"
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write its result as Parquet; fail if the output folder exists."""
    options = {name: getattr(args, name) for name in _get_job_defaults(args.job)}
    args.job(spark, args.source, **options).write.parquet(args.output)


def _get_job_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
