"""Command-line interface: `python -m stargauge.llm JOB --data FOLDER --output TABLE`."""

import argparse
import inspect
from collections.abc import Sequence

from stargauge.llm import queries
from stargauge.runtime.session import build_session

JOBS = (
    queries.page_texts,
    queries.text_languages,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.repeated_substrings,
    queries.benchmark_contamination,
    queries.embedding_neighbours,
    queries.formatted_conversations,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="stargauge.llm", description="Training-data preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="folder of the inputs, as NAME.parquet",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="TABLE",
            help="where to write; must not exist yet",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit supplies it"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
