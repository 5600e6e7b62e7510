"""Run one corpus query over a folder of tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pendopo.llm import queries
from pendopo.session import create_cluster_session, create_local_session
from pendopo.sources.files import write_parquet

QUERIES = (
    queries.document_fingerprints,
    queries.archive_round_trip,
    queries.language_model_scores,
    queries.nearest_neighbours,
    queries.license_matches,
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.near_duplicate_classes,
    queries.predicted_languages,
    queries.curriculum_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m pendopo.llm", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="run on this machine's cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--inputs", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    spark = create_local_session() if args.local else create_cluster_session()
    write_parquet(args.query(spark, args.inputs), args.output, mode="errorifexists")


if __name__ == "__main__":
    main()
