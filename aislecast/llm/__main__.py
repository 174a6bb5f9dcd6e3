"""Run a corpus operator on a directory of Parquet tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from aislecast.llm import queries
from aislecast.session import build_session
from aislecast.sources.filesystem import FileSystem

COMMANDS = {
    "search": queries.nearest_embeddings,
    "exact-dedup": queries.exact_duplicates,
    "near-dedup": queries.near_duplicates,
    "paragraph-dedup": queries.repeated_paragraphs,
    "substring-dedup": queries.repeated_substrings,
    "licenses": queries.document_licenses,
    "quality": queries.document_quality,
    "count-tokens": queries.document_token_counts,
    "mix": queries.source_mix,
    "pack": queries.training_sequences,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m aislecast.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__.replace("%", "%%"), description=query.__doc__
        )
        subparser.add_argument(
            "--tables",
            required=True,
            help="the folder of documents, labels and embeddings",
        )
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
    options = parser.parse_args(argv)

    spark = build_session()
    # Fail fast if the output path exists: most operators run eagerly, before the final write would detect it.
    if FileSystem(spark, options.out).exists(options.out):
        parser.error(f"{options.out} already exists")
    COMMANDS[options.command](spark, options.tables).write.parquet(options.out)


if __name__ == "__main__":
    main()
