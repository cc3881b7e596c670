"""Run a predefined corpus query against a data folder, and write the result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from ledgerflow.llm.queries import ALL_QUERIES
from ledgerflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="ledgerflow.llm", description=__doc__)
    parser.add_argument("name", choices=sorted(ALL_QUERIES))
    parser.add_argument(
        "--data", required=True, help="the folder that holds the corpus tables"
    )
    parser.add_argument("--out", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    ALL_QUERIES[args.name](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
