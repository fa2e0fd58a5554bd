"""Run a ready-made corpus query on a folder of Parquet tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tillroll.llm import queries
from tillroll.session import get_session

_QUERIES = (
    "benchmark_decontamination",
    "exact_dedup",
    "license_scan",
    "ngram_jaccard_join",
    "pii_spans",
    "sentencepiece_encoding",
    "substring_dedup",
    "toxicity",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m tillroll.llm", description=__doc__)
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args(argv)
    getattr(queries, args.query)(get_session(args.local), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
