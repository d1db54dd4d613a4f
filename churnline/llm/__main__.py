"""Apply one corpus operator to a data folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser

from churnline.llm import queries
from churnline.session import build_session

QUERIES = (
    queries.secret_findings,
    queries.packed_pieces,
    queries.personal_data,
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.url_verdicts,
    queries.repeated_passages,
    queries.language_scores,
    queries.near_duplicates,
    queries.similar_documents,
)

if __name__ == "__main__":
    parser = ArgumentParser(prog="python -m churnline.llm", description=__doc__)
    names = parser.add_subparsers(required=True, metavar="NAME")
    for query in QUERIES:
        named = names.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        named.add_argument("--data", required=True, help="data folder")
        named.add_argument(
            "--result", required=True, help="a new folder for the result"
        )
        named.set_defaults(query=query)
    options = parser.parse_args()
    options.query(build_session(), options.data).write.parquet(options.result)
