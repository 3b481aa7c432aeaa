"""Run one of the corpus queries and write its result as Parquet."""

import argparse

from recoloom.llm import queries
from recoloom.queries import discover_queries
from recoloom.session import build_session

QUERIES = discover_queries(queries)

parser = argparse.ArgumentParser(prog="python -m recoloom.llm", description=__doc__)
parser.add_argument("name", choices=sorted(QUERIES))
parser.add_argument(
    "--data", required=True, metavar="DIR", help="folder of the corpus tables"
)
parser.add_argument(
    "--out", required=True, metavar="DIR", help="a new folder for the result"
)
options = parser.parse_args()
QUERIES[options.name](build_session(), options.data).write.parquet(options.out)
