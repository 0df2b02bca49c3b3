"""Run one of the ready-made corpus queries on a dataset folder and store its result as Parquet."""

import argparse
import inspect

from trackflow.llm import queries
from trackflow.session import build_session


def main() -> None:
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(prog="trackflow.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="dataset folder")
    parser.add_argument("--out", required=True, help="a folder that does not exist yet")
    args = parser.parse_args()
    queries_by_name[args.name](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
