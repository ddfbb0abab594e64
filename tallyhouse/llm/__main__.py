"""Run one of the corpus reports from the command line."""

import argparse
import inspect

from tallyhouse.llm import reports
from tallyhouse.session import build_session, tune_shuffle_partitions


def main(argv: list[str] | None = None) -> None:
    reports_by_name = {
        name: function
        for name, function in inspect.getmembers(reports, inspect.isfunction)
        if function.__module__ == reports.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument("report", choices=reports_by_name)
    parser.add_argument(
        "folder", help="folder that holds the documents, labels and embeddings"
    )
    parser.add_argument("output", help="new folder to write the result to, as Parquet")
    args = parser.parse_args(argv)

    spark = build_session()
    tune_shuffle_partitions(spark, args.folder)
    reports_by_name[args.report](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
