"""Apply one corpus operator to a folder of tables, and show or store its report."""

import argparse
import inspect
from collections.abc import Sequence

from staygauge.llm import queries
from staygauge.session import build_session
from staygauge.sources.tables import write_table

REPORTS = (
    queries.page_texts,
    queries.predicted_languages,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.document_licenses,
    queries.secret_findings,
    queries.token_round_trip,
    queries.shard_layout,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line."""
    parser = argparse.ArgumentParser(prog="staygauge.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        summary = inspect.getdoc(report).splitlines()[0].replace("%", "%%")
        command = commands.add_parser(report.__name__, help=summary)
        command.add_argument("--data", required=True, help="folder of input tables")
        command.add_argument(
            "--output", help="folder to write to; without it rows are shown"
        )
        command.set_defaults(report=report)
    args = parser.parse_args(argv)

    result_df = args.report(build_session(args.master), args.data)
    if args.output:
        print(write_table(result_df, args.output).location)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
