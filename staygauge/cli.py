"""Train on CSV exports, score CSV uploads, or run a named query."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from staygauge.functions.decisions import SERVING_THRESHOLD
from staygauge.models.bundle import Bundle
from staygauge.plans.serving import score_uploads
from staygauge.plans.training_run import run_training
from staygauge.plans.validation import validate
from staygauge.queries import all_queries
from staygauge.session import build_session
from staygauge.sources import text_files
from staygauge.sources.catalog import load_raw_datasets
from staygauge.sources.tables import LayeredTable, write_table
from staygauge.streaming.csv_files import UploadStream


def _train(args: argparse.Namespace) -> int:
    spark = build_session(args.master)
    lines_df, files_df = text_files.read_exports(spark, args.exports)
    write_table(files_df, f"{args.output}/files")
    options = {"by_customer": args.by_customer, "schema_file": args.schema}
    result = run_training(lines_df, args.output, args.resume, **options)
    summary_fields = ("status", "failure", "best_model", "roc_auc", "locations")
    print(
        json.dumps({name: getattr(result, name) for name in summary_fields}, indent=2)
    )
    return 1 if result.failure else 0


def _validate(args: argparse.Namespace) -> int:
    datasets = load_raw_datasets(build_session(args.master), args.data)
    result = validate(*datasets, args.output, args.schema)
    print("\n".join(check.message for check in result.checks if check.message))
    return 0 if result.passed else 1


def _score(args: argparse.Namespace) -> int:
    spark = build_session(args.master)
    scorer = Bundle.load(spark, args.model).scorer(args.threshold)
    if args.watch:
        lines_df = text_files.read_line_stream(
            spark, args.uploads, UploadStream.time_column
        )
        UploadStream(spark, args.output, scorer).start(lines_df).awaitTermination()
        return 0
    scored_df = score_uploads(
        text_files.read_lines(spark, args.uploads), scorer, args.output
    )
    files_table = LayeredTable(spark, f"{args.output}/files", ["file_id"])
    files_table.add(text_files.list_files(spark, args.uploads))
    print(
        json.dumps(
            {"num_predictions": scored_df.count(), "results": args.output}, indent=2
        )
    )
    return 0


def _query(args: argparse.Namespace) -> int:
    query = all_queries()[args.name]
    writes_tables = "output_dir" in inspect.signature(query).parameters
    options = (
        {"output_dir": f"{args.output}/tables"} if args.output and writes_tables else {}
    )
    result_df = query(build_session(args.master), args.data, **options)
    if args.output:
        print(write_table(result_df, f"{args.output}/result").location)
    else:
        result_df.show(truncate=False)
    return 0


def _list(_: argparse.Namespace) -> int:
    for name, query in all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staygauge", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True)

    train = commands.add_parser("train", help="train and choose a model")
    train.add_argument(
        "--exports", required=True, help="CSV file or folder of labelled customers"
    )
    train.add_argument(
        "--output", required=True, help="folder for data, reports and models"
    )
    train.add_argument(
        "--resume", action="store_true", help="reuse finished preparation stages"
    )
    train.add_argument(
        "--by-customer", action="store_true", help="use newest records only"
    )
    train.add_argument("--schema", help="JSON file with the rules of validation")
    train.set_defaults(run=_train)

    validation = commands.add_parser(
        "validate", help="validate and route a train and a test set"
    )
    validation.add_argument("--data", required=True, help="folder of input tables")
    validation.add_argument(
        "--output", required=True, help="folder for the status and the sets"
    )
    validation.add_argument("--schema", help="JSON file with the rules of validation")
    validation.set_defaults(run=_validate)

    score = commands.add_parser("score", help="score customers with a saved model")
    score.add_argument(
        "--uploads", required=True, help="CSV file or folder of customers"
    )
    score.add_argument("--model", required=True, help="folder of a saved model")
    score.add_argument("--output", required=True, help="folder for the results")
    score.add_argument("--threshold", type=float, default=SERVING_THRESHOLD)
    score.add_argument(
        "--watch", action="store_true", help="keep scoring files as they land"
    )
    score.set_defaults(run=_score)

    query = commands.add_parser(
        "query", help="run a named query over a folder of tables"
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--output", help="folder to write to; without it the first rows are shown"
    )
    query.set_defaults(run=_query)

    commands.add_parser("list", help="list the named queries").set_defaults(run=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("staygauge").setLevel(logging.INFO)
    args = _parser().parse_args(argv)
    return args.run(args)
