"""Look up, copy and audit regulatory filings with Spark.

A filter is written NAME=VALUE, NAME=A,B for a list, or NAME=LOW..HIGH for a range, of which either
end may be left out. A transfer exits with status 1 if anything failed.
"""

import argparse
import logging
import os
from collections.abc import Sequence
from typing import Any

from pyspark.errors import (
    AnalysisException,
    DateTimeException,
    IllegalArgumentException,
)
from pyspark.sql import DataFrame

from filingferry.client import Ferry
from filingferry.jobs.reports import TransferReport
from filingferry.plans.registry import all_plans
from filingferry.session import build_session
from filingferry.sources.documents import SOURCE_NAMES, UrlSource
from filingferry.sources.service import WebService

API_KEY_ENV_VAR = "FILINGFERRY_API_KEY"

_FILING_FILTERS = ("cik", "submission_type", "filing_date", "accession_number")
_COPY_OPTIONS = ("prefix", "workspace", "max_workers", "retry_errors")


def parse_filter_value(text: str) -> Any:
    """Parse a command-line filter value into a scalar, list or range tuple."""
    if ".." in text:
        return tuple(bound or None for bound in text.split(".."))
    return text.split(",") if "," in text else text


def _parse_named_filter(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, parse_filter_value(value)


def _get_provided_args(args: argparse.Namespace, *names: str) -> dict[str, Any]:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _output_results(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
    return 0


def _finish_transfer(report: TransferReport) -> int:
    print(report)
    return 1 if report.n_failed else 0


def _handle_query(ferry: Ferry, args: argparse.Namespace) -> int:
    return _output_results(
        ferry.query_database(args.table, **dict(args.filters)), args.output
    )


def _handle_run(ferry: Ferry, args: argparse.Namespace) -> int:
    if not ferry.lake:
        raise ValueError("A ready-made query needs --lake")
    return _output_results(all_plans()[args.name](ferry.spark, ferry.lake), args.output)


def _transfer(ferry: Ferry, args: argparse.Namespace) -> int:
    options = _get_provided_args(args, "force_daily", *_FILING_FILTERS, *_COPY_OPTIONS)
    return _finish_transfer(
        ferry.bucket_transfer(SOURCE_NAMES[0], args.destination, **options)
    )


def _datasets(ferry: Ferry, args: argparse.Namespace) -> int:
    options = _get_provided_args(args, *_COPY_OPTIONS)
    return _finish_transfer(
        ferry.datasets_transfer(args.datasets, args.destination, **options)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("filingferry", description=__doc__)
    parser.add_argument(
        "--lake", help="folder with one Parquet file or folder per table"
    )
    parser.add_argument(
        "--service", help=f"URL of the service; its key is in ${API_KEY_ENV_VAR}"
    )
    parser.add_argument(
        "--documents", help="URL, bucket or folder that holds the documents"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    query_parser = subparsers.add_parser("query", help="filter a table")
    query_parser.add_argument("table")
    query_parser.add_argument("filters", nargs="*", type=_parse_named_filter)
    query_parser.set_defaults(action=_handle_query)

    run_parser = subparsers.add_parser("run", help="run a ready-made query")
    run_parser.add_argument("name", choices=list(all_plans()), metavar="name")
    run_parser.set_defaults(action=_handle_run)

    transfer_parser = subparsers.add_parser(
        "transfer", help="copy the documents of matching filings"
    )
    transfer_parser.add_argument("destination")
    for name in _FILING_FILTERS:
        transfer_parser.add_argument(
            f"--{name.replace('_', '-')}", type=parse_filter_value
        )
    transfer_parser.add_argument(
        "--one-batch", dest="force_daily", action="store_false"
    )
    transfer_parser.set_defaults(action=_transfer)

    datasets_parser = subparsers.add_parser("datasets", help="copy whole datasets")
    datasets_parser.add_argument("destination")
    datasets_parser.add_argument("datasets", nargs="+")
    datasets_parser.set_defaults(action=_datasets)

    for command in (query_parser, run_parser):
        command.add_argument(
            "--output", help="new Parquet folder; without it, the first rows show"
        )
    for command in (transfer_parser, datasets_parser):
        command.add_argument("--prefix")
        command.add_argument("--workspace", help="folder for results and error files")
        command.add_argument(
            "--max-workers", type=int, help="limit on concurrent copies"
        )
        command.add_argument("--retry-errors", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, plan in all_plans().items():
            print(f"{name}: {plan.__doc__}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger("filingferry").setLevel(logging.INFO)
    service = (
        WebService(args.service, os.environ.get(API_KEY_ENV_VAR))
        if args.service
        else None
    )
    document_source = UrlSource(args.documents) if args.documents else None
    try:
        return args.action(
            Ferry(build_session(), args.lake, service, document_source), args
        )
    except (
        ValueError,
        AnalysisException,
        IllegalArgumentException,
        DateTimeException,
    ) as error:
        parser.error(str(error).splitlines()[0])
