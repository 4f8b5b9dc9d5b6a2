"""Command-line interface: `python -m tallyhouse <job> <data_dir> [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date

from tallyhouse.catalog import all_jobs
from tallyhouse.scope import Scope
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import CsvFormat, write_csv
from tallyhouse.sources.scratch import scratch_block

# argparse settings for each job parameter exposed on the command line.
_OPTIONS = {
    "output_dir": {"help": "folder for what the job writes"},
    "late_model_dir": {"help": "the model that predict_late_delivery has saved"},
    "days_model_dir": {"help": "the model that predict_delivery_days has saved"},
    "strict": {"action": "store_true", "help": "fail when the data breaks a rule"},
    "merge_reviews": {
        "action": "store_true",
        "help": "average each order's reviews into one",
    },
    "top": {"type": int, "help": "length of the list"},
    "batches": {"type": int, "help": "number of batches to cut the feed into"},
    "buckets": {"type": int, "help": "bucket the warehouse's order tables by order id"},
    "shards": {"type": int, "help": "number of shards"},
    "seed": {"type": int, "help": "seed for the random choices"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the day that divides past from present",
    },
    "sql": {"help": "a query over the nine warehouse tables"},
    "name": {"help": "name of the export"},
    "file_names": {
        "nargs": "+",
        "metavar": "TABLE=FILE",
        "help": "other names of raw files",
    },
}

# argparse settings for each field of a job's `csv_format`.
_BOOLEAN_OPTION = {"action": argparse.BooleanOptionalAction}
_FORMAT_OPTIONS = {
    "missing_words": {
        "nargs": "*",
        "metavar": "WORD",
        "help": "how CSV spells a missing value",
    },
    "multiline": {**_BOOLEAN_OPTION, "help": "quoted CSV fields may span lines"},
    "by_name": {
        **_BOOLEAN_OPTION,
        "help": "match CSV columns by their header, not by their order",
    },
    "plain_numbers": {
        **_BOOLEAN_OPTION,
        "help": "refuse exponents and absurdly large numbers",
    },
}


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_any_as_none(parse: Callable[[str], object]) -> Callable[[str], object]:
    return lambda text: None if text == "any" else parse(text)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "data_dir", help="folder of input tables, or a loaded warehouse"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "scope":
            parse_date = _parse_any_as_none(date.fromisoformat)
            parser.add_argument(
                "--status", type=_parse_any_as_none(str), help="order status, or 'any'"
            )
            parser.add_argument(
                "--start", type=parse_date, help="first purchase day, or 'any'"
            )
            parser.add_argument(
                "--end", type=parse_date, help="the day after the last one, or 'any'"
            )
            parser.set_defaults(**asdict(parameter.default))
        elif name == "csv_format":
            for field, default in asdict(parameter.default).items():
                parser.add_argument(
                    _to_flag(field), default=default, **_FORMAT_OPTIONS[field]
                )
        elif name in _OPTIONS:
            parser.add_argument(
                _to_flag(name),
                required=parameter.default is parameter.empty,
                default=parameter.default,
                **_OPTIONS[name],
            )
    parser.add_argument(
        "--save", metavar="DIR", help="write the result to DIR/<job> as CSV"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected job and print or save its result. `jobs` defaults to marketplace jobs."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, save_dir, num_rows = (options.pop(name) for name in ("job", "save", "show"))
    if "status" in options:
        options["scope"] = Scope(
            *(options.pop(name) for name in ("status", "start", "end"))
        )
    if "missing_words" in options:
        options["missing_words"] = tuple(options["missing_words"])
        options["csv_format"] = CsvFormat(
            **{name: options.pop(name) for name in _FORMAT_OPTIONS}
        )
    if options.get("file_names"):
        options["file_names"] = dict(
            pair.split("=", 1) for pair in options["file_names"]
        )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session()
    with scratch_block(spark):
        result = job(spark, **options)
        if save_dir:
            write_csv(result, f"{save_dir}/{job.__name__}")
        else:
            result.show(num_rows, truncate=40)
