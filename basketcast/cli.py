"""Command-line interface: ``python -m basketcast JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from datetime import date

from basketcast.domain import GRAINS
from basketcast.jobs import Job, discover_commands
from basketcast.plans.custom import FEATURES
from basketcast.session import build_session


def _choice_option(
    choices: Mapping[str, object],
) -> tuple[Callable[[str], object], str]:
    help_text = "one of " + ", ".join(choices)

    def parse(name: str) -> object:
        if name not in choices:
            raise argparse.ArgumentTypeError(f"must be {help_text}")
        return choices[name]

    return parse, help_text


def _parse_int_list(text: str) -> list[int]:
    return sorted({int(number) for number in text.split(",")})


# Maps each job parameter to its argument parser and help text.
OPTIONS = {
    "as_of": (date.fromisoformat, "the prediction day"),
    "day": (date.fromisoformat, "the day to report on"),
    "days": (int, "look back only this many days"),
    "output_dir": (str, "the folder for the tables that the job stores"),
    "feature": _choice_option({name: name for name in FEATURES}),
    "grain": _choice_option(GRAINS),
    "group": _choice_option(
        {name: GRAINS[name] for name in ("brand", "category", "item")}
    ),
    "windows": (
        _parse_int_list,
        "the lengths of the windows in days, with commas between",
    ),
    "periods": (
        _parse_int_list,
        "the lengths of the periods in days, with commas between",
    ),
    "window": (int, "how many days back a pair must have been seen to be a candidate"),
    "half_life": (float, "the days after which an action weighs half"),
    "half_lives": (
        _parse_int_list,
        "the half-lives to try, in days, with commas between",
    ),
    "log_dir": (
        str,
        "a stored log to start from, such as an ingested, enriched or cleaned one",
    ),
    "top_clickers": (
        int,
        "how many of the heaviest clickers are suspected of crawling",
    ),
    "min_events": (int, "the fewest events with which a user is kept"),
    "top_clicker_options": (
        _parse_int_list,
        "the numbers of suspected clickers to try",
    ),
    "min_event_options": (_parse_int_list, "the least numbers of events to try"),
    "min_clicks": (int, "the clicks from which a visitor counts as active"),
    "stages": (
        lambda text: text.split(","),
        "run only these stages, with commas between",
    ),
    "files_per_batch": (int, "most files per micro-batch, instead of a limit in bytes"),
    "bytes_per_batch": (int, "most bytes of files per micro-batch"),
    "interval": (str, 'keep running at this pace, e.g. "1 minute"'),
    "cap": (int, "the limit to check against"),
    "most_held": (
        int,
        "the most carts and purchases of one user to keep in streaming state",
    ),
    "top_k": (int, "how many of each user's favourites count"),
    "threshold": (float, "the probability from which a purchase is predicted"),
    "model_dir": (
        str,
        "one day's folder of a saved model, to score with instead of fitting",
    ),
    "top_n": (int, "predict this many purchases instead of using a threshold"),
    "item_path": (str, "the JSON path of the item id in an event's properties"),
    "test_days": (int, "how many days to test"),
    "backfill_days": (int, "how many days to fill in"),
    "refresh_days": (int, "how many days of summaries to store anew"),
    "horizon": (int, "how many days to look ahead"),
    "resamples": (int, "how many bootstrap resamples an interval comes from"),
    "confidence": (float, "the share of the resamples that an interval holds"),
    "pairs_dir": (str, "a Parquet table with the user_id and item_id to look up"),
    "database": (str, "the name under which SQL finds the stored tables"),
    "buckets": (int, "into how many buckets a new store cuts its tables"),
    "per_user": (int, "how many items to retrieve for each user"),
    "tastes": (int, "how many factors describe a user or an item"),
    "iterations": (int, "how often users and items are refitted to each other"),
    "regularization": (float, "how strongly the factors are drawn towards 0"),
    "probes": (int, "how many of a user's strongest tastes are searched"),
    "popularity_weight": (
        float,
        "the share of a score that is the item's plain popularity",
    ),
}
FLAGS = {
    "strict": "treat every top clicker and every non-buyer as a crawler",
    "restart": "start from the beginning instead of resuming",
    "lookup_only": "answer from the stored tables without reading the log",
}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's parameters as options."""
    parser = argparse.ArgumentParser(
        prog="basketcast",
        description="Shopper-behaviour features and purchase forecasts.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or discover_commands()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named on the command line, then save or show its result."""
    args = vars(build_parser(jobs).parse_args(argv))
    job, master, output_path = (args.pop(name) for name in ("job", "master", "save"))
    for name, default in _get_job_parameters(job).items():
        if is_dataclass(default):
            args[name] = type(default)(*(args.pop(f.name) for f in fields(default)))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("basketcast").setLevel(logging.INFO)
    result_df = job(build_session(master), args.pop("data_dir"), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def _add_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--save", help="a new folder to save the result in, instead of showing it"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    for parameter, default in _get_job_parameters(job).items():
        # Flatten a config dataclass into one option per field.
        settings = vars(default) if is_dataclass(default) else {parameter: default}
        for name, value in settings.items():
            flag = "--" + name.replace("_", "-")
            if name in FLAGS:
                parser.add_argument(flag, action="store_true", help=FLAGS[name])
            else:
                parse, help_text = OPTIONS[name]
                if value is not None:
                    help_text += " (default: %(default)s)"
                parser.add_argument(flag, type=parse, default=value, help=help_text)


def _get_job_parameters(job: Job) -> dict[str, object]:
    """Return the job's parameters and their defaults, excluding ``spark`` and ``data_dir``."""
    return {
        p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]
    }
