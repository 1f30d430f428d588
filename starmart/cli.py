"""CLI entry point: ``python -m starmart JOB DATA_DIR [options]``. A job's keyword parameters become its options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from starmart.catalog import JOBS
from starmart.session import LOCAL_SETTINGS, get_session

# Help text is shared because a parameter name has the same meaning in every job.
OPTION_HELP = {
    "out_dir": "the folder for the tables that the job stores; without it they are kept only while it runs",
    "integration_dir": "the folder of the integration layer, if not OUT_DIR/integration",
    "mart_dir": "the folder of the mart, if not OUT_DIR/dwh",
    "export_dir": "read the export files in this folder instead of the line table",
    "tree_dir": "read the repositories in this folder instead of the file table",
    "requests_dir": "send the requests that were prepared in this layer",
    "responses_dir": "read the response table in this folder, such as the OUT_DIR of model_call_batch",
    "earlier_dir": "the folder of the earlier warehouse",
    "later_dir": "the folder of the later warehouse",
    "strict": "fail on a malformed amount or a file of no known feed, and keep the earlier load",
    "quarantine": "set rows with a malformed amount aside instead of failing",
    "schema": "also offer the integration tables in this schema of the catalog",
    "title_rule": "regex removes every title from a manager's name, prefix only a leading one",
    "match_case": "apply prefix titles, endings and corrections only in the case in which they are written",
    "sql": "the statement to run",
    "files_per_batch": "the most files to process in one micro-batch",
    "poll_seconds": "keep running, and look for new files at this interval",
    "places": "how many places each ranking has",
    "share": "the share of all rows from which a value counts as frequent",
    "factor": "how many times the median an amount must exceed",
    "iterations": "how many times scores are passed on",
    "segments": "how many segments to form",
    "themes": "how many themes to form",
    "year": "the year to forecast",
    "trend_years": "how many of the latest years set the trend",
    "max_codes": "how many of the most frequent codes to learn",
    "concurrency": "the most calls in flight at once",
    "wave_size": "how many calls are made before their outcomes are stored; by default it follows the model's pace",
    "endpoint": "the URL of the chat-completion service",
    "model": "the name of the model to ask",
    "system_message": "the role that the model is given",
    "instruction": "what the model is told after the file's name",
}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS, option_help: Mapping[str, str] = OPTION_HELP
) -> argparse.ArgumentParser:
    """Return a parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="starmart", description="Run one job and show or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "--local",
            action="store_true",
            help="run on this machine, with settings to suit",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print if not saving",
        )
        _add_job_options(subparser, job, option_help)
    return parser


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable, option_help: Mapping[str, str]
) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if default is False:
            subparser.add_argument(option, action="store_true", help=option_help[name])
        elif default is not parameter.empty:
            value_type, *_ = typing.get_args(parameter.annotation) or [
                parameter.annotation
            ]
            help_text = option_help[name] + (
                "" if default is None else " (default: %(default)s)"
            )
            subparser.add_argument(
                option, type=value_type, default=default, help=help_text
            )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable] = JOBS,
    option_help: Mapping[str, str] = OPTION_HELP,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs, option_help).parse_args(argv))
    job_name, is_local, save_path, num_rows = (
        options.pop(option) for option in ("job", "local", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = get_session(f"starmart {job_name}", LOCAL_SETTINGS if is_local else None)
    result = jobs[job_name](spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=60)
