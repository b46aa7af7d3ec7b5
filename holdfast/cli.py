"""Command-line interface: ``python -m holdfast JOB DATA_DIR [options]``.

Each job is exposed as a subcommand, with its keyword parameters as options.
"""

import argparse
import inspect
import json
import logging
import sys
import traceback
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from typing import get_args, get_origin

from holdfast.catalog import discover_jobs
from holdfast.errors import HoldfastError
from holdfast.plans.promotion import roll_back
from holdfast.plans.scoring import VALIDATION_EXIT_CODES, validate_model
from holdfast.session import build_session
from holdfast.sources.sinks import write_table

_DEFAULT_SHOW_ROWS = 20

# Help text for parameters shared by multiple jobs.
_HELP = {
    "data_dir": "the folder that holds the input tables",
    "output": "where the job publishes its versions",
    "csv_folder": "a folder of delivered CSV files to read instead of the extract_lines table",
    "model_dir": "a saved or promoted model to use instead of the one in the data folder",
    "baseline_dir": "a published drift baseline to use instead of the one in the data folder",
    "registry_dir": "where runs are recorded, instead of under the output",
    "interval": "keep running, and look for new files this often, such as '1 minute'",
    "max_delay": "ignore rows later than this and release older state, such as '3 days'",
    "max_batch_bytes": "take about this many bytes of new files in one batch at most",
}


def build_parser(jobs: Sequence[Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser that yields the ``job``, its arguments and the number of rows to ``show``."""
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs or (*discover_jobs().values(), roll_back):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.partition("\n")[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show", type=int, default=_DEFAULT_SHOW_ROWS, help="result rows to print"
        )
        subparser.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
        _, path_param, *params = inspect.signature(job).parameters.values()
        subparser.add_argument(path_param.name, help=_HELP[path_param.name])
        for param in params:
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **_build_argument_options(param)
            )
    return parser


def _build_argument_options(param: inspect.Parameter) -> dict:
    param_type = param.annotation
    if param_type is bool:
        return {"action": "store_true"}
    options = {"type": (*get_args(param_type), param_type)[0], "default": param.default}
    if is_dataclass(param_type):
        help_text = f"a JSON object with any of: {', '.join(vars(param.default))}"
        return options | {
            "type": lambda text: param_type(**json.loads(text)),
            "help": help_text,
        }
    if get_origin(param_type) is Sequence:
        return options | {"nargs": "+"}
    if param.default is None:
        return options | {"help": _HELP.get(param.name)}
    return options | {"help": "default: %(default)s"}


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] | None = None
) -> int:
    """Run a job and return its exit code: 3 on any failure, or 0-3 by severity for validation."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    try:
        return _run_job(**options)
    except HoldfastError as error:
        print(f"holdfast: {error}", file=sys.stderr)
    except Exception:
        # An uncaught exception exits with code 1, which a scheduler would interpret as WARNING.
        traceback.print_exc()
    return VALIDATION_EXIT_CODES["ERROR"]


def _run_job(job: Callable, show: int, save: str | None, **options: object) -> int:
    result = job(build_session(), **options)
    if job is roll_back:
        print(result)
        return 0
    if save:
        result = write_table(result, save)
    result.show(show, truncate=40)
    return (
        VALIDATION_EXIT_CODES[result.first().severity] if job is validate_model else 0
    )
