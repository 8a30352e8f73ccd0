"""Command-line interface with one subcommand per job and one option per parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from termloom.functions.wildcards import Syntax
from termloom.jobs import all_jobs
from termloom.session import build_session
from termloom.sources.scratch import scratch_scope
from termloom.streaming.runner import Pace

log = logging.getLogger("termloom")

# argparse settings by parameter annotation. Any other type is parsed as a string.
_OPTION_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {
        "type": datetime.fromisoformat,
        "help": "ISO time in UTC (default: now)",
    },
    Syntax: {"type": Syntax, "choices": list(Syntax)},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[str]: {"nargs": "*"},
    Mapping[str, object] | None: {"type": json.loads, "metavar": "JSON"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status, which is 1 if the job failed."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    result_dir = options.pop("result_dir")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)

    spark = build_session()
    try:
        with scratch_scope(spark):
            result = job(spark, **options)
            if result_dir:
                result.write.parquet(result_dir)
            elif "position" in result.columns:
                sort_columns = result.columns[: result.columns.index("position") + 1]
                result.orderBy(*sort_columns).show(num_rows, truncate=60)
            else:
                result.show(num_rows, truncate=60)
    except (ValueError, LookupError, FileNotFoundError) as error:
        log.error("%s: %s", job.__name__, error)
        return 1
    except Exception:
        log.exception("%s failed", job.__name__)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termloom", description="Clinical code sets on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(all_jobs().items()):
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description.replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        subparser.add_argument(
            "--result-dir", help="write the result to this new folder instead"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.annotation is Pace:
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument(
            "--interval", help="keep running at this interval, e.g. '5 minutes'"
        )
        return
    default = parameter.default
    if parameter.annotation is datetime:
        default = datetime.now(UTC).replace(tzinfo=None)
    if default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {
            "default": default,
            "help": None if default is None else "default: %(default)s",
        }
    kwargs |= _OPTION_TYPES.get(parameter.annotation, {})
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
