"""Command line: ``python -m shelfwise <job> <data_dir> [options]``."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from shelfwise.plans import (
    classification,
    collection,
    end_to_end,
    merchandising,
    preparation,
    quality,
    recommendation,
    segmentation,
)
from shelfwise.session import build_session, resolve_output_dir
from shelfwise.shop import Shop
from shelfwise.streaming import catalog, shoppers
from shelfwise.streaming.runner import Pace

_JOB_MODULES = (
    end_to_end,
    collection,
    preparation,
    quality,
    merchandising,
    segmentation,
    classification,
    recommendation,
    catalog,
    shoppers,
)


def _json_option(dataclass_type: type) -> dict:
    """Return argparse settings for an option parsed from a JSON object into ``dataclass_type``."""

    def parse_json(text: str) -> object:
        try:
            return dataclass_type(**json.loads(text))
        except (TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return {
        "type": parse_json,
        "metavar": "JSON",
        "help": ", ".join(dataclass_type.__dataclass_fields__),
    }


# argparse settings by job parameter type. Dataclasses are parsed from JSON; parameters of any
# other unlisted type can only be set from Python.
_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    Sequence[float]: {"nargs": "+", "type": float},
    Sequence[Shop]: {"nargs": "+", **_json_option(Shop)},
}


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwise", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="the folders of input tables, separated by commas"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            annotation = param.annotation
            if annotation is Pace:
                subparser.add_argument("--files-per-batch", type=int)
                subparser.add_argument(
                    "--interval", help="keep running, with a batch this often"
                )
            elif annotation in _OPTION_TYPES or is_dataclass(annotation):
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    required=param.default is param.empty,
                    default=argparse.SUPPRESS,
                    **(
                        _json_option(annotation)
                        if is_dataclass(annotation)
                        else _OPTION_TYPES[annotation]
                    ),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> None:
    """Run the job named in ``argv``, then write its result or show the first rows."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[options.pop("job")]
    result_path = options.pop("result")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    spark = build_session(options.pop("master"))
    if (
        "output_dir" in inspect.signature(job).parameters
        and "output_dir" not in options
    ):
        options["output_dir"] = resolve_output_dir(spark)
        print(
            f"To resume this run, add --output-dir {options['output_dir']}",
            file=sys.stderr,
        )
    result_df = job(spark, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
