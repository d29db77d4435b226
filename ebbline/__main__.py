"""CLI entry point: ``python -m ebbline JOB --data DIR [--out DIR] [--result PATH]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ebbline.plans import (
    backtest,
    customers,
    deliveries,
    evaluation,
    exploration,
    ingestion,
    runs,
    segments,
    stages,
    training,
    transactions,
)
from ebbline.session import build_session

_log = logging.getLogger("ebbline")
_MODULES = (
    stages,
    runs,
    ingestion,
    transactions,
    exploration,
    segments,
    customers,
    training,
    evaluation,
    backtest,
    deliveries,
)
# Job-specific parameters, mapped to their CLI flag and help text.
_JOB_OPTIONS = {
    "out_dir": ("--out", "the folder for the job's tables and models"),
    "model_path": ("--model", "a saved churn model to score with"),
    "lookup_path": (
        "--segments",
        "the segment lookup that the saved model was trained with",
    ),
    "run_dir": ("--run", "the output folder of an earlier run of stages one and two"),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that accept ``data_dir``, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job) and job.__module__ == module.__name__
        if not name.startswith("_") and "data_dir" in inspect.signature(job).parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    job_help = [
        f"  {name:31}{job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    ]
    parser = argparse.ArgumentParser(
        prog="ebbline",
        description="Run a retail churn job on Spark.",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="one of the jobs listed below",
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    for parameter, (flag, help_text) in _JOB_OPTIONS.items():
        parser.add_argument(flag, dest=parameter, help=help_text)
    parser.add_argument(
        "--result", help="a new folder for the returned rows; else some are shown"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit code is 0 on success, 1 on failure and 2 on a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = discover_jobs()[args.job]
    options = {key: vars(args)[key] for key in _JOB_OPTIONS if vars(args)[key]}
    for parameter in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {_JOB_OPTIONS[parameter][0]}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        result_df = job(build_session(args.master), args.data, **options)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(truncate=40)
    except Exception:
        _log.exception("%s failed", args.job)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
