"""Run one job from the command line.

    python -m channelscope <job> <folder> [--set NAME=VALUE ...] [--out PATH] [--show N] [--master URL]

``folder`` holds the landed tables as ``<name>.parquet``.  With ``--out`` the
result is written there as Parquet (replacing nothing: the path must be new);
otherwise the first ``--show`` rows are printed.  ``--set`` gives a job's own
parameters, such as ``--set run_date=2024-12-19``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from channelscope import jobs
from channelscope.operators.quality import assert_passed
from channelscope.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def job_parameters(job: Callable, settings: list[str]) -> dict[str, object]:
    """Read ``name=value`` texts as the types of the job's defaults."""
    defaults = {name: p.default for name, p in inspect.signature(job).parameters.items()
                if p.default is not inspect.Parameter.empty}
    given = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in defaults:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it has {sorted(defaults)}")
        kind = type(defaults[name])
        if defaults[name] is None:  # a list, one setting per value
            given[name] = [*given.get(name, []), value]
        elif kind is bool:
            given[name] = value.lower() == "true"
        else:
            given[name] = dt.date.fromisoformat(value) if kind is dt.date else kind(value)
    return given


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m channelscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    try:
        parameters = job_parameters(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(f"channelscope-{args.job}", master=args.master)
    result = job(spark, args.folder, **parameters)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if "reports_stored" in result.columns:
        assert_passed(result.collect())  # the nine check results
    return 0


if __name__ == "__main__":
    sys.exit(main())
