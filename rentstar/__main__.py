"""Run one job from the command line.

    python -m rentstar JOB SOURCE_DIR [OUTPUT] [--set NAME=VALUE ...]
    spark-submit --py-files rentstar.zip rentstar/__main__.py JOB SOURCE_DIR [OUTPUT]

With OUTPUT the result is written there as Parquet (replacing it); without,
the first rows are shown.  ``--set`` gives a job's parameter another value, such as
``--set d0=2022-01-01``.  ``python -m rentstar --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from rentstar import jobs


def job_names() -> list[str]:
    """Public functions of ``rentstar.jobs`` taking (spark, source_dir), with or without
    parameters that have a default, and returning a DataFrame."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters)[:2] == ["spark", "source_dir"] and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"):
            names.append(name)
    return sorted(names)


def chosen(job: str, settings: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` texts as arguments of a job, each of its default's type."""
    parameters = list(inspect.signature(getattr(jobs, job)).parameters.values())[2:]
    kinds = {p.name: type(p.default) for p in parameters}
    values = dict(s.split("=", 1) for s in settings)
    unknown = sorted(values.keys() - kinds.keys())
    if unknown:
        raise SystemExit(f"{job} has no parameter {', '.join(unknown)}; it has {', '.join(kinds) or 'none'}")
    return {name: kinds[name](value) for name, value in values.items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rentstar", description="Run one rental analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder with the four raw source tables")
    parser.add_argument("output", nargs="?", help="write the result here as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        for name in names:
            summary = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:48s} {summary[0] if summary else ''}")
        return 0
    if args.job not in names or not args.source_dir:
        parser.error(f"choose a job from --list and give a source folder (got {args.job!r})")
    parameters = chosen(args.job, args.set)
    spark = SparkSession.builder.appName(f"rentstar {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir, **parameters)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
