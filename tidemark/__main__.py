"""Command line: run one named job over a folder of landed tables and store its result.

    python -m tidemark economic_dashboard /data/landed /data/marts/economic_dashboard
    python -m tidemark --list

The session comes from the environment (``spark-submit`` settings, or a local
session when run directly); jobs that keep state need ``spark.checkpoint.dir``.
"""

import argparse
import inspect
import sys

from tidemark.plans import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result (replaced)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    from tidemark.session import build_session
    spark = build_session(app_name=f"tidemark-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    result.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
