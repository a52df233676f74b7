"""Run one job from the command line.

    python -m serieslake JOB BASE_DIR [--out PATH] [--show N] [--master URL]

``BASE_DIR`` holds the raw tables as ``<name>.parquet``.  With ``--out`` the
result is written as Parquet to a folder that must not exist yet; otherwise the first
``--show`` rows are printed.  ``python -m serieslake --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from serieslake import jobs
from serieslake.session import build_session

# Helpers in the jobs module that derive shared inputs rather than answer a question.
_HELPERS = {"landed_observations", "landed_registry", "landed_lookups", "landed_population",
            "trimmed_observations", "silver_observations", "silver_series", "silver_population",
            "release_lines", "current", "registry_current", "dated_population",
            "latest_population"}


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and name not in _HELPERS)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="serieslake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.base_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
