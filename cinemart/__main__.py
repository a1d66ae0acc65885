"""Run one job from the command line.

    python -m cinemart <job> <raw-folder> [--show N] [--out PATH] [--master URL]

``<job>`` is any function of ``cinemart.jobs`` (for example ``build_movie_credits``
or ``top_movies``). With ``--out`` the result is written as Parquet, else
the first N rows are printed.
"""

from __future__ import annotations

import argparse

from cinemart import jobs
from cinemart.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinemart")
    parser.add_argument("job")
    parser.add_argument("root", help="folder of landed raw tables")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_"):
        parser.error(f"unknown job {args.job}")
    spark = build_session(args.master)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
