"""Command-line form of the count jobs, folder in, folder out.

    python -m tagtally publication-counts IN OUT [--types a,b]
    python -m tagtally author-counts IN OUT
    python -m tagtally top-authors COUNTS OUT [--k 5]
    python -m tagtally top-authors-from-lines IN OUT [--k 5]
    python -m tagtally ranking-via-count-files IN COUNTS OUT [--k 5]

On a cluster, ship the package with ``spark-submit --py-files tagtally.zip``
and submit this file with the same arguments; ``--master`` is only needed
outside ``spark-submit``.

``IN`` is a dump file, folder or glob (compressed files are read by their
extension); ``COUNTS`` a folder of ``name TAB count`` files.  Every job
fails before doing any work when its output folder already exists, and
exits with status 1 when the job fails (for example on a malformed author
or count line).  Intermediate results go to the cluster's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from tagtally.operators.tags import DEFAULT_TYPES
from tagtally.plans import jobs
from tagtally.session import build_session, take_work_dirs
from tagtally.sources import fs


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tagtally", description="Counts and rankings over tagged dump lines.")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[8]; spark-submit sets it")
    sub = p.add_subparsers(dest="job", required=True)
    pc = sub.add_parser("publication-counts", help="publications per record type")
    pc.add_argument("input")
    pc.add_argument("output")
    pc.add_argument("--types", default=",".join(DEFAULT_TYPES), help="comma-separated record types")
    ac = sub.add_parser("author-counts", help="lines per first bare author")
    ac.add_argument("input")
    ac.add_argument("output")
    for name, first, source in (("top-authors", "counts", "count files"),
                                ("top-authors-from-lines", "input", "dump lines")):
        r = sub.add_parser(name, help=f"five highest distinct counts, one author each, from {source}")
        r.add_argument(first)
        r.add_argument("output")
        r.add_argument("--k", type=int, default=5)
    rv = sub.add_parser("ranking-via-count-files", help="author counts to a file, then the ranking from it")
    rv.add_argument("input")
    rv.add_argument("counts")
    rv.add_argument("output")
    rv.add_argument("--k", type=int, default=5)
    return p


def run(args: argparse.Namespace) -> None:
    spark = build_session(app_name=f"tagtally {args.job}", master=args.master)
    if args.job == "publication-counts":
        types = [t for t in args.types.split(",") if t]
        jobs.run_publication_counts(spark, args.input, args.output, types)
    elif args.job == "author-counts":
        jobs.run_author_counts(spark, args.input, args.output)
    elif args.job == "top-authors":
        jobs.run_top_authors(spark, args.counts, args.output, args.k)
    elif args.job == "top-authors-from-lines":
        jobs.run_top_authors_from_lines(spark, args.input, args.output, args.k)
    else:
        jobs.run_ranking_via_count_files(spark, args.input, args.counts, args.output, args.k)
    for folder in take_work_dirs():  # intermediate copies; the result is in the output folder
        fs.remove_folder(spark, folder)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    try:
        run(args)
    except Exception as ex:
        print(f"tagtally {args.job} failed: {ex}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
