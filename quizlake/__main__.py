"""Run a job from the command line.

    python -m quizlake list
    python -m quizlake run JOB FOLDER [--out PATH] [--show N] [--master URL]
                            [--student-id ID] [--lecture-id ID] [--store PATH]

``run`` computes the job over the tables in FOLDER and writes the result to
PATH as Parquet (replacing it), or prints the first N rows.  The ids select the
report of one_student_report and one_lecture_report; a store keeps what loads,
merges and streams have done, so that the next run goes on from there.
"""

from __future__ import annotations

import argparse
import inspect

from quizlake.jobs import batch, loading, models, streams

MODULES = (batch, loading, streams, models)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, value in inspect.getmembers(module, inspect.isfunction):
            if value.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(value).parameters)
                if params[:2] == ["spark", "folder"]:
                    jobs[name] = value
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quizlake")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None)
    run.add_argument("--student-id", type=int)
    run.add_argument("--lecture-id")
    run.add_argument("--store")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name, job in sorted(jobs.items()):
            print(f"{name:40s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return
    from quizlake.session import build_session

    spark = build_session(args.master or "local[*]")
    given = {name: getattr(args, name) for name in ("student_id", "lecture_id", "store") if getattr(args, name) is not None}
    result = jobs[args.job](spark, args.folder, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
