"""Run one job from the command line and save its result as Parquet.

    spark-submit --py-files folia.zip -m folia <job> <tables_dir> <out>
    python -m folia <job> <tables_dir> <out>

``job`` is a job name in ``folia.plans`` (for example
``split_class_report`` or ``corpus_ingest``).
"""

from __future__ import annotations

import argparse

from folia.plans import evaluation, exports, images, manifests, models, streams
from folia.session import build_session

JOB_MODULES = (manifests, evaluation, images, models, exports, streams)


def find_job(name: str):
    """The job function of that name in the plan modules."""
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and name.islower():
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and save its result."""
    parser = argparse.ArgumentParser(prog="folia", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("out")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the result")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(app_name=f"folia-{args.job}")
    job(spark, args.tables_dir).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
