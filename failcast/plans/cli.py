"""Command line for the scheduled jobs, for use under ``spark-submit``.

    spark-submit failcast/plans/cli.py score --tables /data/tables --out /data/predictions
    python -m failcast.plans.cli train --tables /data/tables --out /data/models --model-id 2607010001
"""

from __future__ import annotations

import argparse
import datetime

from failcast.plans import jobs
from failcast.plans.scoring import DEFAULT_MODEL
from failcast.session import build_session


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="failcast")
    p.add_argument("job", choices=["curate", "features", "score", "ingest", "train"])
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    p.add_argument("--out", required=True, help="output folder or path")
    p.add_argument("--model-id", type=int, default=None)
    p.add_argument("--bundle", default=None, help="score: model folder saved by a training run")
    p.add_argument("--files", default=None, help="ingest, score, train: folder of .xlsx files to read instead of the tables")
    p.add_argument("--day", type=datetime.date.fromisoformat, default=None, help="score --files: only this day's run")
    p.add_argument("--master", default=None, help="only for local runs; spark-submit sets it")
    a = p.parse_args(argv)
    spark = build_session(a.master, app_name=f"failcast-{a.job}")
    if a.job == "curate":
        jobs.curate(spark, a.tables, a.out)
    elif a.job == "features":
        jobs.feature_table(spark, a.tables, a.out)
    elif a.job == "score" and a.files:
        jobs.score_files(spark, a.tables, a.out, a.files, a.day, a.model_id or DEFAULT_MODEL)
    elif a.job == "score":
        jobs.score(spark, a.tables, a.out, a.model_id or DEFAULT_MODEL, a.bundle)
    elif a.job == "ingest":
        jobs.ingest(spark, a.tables, a.out, a.files)
    else:
        jobs.train(spark, a.tables, a.out, a.model_id or 0, a.files)
    spark.stop()


if __name__ == "__main__":
    main()
