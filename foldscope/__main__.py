"""Run one job over a folder of tables and save or show its result.

    spark-submit --py-files foldscope.zip -m foldscope dataset_stats s3a://bucket/tables --out s3a://bucket/stats
    python -m foldscope structure_results /data/tables --show 20
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from foldscope.plans import analysis, audit, monitoring, reports, results, runlog, search, structures
from foldscope.session import build_session

MODULES = (results, audit, runlog, monitoring, structures, reports, search, analysis)



def _is_job(fn) -> bool:
    """A job takes ``(spark, root)`` and has defaults for everything else."""
    if not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters.values())
    return (
        len(params) >= 2
        and [p.name for p in params[:2]] == ["spark", "root"]
        and all(p.default is not inspect.Parameter.empty for p in params[2:])
    )


# Jobs of the form (spark, tables_dir) -> DataFrame, by name.
JOBS = {
    name: fn
    for module in MODULES
    for name, fn in vars(module).items()
    if not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__ and _is_job(fn)
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="foldscope", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding one Parquet table per name")
    parser.add_argument("--out", help="write the result here as Parquet (overwriting)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = build_session(f"foldscope-{args.job}")
    df = JOBS[args.job](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
