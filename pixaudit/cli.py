"""Command line entry points: build, validate, export, train.

    python -m pixaudit.cli build    DATA_DIR OUT_DIR [--expected train=4708,val=524,test=624]
    python -m pixaudit.cli validate DATA_DIR OUT_DIR
    python -m pixaudit.cli export   DATA_DIR OUT_DIR
    python -m pixaudit.cli train    DATA_DIR OUT_DIR
    python -m pixaudit.cli ledger   DATA_DIR OUT_DIR   (run the stored ledger over the deliveries)

``build`` and ``validate`` exit with status 1 when a check FAILs (their tables
are written first); ``export`` has no gate of its own.
"""

from __future__ import annotations

import argparse
import os
import sys

from pixaudit.session import build_session


def _expected(text: str | None) -> dict[str, int] | None:
    if not text:
        return None
    return {k: int(v) for k, v in (part.split("=") for part in text.split(","))}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="pixaudit")
    p.add_argument("command", choices=["build", "validate", "export", "train", "ledger"])
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    p.add_argument("--expected", help="expected images per split, e.g. train=4708,val=524,test=624")
    p.add_argument("--master", default="local[*]")
    args = p.parse_args(argv)
    spark = build_session(args.master)
    from pixaudit.operators import checks
    from pixaudit.plans import audit, build, feed, train

    if args.command == "build":
        results = build.build_validate_export(spark, args.data_dir, args.out_dir, _expected(args.expected))
    elif args.command == "validate":
        meta = audit.metadata(spark, args.data_dir)
        results = checks.quality_check_suite(meta, _expected(args.expected))
        results.write.mode("overwrite").parquet(os.path.join(args.out_dir, "validation_results"))
        checks.find_low_variance(meta).write.mode("overwrite").parquet(
            os.path.join(args.out_dir, "low_variance_images"))
        from pixaudit.operators.duplicates import find_duplicates

        find_duplicates(meta).write.mode("overwrite").parquet(os.path.join(args.out_dir, "duplicate_images"))
        results = spark.read.parquet(os.path.join(args.out_dir, "validation_results"))
        checks.enforce_key(meta, "record_id")
    elif args.command == "ledger":
        nxt = feed.ledger_full_run(spark, args.data_dir, os.path.join(args.out_dir, "image_ledger"))
        nxt.groupBy("status").count().show()
        return 0
    elif args.command == "export":
        build.export_reports(spark, args.data_dir, args.out_dir).show(truncate=False)
        return 0
    else:
        metrics = train.baseline_model_protocol(spark, args.data_dir, args.out_dir)
        metrics.show(truncate=False)
        return 0
    results.show(truncate=False)
    return 0 if checks.quality_gate(results).first()["export_allowed"] else 1


if __name__ == "__main__":
    sys.exit(main())
