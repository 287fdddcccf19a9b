"""Run a job or start a stream from the command line.

Locally: ``python -m pagestream.cli ...``; on a cluster ship the package
(``zip -r pagestream.zip pagestream``) and submit this file.

Examples::

    spark-submit --py-files pagestream.zip pagestream/cli.py job domain_stats_report --data-dir /data/tables \\
        --param as_of="2026-02-04 12:30:00" --output /data/reports/domain_stats
    spark-submit --py-files pagestream.zip pagestream/cli.py job refresh_rollups --data-dir /data/tables \\
        --param out_root=/data/rollups
    spark-submit --py-files pagestream.zip pagestream/cli.py clean-stream --kafka broker:9092 --source input \\
        --target processed --checkpoint /shared/ck/clean
    spark-submit --py-files pagestream.zip pagestream/cli.py load-stream --kafka broker:9092 --source processed \\
        --out-root /data/pagestream --checkpoint /shared/ck/load
    spark-submit --py-files pagestream.zip pagestream/cli.py compact --out-root /data/pagestream --upto 1200
"""

from __future__ import annotations

import argparse
import inspect

from pagestream.plans import daily_jobs, log_jobs, merge_jobs, repair_jobs, store_jobs, topic_jobs
from pagestream.session import build_session
from pagestream.sources.topics import kafka_options, read_topic

JOB_MODULES = [log_jobs, topic_jobs, merge_jobs, store_jobs, daily_jobs, repair_jobs]


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def _params(job, pairs: list[str]) -> dict[str, str | int]:
    """``key=value`` pairs as the job's arguments, whole numbers where its default is one."""
    defaults = {name: p.default for name, p in inspect.signature(job).parameters.items()}
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = int(value) if isinstance(defaults.get(key), int) else value
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pagestream")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run a batch job and write or show its result")
    job.add_argument("name")
    job.add_argument("--data-dir", required=True)
    job.add_argument("--param", action="append", default=[], help="key=value job parameter")
    job.add_argument("--output", help="Parquet folder for the result (shown when omitted)")
    for name in ("clean-stream", "load-stream"):
        s = sub.add_parser(name)
        s.add_argument("--kafka", help="bootstrap servers; omit to read landed files")
        s.add_argument("--source", required=True, help="topic name, or folder of landed files")
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--target", help="clean topic name, or folder (clean-stream)")
        s.add_argument("--out-root", help="output root (load-stream)")
    compact = sub.add_parser("compact", help="fold the loading stream's batches into one compaction")
    compact.add_argument("--out-root", required=True)
    compact.add_argument("--upto", type=int, required=True, help="last committed batch id to fold in")
    args = parser.parse_args(argv)

    spark = build_session("pagestream")
    if args.command == "compact":
        from pagestream.streaming.load import compact_tables
        compact_tables(spark, args.out_root, args.upto)
        return
    if args.command == "job":
        run = find_job(args.name)
        result = run(spark, args.data_dir, **_params(run, args.param))
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(50, truncate=False)
        return
    if args.kafka:
        source = read_topic(spark, kafka=kafka_options(args.kafka, args.source,
                                                       "latest" if args.command == "clean-stream"
                                                       else "earliest"), streaming=True)
    else:
        source = read_topic(spark, path=args.source, streaming=True)
    if args.command == "clean-stream":
        from pagestream.streaming.clean import start_clean_stream
        query = (start_clean_stream(source, args.checkpoint, kafka_servers=args.kafka, kafka_topic=args.target)
                 if args.kafka else start_clean_stream(source, args.checkpoint, topic_path=args.target))
    else:
        from pagestream.streaming.load import start_load_stream
        query = start_load_stream(source, args.out_root, args.checkpoint)
    query.awaitTermination()


if __name__ == "__main__":
    main()
