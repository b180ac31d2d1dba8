"""Command-line interface. Run ``python -m forumweave --help`` for usage."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from forumweave.jobs import JOBS, STREAMS
from forumweave.maintenance.refresh import refresh
from forumweave.plans.append import append_forum
from forumweave.plans.delivery import load_delivery
from forumweave.plans.load import ReloadRefused
from forumweave.plans.migrate import FAILED, migrate
from forumweave.plans.publish import publish_warehouse
from forumweave.session import build_session
from forumweave.sources.archives import ArchiveFolders
from forumweave.sources.database import Database
from forumweave.sources.tables import read_warehouse
from forumweave.storage.store import TableStore


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        return options.command(options) or 0
    except (FileNotFoundError, ReloadRefused) as error:
        raise SystemExit(str(error)) from None


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        settings = ", ".join(list(inspect.signature(job).parameters)[2:])
        print(f"{name}({settings})\n    {inspect.getdoc(job).splitlines()[0]}")


def _migrate(options: argparse.Namespace) -> int:
    report = migrate(
        build_session(),
        dict(options.archives),
        options.output,
        multiline=options.multiline,
        keep_unresolved=not options.null_unresolved,
    )
    report.show(truncate=60)
    tables = report.collect()
    has_rejects = any(table.rows_rejected for table in tables)
    return int(
        any(table.status == FAILED for table in tables)
        or (options.strict and has_rejects)
    )


def _append(options: argparse.Namespace) -> None:
    spark = build_session()
    dump = ArchiveFolders(spark, dict(options.archives), multiline=options.multiline)
    offsets = append_forum(dump, TableStore(spark, options.output))
    print("numbers were raised by", json.dumps(offsets))


def _deliver(options: argparse.Namespace) -> None:
    spark = build_session()
    dump = ArchiveFolders(spark, dict(options.archives), multiline=options.multiline)
    for name, ranges in load_delivery(dump, TableStore(spark, options.output)).items():
        print(
            name,
            "holds",
            sum(last - first + 1 for first, last in ranges),
            "of the records",
        )


def _refresh(options: argparse.Namespace) -> None:
    spark = build_session()
    dump = ArchiveFolders(spark, dict(options.archives), multiline=options.multiline)
    for version in dump.versions():
        report = refresh(dump, TableStore(spark, options.output), version).filter(
            "action != 'kept'"
        )
        columns = ["archive_version", "table_name", "action"]
        report.groupBy(*columns).count().orderBy(*columns).show()


def _pack(options: argparse.Namespace) -> None:
    spark = build_session()
    dump = ArchiveFolders(spark, dict(options.archives), multiline=options.multiline)
    print(
        TableStore(spark, options.output).write("dump_lines", dump.lines()).count(),
        "lines",
    )


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    settings = dict(_parse_setting(job, text) for text in options.settings)
    result = job(build_session(), options.data, **settings)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)


def _stream(options: argparse.Namespace) -> None:
    job = STREAMS[options.job](TableStore(build_session(), options.folder))
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _publish(options: argparse.Namespace) -> None:
    spark = build_session()
    properties = (
        json.loads(options.properties.read_text()) if options.properties else None
    )
    database = Database(spark, options.url, properties)
    store = TableStore(spark, options.output)
    publish_warehouse(read_warehouse(spark, options.data), database, store)


def _archive(text: str) -> tuple[int, str]:
    version, _, folder = text.partition("=")
    if not (version.isdigit() and folder):
        raise argparse.ArgumentTypeError(f"expected VERSION=FOLDER, not {text!r}")
    return int(version), folder


def _parse_setting(job: Callable[..., Any], text: str) -> tuple[str, Any]:
    """Parse ``name=value``, decoding the value as JSON unless the job parameter is a string."""
    name, _, value = text.partition("=")
    params = dict(list(inspect.signature(job).parameters.items())[2:])
    if name not in params:
        raise SystemExit(
            f"{job.__name__} takes {', '.join(params) or 'no settings'}, not {name}"
        )
    if params[name].annotation.startswith("str"):
        return name, value
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise SystemExit(
            f"{name} must be {params[name].annotation}, not {value!r}"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forumweave")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[..., Any], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        return subparser

    add_command("jobs", _list_jobs, "list the jobs that 'run' knows")

    migrate_parser = add_command(
        "migrate", _migrate, "load XML archives into a checked warehouse"
    )
    append_parser = add_command(
        "append", _append, "add a further forum's XML archives to a warehouse"
    )
    deliver_parser = add_command(
        "deliver", _deliver, "add later votes, comments and the like to a warehouse"
    )
    refresh_parser = add_command(
        "refresh", _refresh, "bring archives' users and posts up to a newer dump"
    )
    pack_parser = add_command(
        "pack",
        _pack,
        "store XML archives as a table of lines, for discovery and checks",
    )
    for ingest_parser in (
        migrate_parser,
        append_parser,
        deliver_parser,
        refresh_parser,
        pack_parser,
    ):
        ingest_parser.add_argument(
            "archives", nargs="+", type=_archive, metavar="VERSION=FOLDER"
        )
        ingest_parser.add_argument(
            "--output", required=True, help="the folder to write tables to"
        )
        ingest_parser.add_argument(
            "--multiline", action="store_true", help="records may span lines"
        )
    migrate_parser.add_argument(
        "--null-unresolved",
        action="store_true",
        help="null links to posts that are not there",
    )
    migrate_parser.add_argument(
        "--strict", action="store_true", help="fail if any line is rejected"
    )

    run_parser = add_command("run", _run, "run a job on a data folder")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("data", help="a warehouse, or a folder of Parquet tables")
    run_parser.add_argument("settings", nargs="*", metavar="NAME=VALUE")
    run_parser.add_argument(
        "--save", help="write the result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show otherwise"
    )

    stream_parser = add_command(
        "stream", _stream, "process the files in a folder's inbox"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("folder")
    stream_parser.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    publish_parser = add_command(
        "publish", _publish, "copy a warehouse into a relational database"
    )
    publish_parser.add_argument("data")
    publish_parser.add_argument("url", help="the database's JDBC URL")
    publish_parser.add_argument(
        "--properties", type=Path, help="a JSON file with user and password"
    )
    publish_parser.add_argument("--output", help="the folder to list withheld rows in")
    return parser
