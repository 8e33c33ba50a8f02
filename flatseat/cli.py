"""Runs the library's jobs from a shell or from spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flatseat.flatten.layout import STANDARD_LAYOUT, Layout
from flatseat.flatten.options import CHOICES, DEFAULT_OPTIONS, FlattenOptions
from flatseat.flatten.wide import OFFER_KEY
from flatseat.jobs import discover_jobs
from flatseat.loads.body_captures import load_bodies
from flatseat.loads.ingest import compact, ingest, read_ingested_messages
from flatseat.loads.merge import compact_store
from flatseat.loads.normalize import write_normalized
from flatseat.loads.offer_table import OfferTable, load_new_captures
from flatseat.plans.audits.captures import check_ingested
from flatseat.plans.audits.keys import join_audit, key_audit, unpriced_seat_keys
from flatseat.plans.audits.losses import missing_children
from flatseat.plans.tables.offers import TERMS, diff_offer_tables, flatten_capture_files
from flatseat.session import session_builder
from flatseat.sources.avro import read_captures
from flatseat.sources.parquet import parquet_sink
from flatseat.sources.store import TableStore
from flatseat.sources.streams import (
    UNLIMITED_FILE_AGE,
    run_available_now,
    read_capture_stream,
)
from flatseat.sources.workspace import Scratch
from flatseat.streaming.feed import distinct_message_writer, feed_health_writer
from flatseat.streaming.offers import offer_writer

Command = Callable[[argparse.Namespace], None]

_PATH_ARG_HELP = {
    "data": "folder of Parquet tables such as offer_messages.parquet",
    "captures": "Avro file, glob or tree of capture files",
    "output": "folder to write; it must not exist yet",
    "table": "folder of the table to keep up to date",
    "ingested": "folder that the ingest command wrote",
    "old": "folder of the wide offer table to compare against",
    "new": "folder of the wide offer table to compare",
}
_CHECKS = {"files": check_ingested} | {
    check.__name__: partial(check, read=read_ingested_messages)
    for check in (missing_children, key_audit, unpriced_seat_keys, join_audit)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parses the arguments and runs the command they name."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _list(_: argparse.Namespace) -> None:
    """Name the jobs that `run` accepts."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run a job on a data folder, and write its result or show the first rows."""
    _write_or_show(
        discover_jobs()[arguments.job](_spark(), arguments.data), arguments.output
    )


def _flatten(arguments: argparse.Namespace) -> None:
    """Write the wide offer table of some capture files."""
    flatten_capture_files(
        _spark(),
        arguments.captures,
        arguments.output,
        layout=_get_layout(arguments),
        options=_get_flatten_options(arguments),
        infer=not arguments.declared_schema,
    )


def _ingest(arguments: argparse.Namespace) -> None:
    """Parse capture files into a message table and a quarantine."""
    with _open_captures(arguments) as envelopes:
        ingest(envelopes, arguments.output)


def _check(arguments: argparse.Namespace) -> None:
    """Run a check on ingested captures, and write its result or show the first rows."""
    _write_or_show(
        _CHECKS[arguments.check](_spark(), arguments.ingested), arguments.output
    )


def _diff(arguments: argparse.Namespace) -> None:
    """List the offers that differ between two wide offer tables."""
    tables = (arguments.old, arguments.new)
    changes = diff_offer_tables(_spark(), *tables, arguments.key, arguments.compare)
    _write_or_show(changes, arguments.output)


def _compact(arguments: argparse.Namespace) -> None:
    """Gather capture files into one Parquet table by day."""
    with _open_captures(arguments) as envelopes:
        compact(envelopes, arguments.output)


def _normalize(arguments: argparse.Namespace) -> None:
    """Split the archived messages into ten linked flat tables."""
    write_normalized(_spark(), arguments.data, arguments.output)


def _load(arguments: argparse.Namespace) -> None:
    """Append the new transactions in the capture files that were not loaded yet."""
    load_new_captures(
        _spark(),
        arguments.captures,
        arguments.table,
        options=_get_flatten_options(arguments),
    )


def _load_bodies(arguments: argparse.Namespace) -> None:
    """Merge new files that hold only bodies into the offer table, with a quarantine."""
    load_bodies(
        _spark(), arguments.captures, arguments.table, _get_flatten_options(arguments)
    )


def _upsert(arguments: argparse.Namespace) -> None:
    """Merge capture files into the offer table, replacing re-priced transactions."""
    with _open_captures(arguments) as envelopes:
        _get_offer_table(arguments).upsert(envelopes)


def _build(arguments: argparse.Namespace) -> None:
    """Build the whole offer table from capture files."""
    with _open_captures(arguments) as envelopes:
        _get_offer_table(arguments).build(envelopes)


def _backfill(arguments: argparse.Namespace) -> None:
    """Rebuild a range of days of the offer table and leave all other days untouched."""
    with _open_captures(arguments) as envelopes:
        _get_offer_table(arguments).rebuild_days(
            envelopes, arguments.first_day, arguments.last_day
        )


def _tidy(arguments: argparse.Namespace) -> None:
    """Rewrite the partitions of a kept table that hold superseded rows or many small writes."""
    compact_store(TableStore(_spark(), arguments.table))


def _stream(arguments: argparse.Namespace) -> None:
    """Flatten capture files into a stored table as they land."""
    layout = _get_layout(arguments) or Layout()
    _run_streaming_query(
        partial(offer_writer, layout=layout, options=_get_flatten_options(arguments)),
        arguments,
    )


def _dedupe(arguments: argparse.Namespace) -> None:
    """Append each distinct message to a stored table as capture files land."""
    _run_streaming_query(
        partial(distinct_message_writer, days_apart=arguments.days_apart), arguments
    )


def _watch(arguments: argparse.Namespace) -> None:
    """Keep a stored table of the feed's health by hour and publisher as capture files land."""
    _run_streaming_query(feed_health_writer, arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flatseat", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *paths: str, flattens: bool = False
    ) -> argparse.ArgumentParser:
        name = command.__name__[1:].replace("_", "-")
        purpose = command.__doc__
        own = commands.add_parser(name, help=purpose, description=purpose)
        own.set_defaults(command=command)
        for path in paths:
            own.add_argument(f"--{path}", required=True, help=_PATH_ARG_HELP[path])
        if flattens:
            _add_flatten_options(own)
        return own

    add(_list)
    run = add(_run, "data")
    run.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="JOB",
        help="see the list command",
    )
    check = add(_check, "ingested")
    check.add_argument("check", choices=_CHECKS, nargs="?", default="files")
    diff = add(_diff, "old", "new")
    diff.add_argument("--key", nargs="+", default=OFFER_KEY, metavar="COLUMN")
    diff.add_argument("--compare", nargs="*", default=TERMS, metavar="COLUMN")
    for own in (run, check, diff):
        own.add_argument("--output", help=_PATH_ARG_HELP["output"])

    flatten = add(_flatten, "captures", "output", flattens=True)
    flatten.add_argument(
        "--declared-schema", action="store_true", help="skip schema inference"
    )

    add(_ingest, "captures", "output")
    add(_compact, "captures", "output")
    add(_normalize, "data", "output")
    add(_tidy, "table")
    for command in (_load, _load_bodies, _upsert, _build):
        add(command, "captures", "table", flattens=True)

    backfill = add(_backfill, "captures", "table", flattens=True)
    for bound in ("--first-day", "--last-day"):
        backfill.add_argument(
            bound, required=True, type=date.fromisoformat, help="inclusive"
        )

    stream = add(_stream, "captures", "table", flattens=True)
    dedupe, watch = (add(command, "captures", "table") for command in (_dedupe, _watch))
    for own in (stream, dedupe, watch):
        own.add_argument(
            "--every", help="such as '1 minute'; by default stop when caught up"
        )
        own.add_argument(
            "--files-per-batch", type=int, help="by default all that have landed"
        )
        own.add_argument(
            "--max-file-age",
            default=UNLIMITED_FILE_AGE,
            help="such as 30d; by default any",
        )
    dedupe.add_argument(
        "--days-apart", type=int, help="look for copies on so many days each way"
    )
    for own in (flatten, stream):
        own.add_argument(
            "--standard-columns",
            action="store_true",
            help="fixed columns for the usual keys and seat types, and maps for all others",
        )
    return parser


def _add_flatten_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("flattening options", "see FlattenOptions")
    for name, choices in CHOICES.items():
        group.add_argument(f"--{name.replace('_', '-')}", choices=choices)
    for switch in (
        "keep-empty",
        "leg-fields",
        "itinerary",
        "row-vectors",
        "number-clashes",
    ):
        group.add_argument(f"--{switch}", action=argparse.BooleanOptionalAction)
    group.add_argument("--annotation-prefix")
    group.add_argument("--annotation-names", nargs="*", metavar="NAME")
    parser.set_defaults(**vars(DEFAULT_OPTIONS))


def _get_flatten_options(arguments: argparse.Namespace) -> FlattenOptions:
    return FlattenOptions(
        **{f.name: getattr(arguments, f.name) for f in fields(FlattenOptions)}
    )


def _get_layout(arguments: argparse.Namespace) -> Layout | None:
    return (
        replace(STANDARD_LAYOUT, keep_others=True)
        if arguments.standard_columns
        else None
    )


@contextmanager
def _open_captures(arguments: argparse.Namespace) -> Iterator[DataFrame]:
    with Scratch(_spark(), "captures") as scratch:
        yield read_captures(_spark(), arguments.captures, scratch)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        parquet_sink(result, output)
    else:
        result.show()


def _run_streaming_query(
    writer_of: Callable[[DataFrame, str], DataStreamWriter],
    arguments: argparse.Namespace,
) -> None:
    envelopes = read_capture_stream(
        _spark(),
        arguments.captures,
        max_files_per_batch=arguments.files_per_batch,
        max_file_age=arguments.max_file_age,
    )
    writer = writer_of(envelopes, arguments.table)
    if arguments.every:
        writer.trigger(processingTime=arguments.every).start().awaitTermination()
    else:
        run_available_now(writer)


def _get_offer_table(arguments: argparse.Namespace) -> OfferTable:
    return OfferTable(
        TableStore(_spark(), arguments.table), options=_get_flatten_options(arguments)
    )


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()
