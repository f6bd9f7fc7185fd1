"""Command-line interface for the three long-running services and the built-in jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from aliquot.catalog import JOBS
from aliquot.consumers import KINDS, Consumer
from aliquot.functions.protobuf import ClinicalSchema
from aliquot.schemas import CLINICAL, INPUT_TABLES, LAB, UUID_FIELDS, UuidNames
from aliquot.sources.dataset import MAX_BATCH_BYTES, stream_parquet
from aliquot.streaming.bus_service import land_messages, load_messages
from aliquot.streaming.table_load import TableLoader
from aliquot.workspace import scratch, write_table


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("aliquot")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _add_bus_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("source", help="Parquet file or growing folder of bus messages")
    parser.add_argument("output", help="folder for the service's tables and position")
    parser.add_argument(
        "--every", help='keep polling at an interval such as "1 minute"'
    )
    parser.add_argument("--max-batch-bytes", type=int, default=MAX_BATCH_BYTES)
    parser.add_argument(
        "--uuid-fields",
        nargs=3,
        default=UUID_FIELDS,
        metavar=("REQUEST", "SAMPLE", "PATIENT"),
        help=f"what the feed calls its UUID fields; default: {' '.join(UUID_FIELDS)}",
    )
    for setting in ("subject_filter", *KINDS):
        option = f"--{setting.replace('_', '-')}"
        default = getattr(Consumer, setting)
        parser.add_argument(
            option, default=default, metavar="SUBJECT", help=f"default: {default}"
        )


def _build_consumer(
    options: argparse.Namespace, schema: ClinicalSchema | None = None
) -> Consumer:
    subjects = {
        setting: getattr(options, setting) for setting in ("subject_filter", *KINDS)
    }
    return Consumer(
        **subjects, clinical_schema=schema, uuid_names=UuidNames(*options.uuid_fields)
    )


def _read_message_stream(options: argparse.Namespace) -> DataFrame:
    schema = INPUT_TABLES["bus_messages"]
    return stream_parquet(
        _get_spark_session(), options.source, schema, options.max_batch_bytes
    )


def _land_command(options: argparse.Namespace) -> None:
    schema = None
    if options.clinical_schema:
        descriptor_file, *names = options.clinical_schema
        schema = ClinicalSchema(Path(descriptor_file).read_bytes(), *names)
    folders = {LAB: options.lab_folder, CLINICAL: options.clinical_folder}
    consumer = _build_consumer(options, schema)
    land_messages(
        _read_message_stream(options), folders, options.output, consumer, options.every
    )


def _ingest_command(options: argparse.Namespace) -> None:
    load_messages(
        _read_message_stream(options),
        options.output,
        _build_consumer(options),
        options.every,
    )


def _load(options: argparse.Namespace) -> None:
    loader = TableLoader(_get_spark_session(), options.output, options.publish)
    if options.new_files_only:
        loader.follow_folder(options.landing_folder, options.every)
    elif options.every:
        loader.watch_folder(options.landing_folder, options.every, options.inventory)
    else:
        inventory = (
            loader.spark.read.parquet(options.inventory) if options.inventory else None
        )
        loader.rescan_folder(options.landing_folder, inventory)


def _list_command(_options: argparse.Namespace) -> None:
    for name, job in sorted(JOBS.items()):
        print(f"{name:27}{inspect.getdoc(job).splitlines()[0]}")


def _run_command(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    if options.output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} keeps no tables; use --result to save its rows"
        )
    job_kwargs = {"output": options.output} if options.output else {}
    with scratch(spark := _get_spark_session()):
        result = job(spark, options.data_dir, **job_kwargs)
        if options.result:
            write_table(result, options.result)
        else:
            result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aliquot", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(handle=handler)
        return subparser

    land = add_command(
        "land",
        _land_command,
        "turn bus messages into JSON files in two landing folders",
    )
    _add_bus_options(land)
    land.add_argument("--lab-folder", required=True)
    land.add_argument("--clinical-folder", required=True)
    land.add_argument(
        "--clinical-schema",
        nargs=5,
        metavar=(
            "DESCRIPTOR_SET",
            "MESSAGE",
            "SAMPLES_FIELD",
            "ID_FIELD",
            "NAME_FIELD",
        ),
        help="a protobuf schema for clinical batches",
    )

    load = add_command(
        "load",
        _load,
        "load a landing folder's new and overwritten files into five tables",
    )
    load.add_argument("landing_folder")
    load.add_argument("output", help="folder for the tables and the load's position")
    load.add_argument("--every", help='keep polling at an interval such as "1 minute"')
    load.add_argument(
        "--publish", metavar="DATABASE", help="keep a view of each table there"
    )
    discovery_group = load.add_mutually_exclusive_group()
    discovery_group.add_argument(
        "--new-files-only", action="store_true", help="read each name only once"
    )
    discovery_group.add_argument(
        "--inventory",
        help="Parquet table of object_key, modified_at and size that lists the files",
    )

    _add_bus_options(
        add_command(
            "ingest",
            _ingest_command,
            "keep bronze and silver tables straight from the bus",
        )
    )

    run = add_command("run", _run_command, "run a ready-made job on a data folder")
    run.add_argument("job", choices=sorted(JOBS), metavar="job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="folder for the tables that the job keeps")
    run.add_argument(
        "--result", help="write the result here as Parquet instead of showing it"
    )

    add_command("jobs", _list_command, "list the ready-made jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    try:
        options.handle(options)
    except KeyboardInterrupt:
        raise SystemExit(
            "Stopped. A service resumes when it is given the same output."
        ) from None
