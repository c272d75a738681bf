"""Command-line interface. Each subcommand is one Spark job, run manually or by a scheduler."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowrinse import catalog, storage
from rowrinse.plans import jobs, runs, tenants
from rowrinse.plans.packages import ship_package
from rowrinse.plans.registry import resolve_entries
from rowrinse.plans.spec import Spec
from rowrinse.quality.dry_run import dry_run
from rowrinse.session import get_session
from rowrinse.sinks.writers import write_parquet
from rowrinse.sources import landing
from rowrinse.sources.readers import read_source, read_stage
from rowrinse.streaming import bursts, current_tables, etl
from rowrinse.streaming.runtime import StreamRuntime, read_file_stream
from rowrinse.tables import SCHEMAS, TEXT_COLUMNS, build_string_schema

# Non-zero exit codes. An uncaught Spark failure prints a traceback and also exits with 1.
EXIT_PARTIAL_FAILURE = 1
EXIT_REJECTED = 2

_SIZE_UNITS = {"k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40}

_OPTIONS = {
    "input_path": {"help": "the file, folder tree or stage to read"},
    "output_path": {"help": "the folder to write"},
    "config_path": {"help": "a YAML spec"},
    "package": {
        "action": "append",
        "help": "a zip or folder of user functions; may be repeated",
    },
    "quarantine_path": {"help": "the folder for faulty files and records"},
    "output_root": {"help": "the folder that holds one stamped snapshot per run"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it has a zone",
    },
    "user_prefix": {"help": "the folder name that keeps this user's stages apart"},
    "stage_root": {
        "help": "where stages are kept, so that a stopped run can be continued"
    },
    "unstaged": {
        "action": "store_true",
        "help": "run as one plan, without writing stages",
    },
    "until": {"choices": ("extract", "transform"), "help": "stop after this stage"},
    "resume": {
        "action": "store_true",
        "help": "reuse the stages of an unfinished attempt",
    },
    "cleanse_first": {
        "action": "store_true",
        "help": "apply the standard cleanse first",
    },
    "specs_path": {"help": "a Parquet table of tenant_id, user_prefix and spec_yaml"},
    "root": {"help": "the folder that holds all tenants' data, stages and the report"},
    "checkpoint": {"help": "the stream's progress and state; give it again to resume"},
    "interval": {
        "help": "such as '1 minute'; without it the stream ends once it has caught up"
    },
    "batch_size": {
        "help": "such as '500g'; without it a backlog is worked off as one batch"
    },
    "allowed_disorder": {
        "default": bursts.ALLOWED_LATENESS,
        "help": "how long to wait for rows",
    },
    "schema": {
        "default": build_string_schema(TEXT_COLUMNS),
        "help": "the files' columns and SQL types",
    },
    "name": {"help": "one of the names that list-queries prints"},
    "data_dir": {"help": "the folder that holds the service's tables"},
    "secret_path": {"help": "a file that holds the secret for account tokens"},
}


class _Command(NamedTuple):
    """A subcommand definition. Exactly one of the options in ``one_of`` must be provided."""

    run: Callable[[SparkSession, Namespace], int | None]
    required: Sequence[str]
    optional: Sequence[str] = ()
    one_of: Sequence[str] = ()


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list-queries":
        for name, query in catalog.discover_queries().items():
            print(f"{name:28}{catalog.get_docstring_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowrinse").setLevel(logging.INFO)
    spark = get_session(f"rowrinse {args.command}")
    try:
        for package in getattr(args, "package", None) or ():
            ship_package(spark, package)
        return _COMMANDS[args.command].run(spark, args) or 0
    except (ValueError, FileNotFoundError, ModuleNotFoundError) as error:
        print(f"rowrinse {args.command}: {error}", file=sys.stderr)
        return EXIT_REJECTED


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "rowrinse", description="Config-driven ETL and cleansing on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in _COMMANDS.items():
        help_text = catalog.get_docstring_summary(command.run)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in (*command.required, *command.optional):
            is_required = option in command.required
            subparser.add_argument(
                f"--{option}", required=is_required, **_OPTIONS[option]
            )
        if command.one_of:
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for option in command.one_of:
                exclusive_group.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.add_parser(
        "list-queries", help="Print each named query and its purpose."
    )
    return parser


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Stage a directory tree of CSV files, or a spec's source, as Parquet."""
    if args.config_path:
        jobs.extract_from_config(spark, args.config_path, args.output_path)
    else:
        jobs.extract(spark, args.input_path, args.output_path)


def _extract_strict(spark: SparkSession, args: Namespace) -> None:
    """Stage valid records from landed CSV files and quarantine invalid ones."""
    jobs.require_disjoint_paths(
        spark, args.input_path, args.output_path, args.quarantine_path
    )
    files_df = landing.read_landing_tree(spark, args.input_path)
    landing.extract_files(files_df, args.output_path, args.quarantine_path)


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Apply standard cleansing or a spec's entries to staged data and write the next stage."""
    if args.config_path:
        jobs.transform_from_config(
            spark, args.input_path, args.config_path, args.output_path
        )
    else:
        jobs.transform(spark, args.input_path, args.output_path)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load staged data into a Parquet directory or a spec's destination."""
    if args.config_path:
        jobs.load_from_config(spark, args.input_path, args.config_path)
    else:
        jobs.load(spark, args.input_path, args.output_path)


def _run_standard(spark: SparkSession, args: Namespace) -> None:
    """Cleanse a directory tree of CSV files into a timestamped snapshot and print its path."""
    io_paths = (args.input_path, args.output_root)
    print(
        runs.run_standard(spark, *io_paths, args.run_time, **_get_staging_options(args))
    )


def _run_configured(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline defined by a spec, from source to destination."""
    run_options = {
        "cleanse_first": args.cleanse_first,
        "resume": args.resume,
        **_get_staging_options(args),
    }
    runs.run_configured(spark, args.config_path, args.user_prefix, **run_options)


def _run_tenants(spark: SparkSession, args: Namespace) -> int:
    """Run each tenant's spec on that tenant's data and print the status of each run."""
    all_tenants = tenants.list_tenants(read_stage(spark, args.specs_path))
    outcomes = tenants.run_tenants(spark, all_tenants, args.root)
    for outcome in outcomes:
        detail = outcome.destination or outcome.reason.partition("\n")[0]
        print(outcome.tenant_id, outcome.status, detail)
    return (
        0
        if all(outcome.status == "published" for outcome in outcomes)
        else EXIT_PARTIAL_FAILURE
    )


def _check_spec(spark: SparkSession, args: Namespace) -> None:
    """Validate a spec without reading its source data."""
    spec = Spec.load(spark, args.config_path)
    source = spec.source
    rewrites = resolve_entries(spec.entries)
    destination = spec.destination
    print(
        f"OK: {len(rewrites)} entries from {source.location} to {destination.location}"
    )


def _dry_run(spark: SparkSession, args: Namespace) -> None:
    """Preview the changes each spec entry would make to the source data, without writing output."""
    spec = Spec.load(spark, args.config_path)
    source = spec.source
    rewrites = resolve_entries(spec.entries)
    source_df = read_source(spark, source.location, source.format, **source.options)
    n_report_rows = sum(len(entry.features) for entry in spec.entries)
    dry_run(source_df, rewrites).orderBy("entry_no", "feature").show(
        n_report_rows, truncate=False
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on the service's tables and write the result to <output_path>/result."""
    query = catalog.discover_queries().get(args.name)
    if query is None:
        raise ValueError(f"Unknown query {args.name!r}: list-queries prints the names")
    jobs.require_disjoint_paths(spark, args.data_dir, args.output_path)
    query_kwargs = (
        {"output": args.output_path} if catalog.has_parameter(query, "output") else {}
    )
    if catalog.has_parameter(query, "secret"):
        if not args.secret_path:
            raise ValueError(f"{args.name} needs --secret_path")
        query_kwargs["secret"] = storage.read_text(spark, args.secret_path).strip()
    result_df = query(spark, args.data_dir, **query_kwargs)
    write_parquet(result_df, storage.join(args.output_path, "result"))


def _stream_cleanse(spark: SparkSession, args: Namespace) -> None:
    """Append valid, deduplicated rows from incoming Parquet files, with gender encoded."""
    stream_df = _read_input_stream(spark, args, args.schema)
    etl.start_cleanse(
        stream_df, args.output_path, _build_stream_runtime(args)
    ).awaitTermination()


def _stream_configured(spark: SparkSession, args: Namespace) -> None:
    """Apply a spec to each file that arrives in its source."""
    spec_path = args.config_path
    runtime = _build_stream_runtime(args)
    etl.start_configured(
        spark, spec_path, args.schema, runtime, **_get_rate_limit_options(args)
    ).awaitTermination()


def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Stage valid records from incoming CSV files and write one ledger entry per file."""
    jobs.require_disjoint_paths(
        spark, args.input_path, args.output_path, args.checkpoint
    )
    files_df = landing.read_landing_tree(
        spark, args.input_path, as_stream=True, **_get_rate_limit_options(args)
    )
    stage_path, ledger_path = (
        storage.join(args.output_path, name) for name in ("extracted", "ledger")
    )
    etl.start_ingest(
        files_df, stage_path, ledger_path, _build_stream_runtime(args)
    ).awaitTermination()


def _stream_bursts(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate rows that land within seven days of each other."""
    stream_df = _read_input_stream(spark, args, SCHEMAS["raw_transactions"])
    lateness_options = {"allowed_disorder": args.allowed_disorder}
    query = bursts.start_burst_collapse(
        stream_df, args.output_path, _build_stream_runtime(args), **lateness_options
    )
    query.awaitTermination()


def _stream_quality(spark: SparkSession, args: Namespace) -> None:
    """Track blank key and invalid date counts per tenant over sliding seven-day windows."""
    stream_df = _read_input_stream(spark, args, SCHEMAS["raw_transactions"])
    current_tables.start_quality_monitor(
        stream_df, args.output_path, _build_stream_runtime(args)
    ).awaitTermination()


def _stream_accounts(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming account records to maintain the current version of each account."""
    stream_df = _read_input_stream(spark, args, SCHEMAS["account_records"])
    current_tables.start_account_upsert(
        stream_df, args.output_path, _build_stream_runtime(args)
    ).awaitTermination()


def _get_staging_options(args: Namespace) -> dict:
    return {
        "stage_root": args.stage_root,
        "staged": not args.unstaged,
        "until": args.until,
    }


def _read_input_stream(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    jobs.require_disjoint_paths(
        spark, args.input_path, args.output_path, args.checkpoint
    )
    return read_file_stream(
        spark, args.input_path, schema, **_get_rate_limit_options(args)
    )


def _get_rate_limit_options(args: Namespace) -> dict:
    return (
        {"maxBytesPerTrigger": _parse_byte_size(args.batch_size)}
        if args.batch_size
        else {}
    )


def _parse_byte_size(size: str) -> int:
    number, unit = size[:-1], size[-1].lower()
    return int(number) * _SIZE_UNITS[unit] if unit in _SIZE_UNITS else int(size)


def _build_stream_runtime(args: Namespace) -> StreamRuntime:
    return StreamRuntime(args.checkpoint, args.interval)


_STAGING_OPTIONS = ("stage_root", "unstaged", "until")
_STREAM_PATH_OPTIONS = ("input_path", "output_path", "checkpoint")
_TRIGGER_OPTIONS = ("interval", "batch_size")

_COMMANDS = {
    "run-standard": _Command(
        _run_standard, ["input_path", "output_root"], ["run_time", *_STAGING_OPTIONS]
    ),
    "run-configured": _Command(
        _run_configured,
        ["config_path", "user_prefix"],
        ["package", "cleanse_first", "resume", *_STAGING_OPTIONS],
    ),
    "run-tenants": _Command(_run_tenants, ["specs_path", "root"]),
    "extract": _Command(
        _extract, ["output_path"], one_of=["input_path", "config_path"]
    ),
    "extract-strict": _Command(
        _extract_strict, ["input_path", "output_path", "quarantine_path"]
    ),
    "transform": _Command(
        _transform, ["input_path", "output_path"], ["config_path", "package"]
    ),
    "load": _Command(_load, ["input_path"], one_of=["output_path", "config_path"]),
    "check-spec": _Command(_check_spec, ["config_path"], ["package"]),
    "dry-run": _Command(_dry_run, ["config_path"], ["package"]),
    "stream-cleanse": _Command(
        _stream_cleanse, _STREAM_PATH_OPTIONS, ["schema", *_TRIGGER_OPTIONS]
    ),
    "stream-configured": _Command(
        _stream_configured,
        ["config_path", "checkpoint"],
        ["package", "schema", *_TRIGGER_OPTIONS],
    ),
    "stream-ingest": _Command(_stream_ingest, _STREAM_PATH_OPTIONS, _TRIGGER_OPTIONS),
    "stream-bursts": _Command(
        _stream_bursts, _STREAM_PATH_OPTIONS, ["allowed_disorder", *_TRIGGER_OPTIONS]
    ),
    "stream-quality": _Command(_stream_quality, _STREAM_PATH_OPTIONS, _TRIGGER_OPTIONS),
    "stream-accounts": _Command(
        _stream_accounts, _STREAM_PATH_OPTIONS, _TRIGGER_OPTIONS
    ),
    "query": _Command(_run_query, ["name", "data_dir", "output_path"], ["secret_path"]),
}
