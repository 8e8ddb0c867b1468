"""Command-line interface: ``python -m pressgauge JOB DATA_DIR [options]``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from pressgauge.models.embedders import Embedder, HashingEmbedder
from pressgauge.models.outages import ModelUnavailableError
from pressgauge.plans.features import analysis, tables
from pressgauge.plans.ingest import checks, imports, loads
from pressgauge.plans.news import entities, events, extracts, interests
from pressgauge.plans.prices import bars, baselines, indicators
from pressgauge.plans.scoring import predictions, saved_models
from pressgauge.plans.training import (
    classifiers,
    comparisons,
    forecasters,
    pipelines,
    study,
    tuning,
)
from pressgauge.plans.vectors import saved, texts, upkeep
from pressgauge.session import build_session, configure_shuffle_partitions
from pressgauge.settings import DEFAULT_SETTINGS, Settings
from pressgauge.sources.connections import Connection
from pressgauge.sources.evolution import SchemaError
from pressgauge.sources.readers import Location, get_input_bytes
from pressgauge.sources.schemas import SCHEMAS
from pressgauge.streaming import matching, news, prices

JOB_MODULES = (
    *(
        loads,
        imports,
        checks,
        extracts,
        interests,
        events,
        entities,
        texts,
        saved,
        upkeep,
    ),
    *(bars, indicators, baselines, tables, analysis),
    *(
        study,
        classifiers,
        pipelines,
        comparisons,
        tuning,
        forecasters,
        saved_models,
        predictions,
    ),
    *(news, matching, prices),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a function in ``JOB_MODULES`` that takes a session, ``data_dir`` and settings."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or write its result, and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = _build_settings(args)
    except (ValueError, OSError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pressgauge").setLevel(logging.INFO)

    spark = build_session(args.master)
    if input_bytes := get_input_bytes(
        spark, [settings.location(args.data_dir, table) for table in SCHEMAS]
    ):
        configure_shuffle_partitions(spark, input_bytes)
    try:
        result_df = discover_jobs()[args.job](spark, args.data_dir, settings)
    except (
        SchemaError,
        FileNotFoundError,
        ModelUnavailableError,
        imports.WarehouseRequestError,
    ) as error:
        logging.error("%s", error, exc_info=error.__cause__)
        return 1
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    job_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    parser = argparse.ArgumentParser(
        prog="pressgauge",
        description="Relate a country's news to the direction of its markets.",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=discover_jobs(), metavar="JOB", help="one of the jobs below")
    add("data_dir", metavar="DATA_DIR", help="the folder that holds the input tables")
    add(
        "--output",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    add("--store-dir", help="where stages, models and reports are kept between runs")
    add(
        "--as-of",
        type=_parse_utc_time,
        help=f"the current time in ISO format, or 'now' (default: {DEFAULT_SETTINGS.as_of})",
    )
    add(
        "--lookback-hours", type=int, help=f"default: {DEFAULT_SETTINGS.lookback_hours}"
    )
    add(
        "--pair",
        action="append",
        type=_parse_key_value,
        metavar="COUNTRY=SYMBOL",
        help="in place of market_pairs",
    )
    add("--bar-source", help="price_bars (the default) or intraday_bars")
    add(
        "--model",
        dest="model_name",
        help="logistic, forest, boosted (the default) or network",
    )
    add(
        "--no-cache",
        dest="use_cache",
        action="store_false",
        help="neither store nor reuse the news stages",
    )
    add(
        "--reuse-forecast-table",
        action="store_true",
        help="train or score on the table in the store as it is",
    )
    add(
        "--format",
        dest="file_format",
        help="the format of the input tables (default: parquet)",
    )
    add(
        "--location",
        action="append",
        type=_parse_key_value,
        metavar="TABLE=PATH",
        help="an input table stored elsewhere",
    )
    add(
        "--connect",
        action="append",
        type=_parse_key_value,
        metavar="TABLE=FILE",
        help="a table's connection, as JSON",
    )
    add(
        "--optional",
        action="append",
        type=_parse_key_value,
        metavar="COLUMN=DEFAULT",
        help="a column that may be absent",
    )
    add_exclusive = parser.add_mutually_exclusive_group().add_argument
    add_exclusive(
        "--embedder",
        type=_load_embedder,
        metavar="MODULE:NAME",
        help="an embedder in a module of your own",
    )
    add_exclusive(
        "--vector-width",
        dest="embedder",
        type=_build_hashing_embedder,
        metavar="WIDTH",
        help="of the offline embedder",
    )
    add(
        "--previous-model",
        help=f"the model that vectors are migrated from (default: {DEFAULT_SETTINGS.previous_model})",
    )
    add(
        "--max-unused-vectors",
        type=float,
        metavar="SHARE",
        help=f"default: {DEFAULT_SETTINGS.max_unused_vectors}",
    )
    add(
        "--interest",
        help="what to rank the news by; {country} stands for each country's code",
    )
    add(
        "--top-events",
        type=int,
        help=f"events per country in that ranking (default: {DEFAULT_SETTINGS.top_events})",
    )
    add(
        "--reload-day",
        action="append",
        type=date.fromisoformat,
        metavar="DAY",
        help="an ingestion day to land again",
    )
    add(
        "--live",
        action="store_true",
        help="the sources of a streaming job are folders that keep receiving files",
    )
    add("--master", help="the Spark master, if spark-submit does not set it")
    return parser


def _build_settings(args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    overrides.update(
        pairs=args.pair and tuple(args.pair), locations=_load_locations(args)
    )
    overrides.update(
        optional_columns={
            name: default or None for name, default in args.optional or ()
        }
    )
    overrides.update(reload_days=tuple(args.reload_day or ()))
    return Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _load_locations(args: argparse.Namespace) -> dict[str, Location]:
    """Return location overrides by table. Connections are read from files to keep passwords off the command line."""
    connections = {
        table: Connection(**json.loads(Path(file).read_text()))
        for table, file in args.connect or ()
    }
    return {**dict(args.location or ()), **connections}


def _load_embedder(name: str) -> Embedder:
    try:
        embedder = pkgutil.resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot load {name!r}: {error}") from error
    if inspect.isclass(embedder) or not isinstance(embedder, Embedder):
        raise argparse.ArgumentTypeError(f"{name!r} is not an instance of an embedder")
    return embedder


def _build_hashing_embedder(width: str) -> HashingEmbedder:
    if not width.isdecimal() or int(width) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a positive whole number, not {width!r}"
        )
    return HashingEmbedder(int(width))


def _parse_utc_time(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc).replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
