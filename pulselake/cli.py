"""Command-line interface with one subcommand per job, stream and query. Run `python -m pulselake --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from pulselake.functions.times import SECOND, utc_now
from pulselake.operators.detectors import (
    TUNED_EWMA_DETECTOR,
    EwmaDetector,
    ForestDetector,
)
from pulselake.operators.forest import ForestModel
from pulselake.operators.ticks import Ticks
from pulselake.operators.volumes import HEALTH_METRICS
from pulselake.plans.aggregates import rebuild_gold
from pulselake.plans.detection import backfill_ewma, catch_up_ewma
from pulselake.plans.exports import export_results
from pulselake.plans.ingest import import_rows, merge_archive, publish_history
from pulselake.plans.monitoring import backfill_evaluations, backfill_quality
from pulselake.plans.platform import PERIODIC_JOBS, run_everything, count_rows_by_stage
from pulselake.plans.reconciliation import consistency_cycle, report_history
from pulselake.queries import (
    aggregates,
    dashboard,
    detection,
    evaluation,
    ingest,
    platform,
    quality,
    reconciliation,
)
from pulselake.queries.panels import PanelSettings, refresh_panels
from pulselake.session import build_session
from pulselake.sources.csv_files import write_csv
from pulselake.sources.folders import Folder
from pulselake.sources.jdbc import read_jdbc
from pulselake.sources.schemas import ALERTS, BRONZE, PLATFORM_TABLES, SILVER
from pulselake.sources.store import Store
from pulselake.sources.topics import FolderTopic, KafkaTopic, Topic
from pulselake.streaming.dedup import start_dedup
from pulselake.streaming.detection import (
    start_ewma_alerts,
    start_ewma_scores,
    start_forest_alerts,
)
from pulselake.streaming.gold import start_gold, start_topic_to_gold
from pulselake.streaming.ingest import (
    start_bronze,
    start_dead_letter_relay,
    start_progress,
    start_silver,
)
from pulselake.streaming.metrics import start_health_metrics
from pulselake.streaming.runner import finish, start_periodic_job
from pulselake.streaming.services import TRIGGER_INTERVALS, Services
from pulselake.streaming.windows import start_evaluation_windows, start_quality_windows

ParsedArgs = argparse.Namespace
Command = Callable[[Store, ParsedArgs], object]

QUERIES = {
    name: query
    for module in (
        aggregates,
        dashboard,
        detection,
        evaluation,
        ingest,
        platform,
        quality,
        reconciliation,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pulselake").setLevel(logging.INFO)
    open_store = Store.open if arguments.read_only else Store.create
    arguments.run(open_store(build_session(), arguments.store), arguments)


def instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    return float(text) * SECOND


_PARAMETER_TYPES = {
    "": str,
    "int": int,
    "double": float,
    "boolean": lambda text: text.lower() == "true",
    "timestamp": instant,
    "seconds": seconds,
    "null": lambda _text: None,
}


def parameter(text: str) -> tuple[str, object]:
    """Parse `name=text` or `name:type=value` into a (name, value) pair."""
    declaration, _, value = text.partition("=")
    name, _, type_name = declaration.partition(":")
    if type_name not in _PARAMETER_TYPES:
        raise ValueError(type_name)
    return name, _PARAMETER_TYPES[type_name](value)


_TABLES = {table.name: table for table in PLATFORM_TABLES}
_OPTIONS = {
    "--as-of": {
        "type": instant,
        "metavar": "TIME",
        "help": "the ISO-8601 time to take for now (default: the clock)",
    },
    "--since": {
        "type": instant,
        "metavar": "TIME",
        "required": True,
        "help": "where the stretch to fill in begins",
    },
    "--every": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "keep running at this pace (default: run once)",
    },
    "--batch-limit": {
        "type": int,
        "metavar": "N",
        "help": "files or Kafka records per micro-batch (default: all)",
    },
    "--lookback": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "how far back to reach (default: the job's own)",
    },
    "--window": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "the time that a run covers (default: the job's own)",
    },
    "--threshold": {
        "type": float,
        "default": TUNED_EWMA_DETECTOR.threshold,
        "help": "the least |z| (default: %(default)s)",
    },
    "--contamination": {
        "type": float,
        "help": "the expected share of outliers (default: each source's own)",
    },
    "--source": {"help": "only rows of this source"},
    "--status": {"help": "only rows of this status"},
    "--tag": {"help": "only rows with this root cause"},
    "--memory": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "how long to remember an id (default: for good)",
    },
    "--topic": {
        "required": True,
        "help": "a folder of records, or with --kafka the name of a topic",
    },
    "--dead-letter-topic": {
        "metavar": "TOPIC",
        "help": "where to send rejects (default: a folder of the store)",
    },
    "--kafka": {"metavar": "SERVERS", "help": "Kafka bootstrap servers"},
    "--to": {"metavar": "FOLDER", "help": "where to write CSV files"},
    "--only": {
        "nargs": "+",
        "choices": list(TRIGGER_INTERVALS),
        "metavar": "SERVICE",
        "help": "run just these services",
    },
    "--from-table": {
        "metavar": "NAME",
        "help": "the table's name in the database (default: the same)",
    },
    "table": {
        "choices": list(_TABLES),
        "metavar": "TABLE",
        "help": "one of: %(choices)s",
    },
    "connection": {
        "nargs": "+",
        "type": parameter,
        "metavar": "OPTION=VALUE",
        "help": "JDBC options, at least url",
    },
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "settings": {
        "nargs": "*",
        "type": parameter,
        "metavar": "NAME[:TYPE]=VALUE",
        "help": f"any of {', '.join(setting.name for setting in fields(PanelSettings))}",
    },
    "text": {"help": "SQL with :name markers"},
    "parameters": {
        "nargs": "*",
        "type": parameter,
        "metavar": "NAME[:TYPE]=VALUE",
        "help": f"text, or one of the types {', '.join(filter(None, _PARAMETER_TYPES))}",
    },
}
_JOB_OPTIONS = {
    "gold": "--lookback",
    "batch": "--lookback",
    "quality": "--window",
    "ewma": "--threshold",
    "forest": "--contamination",
    "evaluation": "--window",
    "reconciliation": "--lookback",
    "dashboard": "settings",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pulselake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        doc_source: Callable,
        options: str,
        handler: Command,
        read_only: bool = False,
    ) -> None:
        """Register a subcommand, using the docstring of `doc_source` as its help text."""
        summary = inspect.getdoc(doc_source).partition("\n")[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(doc_source)
        )
        subparser.add_argument(
            "--store",
            required=True,
            metavar="FOLDER",
            help="the folder that holds the tables",
        )
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler, read_only=read_only, batch_limit=None)

    def add_stream(
        name: str,
        start_query: Callable,
        options: str,
        build_kwargs: Callable[[Store, ParsedArgs], dict],
    ) -> None:
        def run_stream(store: Store, arguments: ParsedArgs) -> None:
            finish(
                start_query(
                    store=store, every=arguments.every, **build_kwargs(store, arguments)
                )
            )

        add_command(name, start_query, f"{options} --every", run_stream)

    def add_backfill(name: str, job: Callable, interval: timedelta) -> None:
        add_command(
            name,
            job,
            "--since --as-of",
            lambda store, args: job(
                store, Ticks(interval, args.since, _resolve_as_of(args))
            ),
        )

    topic_options = "--topic --kafka"
    ingest_options = "--topic --kafka --dead-letter-topic"
    # A batch limit can split related rows across micro-batches, so only order-insensitive streams support it.
    limit_option = "--batch-limit"
    add_command("run-all", run_everything, f"{topic_options} --as-of", _run_all)
    add_command("serve", _serve, f"{ingest_options} --only", _serve)

    add_stream("bronze", start_bronze, f"{topic_options} {limit_option}", _raw_topic)
    add_stream("silver", start_silver, ingest_options, _both_topics)
    for name, job in {
        **PERIODIC_JOBS,
        "consistency": consistency_cycle,
        "dashboard": refresh_panels,
    }.items():
        add_command(
            name,
            job,
            f"--as-of --every {_JOB_OPTIONS.get(name, '')}",
            partial(_once_or_repeatedly, name, job),
        )
    add_command("export", export_results, "--to", _export)

    add_command(
        "rebuild-gold",
        rebuild_gold,
        "--as-of",
        lambda store, args: rebuild_gold(store, _resolve_as_of(args)),
    )
    add_command(
        "merge-archive", merge_archive, "", lambda store, args: merge_archive(store)
    )
    add_command(
        "publish",
        publish_history,
        topic_options,
        lambda store, args: publish_history(store, **_raw_topic(store, args)),
    )
    add_command("import", import_rows, "table connection --from-table", _import)
    add_command("catch-up-ewma", catch_up_ewma, "--since --as-of", _catch_up)
    add_command(
        "backfill-ewma", backfill_ewma, "", lambda store, args: backfill_ewma(store)
    )
    add_backfill("backfill-quality", backfill_quality, TRIGGER_INTERVALS["quality"])
    add_backfill(
        "backfill-evaluation", backfill_evaluations, TRIGGER_INTERVALS["evaluation"]
    )

    add_stream(
        "stream-topic-to-gold", start_topic_to_gold, ingest_options, _both_topics
    )
    add_stream(
        "stream-dead-letters",
        start_dead_letter_relay,
        f"{ingest_options} {limit_option}",
        _both_topics,
    )
    add_stream(
        "stream-progress", start_progress, f"{topic_options} {limit_option}", _raw_topic
    )
    add_stream("stream-dedup", start_dedup, "--memory", _archive)
    add_stream("stream-gold", start_gold, limit_option, _silver)
    add_stream("stream-quality", start_quality_windows, limit_option, _silver)
    add_stream(
        "stream-evaluation", start_evaluation_windows, limit_option, _silver_and_alerts
    )
    add_stream("stream-scores", start_ewma_scores, "", _silver)
    add_stream("stream-ewma", start_ewma_alerts, "", _silver)
    add_stream("stream-forest", start_forest_alerts, "", _silver)
    add_stream(
        "stream-metrics",
        start_health_metrics,
        f"--since --as-of {limit_option}",
        _metric_samples,
    )

    history_options = "--as-of --lookback --source --status --tag --to"
    add_command(
        "comparison-history",
        report_history,
        history_options,
        _comparison_history,
        read_only=True,
    )
    add_command(
        "query", _query, "query parameters --as-of --to", _query, read_only=True
    )
    add_command("sql", Store.sql, "text parameters --to", _sql, read_only=True)
    add_command("superseded", Store.superseded, "", _superseded, read_only=True)
    return parser


def _resolve_as_of(arguments: ParsedArgs) -> datetime:
    return arguments.as_of or utc_now()


def _topic(store: Store, arguments: ParsedArgs, name: str) -> Topic:
    if arguments.kafka:
        return KafkaTopic(store.spark, arguments.kafka, name, arguments.batch_limit)
    return FolderTopic(Folder(store.spark, name), arguments.batch_limit)


def _raw_topic(store: Store, arguments: ParsedArgs) -> dict:
    return {"topic": _topic(store, arguments, arguments.topic)}


def _both_topics(store: Store, arguments: ParsedArgs) -> dict:
    dead_letter_topic = arguments.dead_letter_topic and _topic(
        store, arguments, arguments.dead_letter_topic
    )
    return {**_raw_topic(store, arguments), "dead_letter_topic": dead_letter_topic}


def _archive(store: Store, arguments: ParsedArgs) -> dict:
    return {
        "arrivals": store[BRONZE].stream(arguments.batch_limit),
        "memory": arguments.memory,
    }


def _silver(store: Store, arguments: ParsedArgs) -> dict:
    return {"events": store[SILVER].stream(arguments.batch_limit)}


def _silver_and_alerts(store: Store, arguments: ParsedArgs) -> dict:
    return {
        **_silver(store, arguments),
        "alerts": store[ALERTS].stream(arguments.batch_limit),
    }


def _metric_samples(store: Store, arguments: ParsedArgs) -> dict:
    streams = {
        metric: store[metric.table].stream(arguments.batch_limit)
        for metric in HEALTH_METRICS
    }
    return {
        "streams": streams,
        "samples": Ticks(
            TRIGGER_INTERVALS["metrics"], arguments.since, arguments.as_of
        ),
    }


def _build_job_kwargs(arguments: ParsedArgs) -> dict:
    """Convert the provided CLI options into keyword arguments for a job."""
    provided = {
        name: value for name, value in vars(arguments).items() if value is not None
    }
    job_kwargs = {
        name: provided[name]
        for name in ("lookback", "window", "source", "status", "tag")
        if name in provided
    }
    if "threshold" in provided:
        job_kwargs["detector"] = EwmaDetector(arguments.threshold)
    if "contamination" in provided:
        job_kwargs["detector"] = ForestDetector(
            ForestModel(contamination=arguments.contamination)
        )
    if "settings" in provided:
        job_kwargs["settings"] = PanelSettings(**dict(arguments.settings))
    return job_kwargs


def _once_or_repeatedly(
    name: str, job: Callable, store: Store, arguments: ParsedArgs
) -> None:
    run_once = partial(job, store, **_build_job_kwargs(arguments))
    if arguments.every:
        finish(
            start_periodic_job(
                store,
                name,
                lambda: run_once(_resolve_as_of(arguments)),
                arguments.every,
            )
        )
    else:
        run_once(_resolve_as_of(arguments))


def _run_all(store: Store, arguments: ParsedArgs) -> None:
    run_everything(
        _topic(store, arguments, arguments.topic),
        arguments.store,
        _resolve_as_of(arguments),
    )
    count_rows_by_stage(store).orderBy("stage", "label").show(100, truncate=False)


def _serve(store: Store, arguments: ParsedArgs) -> None:
    """Run all services concurrently, each on its own trigger interval, until interrupted."""
    with Services(store=store, **_both_topics(store, arguments)) as services:
        services.start_all(arguments.only)
        services.supervise()


def _import(store: Store, arguments: ParsedArgs) -> None:
    table = _TABLES[arguments.table]
    source_df = read_jdbc(
        store.spark,
        dict(arguments.connection),
        arguments.from_table or table.name,
        table.time_column,
    )
    import_rows(store, table, source_df)


def _catch_up(store: Store, arguments: ParsedArgs) -> None:
    catch_up_ewma(store, arguments.since, _resolve_as_of(arguments))


def _superseded(store: Store, _arguments: ParsedArgs) -> None:
    print(*store.superseded(), sep="\n")


def _export(store: Store, arguments: ParsedArgs) -> None:
    print(
        *export_results(
            store, arguments.to and Folder(store.spark, arguments.to)
        ).values(),
        sep="\n",
    )


def _query(store: Store, arguments: ParsedArgs) -> None:
    """Show the first rows of a query or report, or write all of them as CSV. The store is not changed."""
    query = QUERIES[arguments.query]
    as_of_kwargs = (
        {"as_of": _resolve_as_of(arguments)}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    _output_result(
        query(
            store.spark, store.root.path, **as_of_kwargs | dict(arguments.parameters)
        ),
        arguments,
    )


def _comparison_history(store: Store, arguments: ParsedArgs) -> None:
    report_df = report_history(
        store, _resolve_as_of(arguments), **_build_job_kwargs(arguments)
    )
    _output_result(
        report_df.orderBy("hour_start", "source", "status", "tag"), arguments
    )


def _sql(store: Store, arguments: ParsedArgs) -> None:
    _output_result(store.sql(arguments.text, dict(arguments.parameters)), arguments)


def _output_result(result_df: DataFrame, arguments: ParsedArgs) -> None:
    if arguments.to:
        print(write_csv(result_df, Folder(result_df.sparkSession, arguments.to)).path)
    else:
        result_df.show(500, truncate=False)
