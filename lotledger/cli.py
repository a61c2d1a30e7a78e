"""Reconcile customer returns with the general ledger."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from lotledger import audits, jobs, models, plans, reports, streaming
from lotledger.jobs.incremental import Load, merge_load
from lotledger.jobs.publish import publish
from lotledger.jobs.reconcile import transactions_with_materials
from lotledger.jobs.restart import STAGES, run_stages
from lotledger.jobs.restatement import restate
from lotledger.plans.matching import DEFAULT_RULES, Rules
from lotledger.session import build_session
from lotledger.sources.extract import Extract
from lotledger.sources.target import Target
from lotledger.streaming.runner import Pace

REPORTS = {
    name: getattr(package, name)
    for package in (plans, audits, reports, models)
    for name in package.__all__
} | {"transactions_version_compare": jobs.transactions_version_compare}

# Parsers for --set NAME=VALUE arguments, keyed by the report parameter's type annotation.
PARSERS = {
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Sequence[Decimal]: lambda text: [Decimal(part) for part in text.split(",")],
}

# Summaries that can exceed this limit are also written to the target.
MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments, run the selected command and print a summary of its output."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.catalog and not args.database:
        parser.error("--catalog needs --database")
    spark = spark or build_session()
    if args.database:
        args.source = Extract.from_catalog(
            spark, ".".join(filter(None, [args.catalog, args.database]))
        )
    args.run(spark, args).show(MAX_DISPLAY_ROWS, truncate=False)


def _reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the accounting transactions that returns cause."""
    job = (
        transactions_with_materials
        if args.with_materials
        else jobs.return_accounting_transactions
    )
    return _count_by(
        job(spark, args.source, args.target, _build_rules(args), args.since), "type"
    )


def _stage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a cleaned copy of the extract."""
    if args.memos_since is None:
        return jobs.stage_sources(spark, args.source, args.target)
    return jobs.stage_sources_scoped(spark, args.source, args.target, args.memos_since)


def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Start or resume a reconciliation that stores each of its stages."""
    return run_stages(
        spark, args.source, args.target, args.stop_after, _build_rules(args)
    )


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge newly entered ledger rows into the maintained transaction table."""
    return _count_by(
        merge_load(
            spark,
            args.source,
            args.target,
            _build_load_window(args),
            _build_rules(args),
        ),
        "type",
    )


def _star(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load newly entered ledger rows into the warehouse star."""
    facts_df = jobs.transactions_star_load(
        spark, args.source, args.target, [_build_load_window(args)], _build_rules(args)
    )
    return _count_by(facts_df, "type")


def _restate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restate the maintained transaction table for late memo adjustments."""
    changes_df = restate(
        spark, args.source, args.target, args.close, _build_rules(args)
    )
    return _count_by(
        Target(spark, args.target).write("restatement_changes", changes_df), "change"
    )


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the transactions in folders by company and month, with a manifest."""
    manifest_df = publish(
        spark, args.source, args.target, args.period, _build_rules(args)
    )
    return manifest_df.orderBy("company_number", "period")


def _bridge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Explain each month's gap between the credits granted and those booked."""
    bridge_df = jobs.month_end_credit_bridge(
        spark, args.source, args.target, args.tolerance
    )
    return bridge_df.orderBy("gl_cmp_key", "in_brnch_key", "month")


def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the ledger into clean and quarantined lines."""
    return _count_by(audits.ledger_validation(spark, args.source, args.target), "rule")


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep a table current as files land in the source."""
    stream_job = getattr(streaming, args.name)
    trigger = Pace(args.files_per_batch, args.interval)
    return _count_by(
        stream_job(
            spark,
            args.source,
            args.target,
            trigger,
            **_build_query_kwargs(stream_job, _build_rules(args)),
        )
    )


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store one step, audit, report or model under its name."""
    report = REPORTS[args.name]
    report_df = report(
        spark, args.source, **_build_query_kwargs(report, _build_rules(args), args.set)
    )
    return _count_by(Target(spark, args.target).write(args.name, report_df))


def _count_by(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).count().orderBy(*group_cols, "count")


def _build_load_window(args: Namespace) -> Load:
    return Load(args.entered_from, args.entered_before)


def _build_rules(args: Namespace) -> Rules:
    return Rules(
        tolerance=args.tolerance,
        include_passing=args.include_passing,
        count_repeats=not args.each_line_once,
        copy_per_return=not args.each_line_once,
    )


def _build_query_kwargs(
    query: Callable, rules: Rules, assignments: Sequence[str] = ()
) -> dict[str, object]:
    """Build a query's keyword arguments, exiting with an error on options it does not support."""
    type_hints, kwargs = get_type_hints(query), {}
    settable_params = [
        name for name, param_type in type_hints.items() if param_type in PARSERS
    ]
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in settable_params:
            raise SystemExit(
                f"{query.__name__} has no parameter {name!r}; it has: {', '.join(settable_params) or 'none'}."
            )
        kwargs[name] = PARSERS[type_hints[name]](raw_value)
    if "rules" in type_hints:
        kwargs["rules"] = rules
    elif rules != DEFAULT_RULES:
        raise SystemExit(
            f"{query.__name__} does not take the rules of the reconciliation."
        )
    return kwargs


def _build_parser() -> ArgumentParser:
    io_parser = ArgumentParser(add_help=False)
    source_group = io_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder of the ERP extract")
    source_group.add_argument("--database", help="database that holds the ERP's tables")
    io_parser.add_argument(
        "--catalog", help="catalog of that database, if not the session's"
    )
    io_parser.add_argument(
        "--target", required=True, help="folder in which the result tables are kept"
    )
    tolerance_parser = ArgumentParser(add_help=False)
    tolerance_parser.add_argument(
        "--tolerance",
        type=Decimal,
        default=DEFAULT_RULES.tolerance,
        help="of the variance test",
    )
    rules_parser = ArgumentParser(add_help=False, parents=[tolerance_parser])
    rules_parser.add_argument(
        "--include-passing",
        action="store_true",
        help="also report lines that pass, lot by lot",
    )
    rules_parser.add_argument(
        "--each-line-once",
        action="store_true",
        help="don't multiply by repeats and returns",
    )
    timestamp_kwargs = {"type": datetime.fromisoformat, "metavar": "UTC_TIME"}
    load_parser = ArgumentParser(add_help=False)
    load_parser.add_argument("--entered-from", **timestamp_kwargs)
    load_parser.add_argument("--entered-before", **timestamp_kwargs)

    parser = ArgumentParser(prog="lotledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parent_parsers: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[io_parser, *parent_parsers]
        )
        subparser.set_defaults(run=handler)
        return subparser

    reconcile_parser = add_command("reconcile", _reconcile, rules_parser)
    reconcile_parser.add_argument(
        "--since", help="only later returns", **timestamp_kwargs
    )
    reconcile_parser.add_argument(
        "--with-materials",
        action="store_true",
        help="add ids from the enterprise product list",
    )
    add_command("stage", _stage).add_argument(
        "--memos-since", help="only what work on memos needs", **timestamp_kwargs
    )
    add_command("resume", _resume, rules_parser).add_argument(
        "--stop-after", choices=[stage.name for stage in STAGES]
    )
    add_command("merge", _merge, rules_parser, load_parser)
    add_command("star", _star, rules_parser, load_parser)
    add_command("restate", _restate, rules_parser).add_argument(
        "--close", required=True, **timestamp_kwargs
    )
    add_command("publish", _publish, rules_parser).add_argument(
        "--period", help="only this month, as YYYY-MM"
    )
    add_command("bridge", _bridge, tolerance_parser)
    add_command("validate", _validate)
    stream_parser = add_command("stream", _stream, rules_parser)
    stream_parser.add_argument("name", choices=streaming.__all__)
    stream_parser.add_argument(
        "--interval",
        help="keep running and look for files this often, as in '1 minute'",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    report_parser = add_command("report", _report, rules_parser)
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="%(choices)s"
    )
    report_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="as in as_of=2016-03-31",
    )
    return parser
