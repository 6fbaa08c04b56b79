"""Clean raw order feeds into a Parquet star schema, keep it current and report on it."""

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake import commands
from orderlake.lake import Lake
from orderlake.operators.validate import DEFAULT_POLICY, POLICIES, Policy
from orderlake.plans.runs import Run
from orderlake.registry import QUERIES
from orderlake.session import ensure_local_checkpoint_dir, build_session

# Adds one argument to a command's parser.
_Argument = Callable[[ArgumentParser], object]


def _argument(*names: str, **options: object) -> _Argument:
    return lambda parser: parser.add_argument(*names, **options)


def _policy(name: str) -> Policy:
    if name not in POLICIES:
        raise ArgumentTypeError(f"choose from {', '.join(POLICIES)}")
    return POLICIES[name]


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected KEY=VALUE")
    return key, value


_EXPORT_HELP = "CSV folder, *.parquet or table:NAME (default: in the lake's raw zone)"
_MULTILINE = _argument(
    "--multiline", action="store_true", help="CSV fields may hold line breaks"
)
_INCREMENTS = _argument(
    "--increments", help="JSON Lines folder (default: in the lake's raw zone)"
)
_ORDERS = (_argument("--orders", help=_EXPORT_HELP), _MULTILINE)
_EXPORTS = (
    *_ORDERS,
    _argument("--customers", help=_EXPORT_HELP),
    _argument("--products", help=_EXPORT_HELP),
)
_EXTRAS = _argument(
    "--keep-extra-columns", action="store_true", help="load undeclared columns too"
)
_POLICY = _argument(
    "--policy", type=_policy, default=DEFAULT_POLICY, help=" or ".join(POLICIES)
)
_RUN_ID = _argument(
    "--run-id", help="a retry under the same id doubles no reject or report"
)
_DATABASE = _argument("--database", default="orderlake", help="default: %(default)s")
_STREAM = (
    _INCREMENTS,
    _argument(
        "--checkpoint", required=True, help="shared folder for this stream's progress"
    ),
    _argument("--interval", help='keep running with a batch every, say, "5 minutes"'),
    _argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    ),
)
_OUTPUT = (
    _argument("--output", help="write the whole result to this new Parquet folder"),
    _argument("--rows", type=int, default=50, help="otherwise print this many rows"),
)

_LAKE_COMMANDS: dict[Callable[[Lake, Namespace], object], Sequence[_Argument]] = {
    commands.batch_load: (*_EXPORTS, _EXTRAS, _POLICY, _RUN_ID),
    commands.rebuild: (*_ORDERS, _INCREMENTS, _EXTRAS, _POLICY, _RUN_ID),
    commands.rebuild_from_lines: (_ORDERS[0], _INCREMENTS, _POLICY, _RUN_ID),
    commands.upsert: (
        _argument("batch", help="JSON Lines file or folder, *.parquet or table:NAME"),
        _argument(
            "run_id", help="names the batch; one that has been applied is skipped"
        ),
        _POLICY,
    ),
    commands.stream: (*_STREAM, _POLICY),
    commands.monitor: (_argument("kind", choices=commands.MONITORS), *_STREAM),
    commands.enable_totals: (
        _argument("kinds", nargs="+", choices=commands.LIVE_TOTALS),
    ),
    commands.verify: (*_ORDERS, _INCREMENTS, _POLICY, *_OUTPUT),
    commands.backfill: (
        _argument("first", type=date.fromisoformat, help="first day, like 2024-03-25"),
        _argument("last", type=date.fromisoformat, help="last day, included"),
        *_ORDERS,
        _INCREMENTS,
        _POLICY,
    ),
    commands.replay_quarantine: (_POLICY,),
    commands.compact_increments: (_INCREMENTS,),
    commands.compact_quarantine: (),
    commands.publish: (),
    commands.register: (_DATABASE, _MULTILINE),
    commands.refresh_all: (
        *_EXPORTS,
        _INCREMENTS,
        _EXTRAS,
        _POLICY,
        _DATABASE,
        *_OUTPUT,
    ),
    commands.report: (
        _argument("name", nargs="?"),
        _argument(
            "--as-of",
            type=date.fromisoformat,
            help="day of the report (default: today)",
        ),
        _argument(
            "--first", type=date.fromisoformat, help="use no order before this day"
        ),
        _argument(
            "--last", type=date.fromisoformat, help="use no order after this day"
        ),
        *_EXPORTS,
        _INCREMENTS,
        *_OUTPUT,
    ),
    commands.sql: (_argument("statement"), _DATABASE, _MULTILINE, *_OUTPUT),
    commands.generate: (
        _argument("--count", type=int, default=10, help="default: %(default)s"),
        _argument(
            "--first-id", type=int, default=0, help="batches that share ids are updates"
        ),
        _argument("--seed", type=int, default=0),
        _argument(
            "--from-dimensions", action="store_true", help="use the lake's own ids"
        ),
        _INCREMENTS,
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one CLI command. Job failures propagate, so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    spark = start_session(args)
    if args.command == "query":
        _output_result(QUERIES[args.name](spark, args.folder), args)
    else:
        _output_result(args.run(Lake(spark, args.lake), args), args)


def session_parser(program: str, description: str) -> ArgumentParser:
    """Create an argument parser with the options that `start_session` reads."""
    parser = ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    return parser


def start_session(args: Namespace) -> SparkSession:
    """Start a SparkSession configured from the command-line arguments."""
    spark = build_session(args.master, dict(args.conf))
    ensure_local_checkpoint_dir(spark)
    return spark


def _build_parser() -> ArgumentParser:
    parser = session_parser("orderlake", __doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, help_text: str, *arguments: _Argument) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for add_argument in arguments:
            add_argument(subparser)
        return subparser

    lake_argument = _argument("lake", help="root folder of the lake")
    for handler, arguments in _LAKE_COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        add_command(name, handler.__doc__, lake_argument, *arguments).set_defaults(
            run=handler
        )
    add_command(
        "query",
        "Run a ready-made query on a folder of raw Parquet tables, without a lake of your own.",
        _argument("name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"),
        _argument("folder"),
        *_OUTPUT,
    )
    return parser


def _output_result(result: object, args: Namespace) -> None:
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    elif isinstance(result, Run):
        print(json.dumps(asdict(result)))
    elif result is not None:
        print(result)
