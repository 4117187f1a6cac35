"""Command registration helpers and shared CLI options."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from doorstep.sources.topic import StartingPosition, topic_at
from doorstep.streaming.subscription import Subscription

Command = Callable[[SparkSession, Namespace], int | None]
Option = Callable[[ArgumentParser], object]

_MAX_DISPLAY_ROWS = 200


class CommandGroup:
    """A group of commands. Each is named after its function and uses the docstring as help text."""

    def __init__(self) -> None:
        self._options: dict[Command, Sequence[Option]] = {}

    def taking(self, *options: Option) -> Callable[[Command], Command]:
        def register(command: Command) -> Command:
            self._options[command] = options
            return command

        return register

    def add_to(self, subparsers: Any) -> None:
        for command, options in self._options.items():
            name = command.__name__.replace("_", "-")
            summary = command.__doc__
            parser = subparsers.add_parser(name, help=summary, description=summary)
            parser.set_defaults(run=command)
            for add_option in options:
                add_option(parser)


def option(name: str, description: str, **kwargs: Any) -> Option:
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def flag(name: str, description: str) -> Option:
    return option(name, description, action="store_true")


LAKE_OPTION = option("--lake", "the lake's root folder", required=True)
WAREHOUSE_OPTION = option("--warehouse", "the warehouse's root folder", required=True)
OUTPUT_OPTION = option("--output", "the folder to write to", required=True)
SAVE_TO_OPTION = option(
    "--save-to", "write the whole result as Parquet to this new folder"
)
TOPIC_OPTION = option(
    "--topic",
    "kafka://HOST:PORT/NAME, a Parquet folder of messages, or lines:FOLDER for JSON lines",
    required=True,
    type=topic_at,
)
SUBSCRIPTION_OPTIONS = (
    TOPIC_OPTION,
    option(
        "--checkpoint",
        "shared folder for the stream's progress and state",
        required=True,
    ),
    option(
        "--starting-position",
        "where to begin without saved progress (default: latest)",
        choices=get_args(StartingPosition),
        default="latest",
    ),
    option(
        "--trigger-seconds",
        "time between batches (default: 10)",
        type=float,
        default=10,
    ),
    option(
        "--clock-skew-minutes",
        "how far arrival times may step back between messages (default: 1)",
        type=float,
        default=1,
    ),
    flag("--catch-up", "process the waiting messages and end"),
)


def subscription_from_args(spark: SparkSession, args: Namespace) -> Subscription:
    interval = None if args.catch_up else timedelta(seconds=args.trigger_seconds)
    skew = timedelta(minutes=args.clock_skew_minutes)
    return Subscription(
        spark, args.topic, args.checkpoint, args.starting_position, interval, skew
    )


def save_or_show(df: DataFrame, output_path: str | None = None) -> None:
    """Write ``df`` as Parquet if ``output_path`` is set, otherwise show its first rows."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
