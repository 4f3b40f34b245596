"""Shared CLI option groups and helpers that build objects from parsed arguments."""

from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from tillwatch.jobs.monitoring import DriftCheck
from tillwatch.models.registry import LIVE
from tillwatch.models.scoring import THRESHOLD
from tillwatch.models.search import (
    N_TRIALS,
    TUNING_SPACE,
    Range,
    Search,
    Space,
    frugal_search,
    random_search,
)
from tillwatch.plans.catalog import QUERIES
from tillwatch.sources.store import Store
from tillwatch.sources.topic import FolderTopic, KafkaTopic, Topic

Options = Callable[[ArgumentParser], object]

_SEARCHES = {"frugal": frugal_search, "random": random_search}


def option(flag: str, help_text: str, **kwargs) -> Options:
    """Return a function that adds a single option to a parser."""
    return lambda parser: parser.add_argument(flag, help=help_text, **kwargs)


def model(parser: ArgumentParser) -> None:
    """Add options for the scoring model and decision threshold."""
    parser.add_argument(
        "--model", default=LIVE, help="a stage, a version number or a model file"
    )
    parser.add_argument(
        "--threshold", type=share, default=THRESHOLD, help="flag from here on"
    )


def topic(parser: ArgumentParser) -> None:
    """Add options for the transaction topic's location."""
    parser.add_argument(
        "--topic", required=True, help="a folder, or a topic name with --kafka"
    )
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="the Kafka bootstrap servers"
    )


def topic_from_args(store: Store, args: Namespace) -> Topic:
    """Build a Kafka or folder-backed topic from the `topic` options."""
    if args.kafka:
        return KafkaTopic(store.spark, args.kafka, args.topic)
    return FolderTopic(store.spark, args.topic)


def trigger(parser: ArgumentParser) -> None:
    """Add the trigger interval option; if omitted, the stream stops once it has caught up."""
    parser.add_argument(
        "--every", help='keep polling, as in "10 seconds"; else stop when done'
    )


def search(parser: ArgumentParser) -> None:
    """Add the hyperparameter search options."""
    parser.add_argument(
        "--trials", type=count, default=N_TRIALS, help="how many settings to try"
    )
    parser.add_argument(
        "--search", choices=_SEARCHES, default="frugal", help="how to pick them"
    )
    parser.add_argument(
        "--range",
        type=_parse_range,
        action="append",
        default=[],
        metavar="NAME=LOW:HIGH",
        help="search a setting within other bounds; may be repeated",
    )


def search_from_args(args: Namespace, space: Space) -> tuple[int, Space, Search]:
    """Return the trial count, search space and search method from the `search` options."""
    return args.trials, {**space, **dict(args.range)}, _SEARCHES[args.search]


def drift(parser: ArgumentParser) -> None:
    """Add options for the drift check's window and thresholds."""
    defaults = DriftCheck()
    for flag, arg_type, default, help_text in (
        (
            "--check-time",
            instant,
            None,
            "the end of the window; by default the newest prediction",
        ),
        ("--lookback-days", float, defaults.lookback.days, "the length of the window"),
        (
            "--feature-distance",
            float,
            defaults.feature_distance,
            "a feature drifts from here on",
        ),
        (
            "--drifted-share",
            share,
            defaults.drifted_share,
            "the share of features that must drift",
        ),
        (
            "--rate-gap",
            share,
            defaults.rate_gap,
            "the allowed gap of flagged share and fraud rate",
        ),
    ):
        parser.add_argument(flag, type=arg_type, default=default, help=help_text)


def drift_check_from_args(args: Namespace) -> DriftCheck:
    """Build a `DriftCheck` from the `drift` options."""
    return DriftCheck(
        check_time=args.check_time,
        lookback=timedelta(days=args.lookback_days),
        feature_distance=args.feature_distance,
        drifted_share=args.drifted_share,
        rate_gap=args.rate_gap,
    )


def query(parser: ArgumentParser) -> None:
    """Add the query name argument and list each query's summary in the help text."""
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    summaries = (
        f"  {name}\n      {fn.__doc__.splitlines()[0]}" for name, fn in QUERIES.items()
    )
    parser.epilog = "\n".join(["queries:", *summaries])


def run_id(parser: ArgumentParser) -> None:
    """Add the run ID option, used to resume a run."""
    parser.add_argument(
        "--run-id", help="a run that is started again under its id resumes"
    )


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def share(text: str) -> float:
    """Parse a fraction between 0 and 1 inclusive."""
    if not 0 <= float(text) <= 1:
        raise ArgumentTypeError(f"{text} is not between 0 and 1")
    return float(text)


def count(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise ArgumentTypeError(f"{text} is less than 1")
    return int(text)


def _parse_range(text: str) -> tuple[str, Range]:
    name, _, bounds = text.partition("=")
    if name not in TUNING_SPACE:
        raise ArgumentTypeError(f"the setting must be one of {', '.join(TUNING_SPACE)}")
    default_range = TUNING_SPACE[name]
    low, high = sorted(map(type(default_range.low), bounds.split(":")))
    return name, Range(low, high, default_range.log_scale)
