"""Film suggestions from ratings: publish, ingest, split, train, evaluate and suggest on Spark."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelgraph import defaults
from reelgraph.operators import splits
from reelgraph.operators.evaluation import evaluate_vectors
from reelgraph.operators.metrics import mean_metrics
from reelgraph.operators.nodes import PAIR_KEY
from reelgraph.plans import loading, splitting, suggestions, training
from reelgraph.plans.listing import all_jobs
from reelgraph.sources.dictionaries import StoredDictionary
from reelgraph.sources.models import FINAL, ModelFolder, read_initial_vectors
from reelgraph.sources.rating_files import read_rating_files
from reelgraph.sources.stores import DatabaseStore, FolderStore, Store
from reelgraph.sources.tables import write_table
from reelgraph.sources.text_files import read_lines
from reelgraph.sources.topics import (
    MAX_BATCH_BYTES,
    FolderTopic,
    KafkaTopic,
    publish_lines,
)
from reelgraph.streaming.ingest import RatingIngest, ingested_split
from reelgraph.streaming.relay import Relay
from reelgraph.streaming.runner import Feed
from reelgraph.training.settings import TrainingSettings

_KAFKA, _DATABASE = "kafka://", "jdbc:"

_FILES_HELP = "tab-separated rating files: a file, a folder or a glob"
_TOPIC_HELP = f"a folder, or {_KAFKA}SERVERS/TOPIC"
_STORE_HELP = f"a folder, or a {_DATABASE} URL"

_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its report if it has one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelgraph").setLevel(logging.INFO)
    settings = {"spark.ui.enabled": "false", **dict(args.conf)}
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(map=settings).getOrCreate()
    )
    if (report := args.command(spark, args)) is not None:
        report.show(_MAX_DISPLAY_ROWS, truncate=80)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each well-formed line of rating files as a JSON message."""
    publish_lines(read_lines(spark, args.input), _topic(spark, args.destination, args))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream messages into indexed train and test tables; a restart continues where it stopped."""
    side = (
        splits.pair_hash_split_label()
        if args.split == "pair"
        else splits.random_split_label("message_id", args.seed)
    )
    dictionary = (
        StoredDictionary(spark, f"{args.checkpoint}/dictionary")
        if args.index_scope == "stream"
        else None
    )
    job = RatingIngest(_open_store(spark, args.destination, args), side, dictionary)
    _open_feed(spark, args).run(job, args.checkpoint)


def relay(spark: SparkSession, args: Namespace) -> None:
    """Carry the rating files that are new since the last run through a topic into one table."""
    carrier = Relay(_topic(spark, args.topic, args), args.destination, args.checkpoint)
    carrier.publish(read_lines(spark, args.input, stable_deliveries=True))
    carrier.catch_up()


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the graph model, and write the best epoch's vectors and the learning curve."""
    _, history = training.train_and_record(
        _load_train_test_split(spark, args), args.output, _build_training_settings(args)
    )
    return history.orderBy("epoch")


def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Spread a saved model over the train graph, and report its four ranking metrics."""
    vectors = read_initial_vectors(spark, args.model)
    return mean_metrics(
        evaluate_vectors(
            vectors, _load_train_test_split(spark, args), args.layers, args.list_length
        ),
        args.list_length,
    )


def suggest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write every user's best items under a saved model, with those of the train rows last."""
    vectors, (seen, _) = ModelFolder(spark, args.model).vectors(FINAL), splits.sides(
        _load_train_test_split(spark, args)
    )
    return suggestions.write_lists(vectors, seen, args.output, args.list_length)


def chain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish, ingest, train and suggest in one go; a rerun adds only the files that are new."""
    lines = read_lines(spark, args.input, stable_deliveries=True)
    return training.lines_to_lists(
        lines, args.output, _build_training_settings(args), args.max_batch_bytes
    )


def folds(spark: SparkSession, args: Namespace) -> None:
    """Cut rating files by position into cross-validation folds, and write their base and test sets."""
    splitting.write_folds(read_rating_files(spark, args.input), args.output, args.folds)


def holdouts(spark: SparkSession, args: Namespace) -> None:
    """Write the two splits that hold out each user's first ten and second ten ratings."""
    splitting.write_holdouts(read_rating_files(spark, args.input), args.output)


def all_but(spark: SparkSession, args: Namespace) -> None:
    """Hold out each user's ratings START to STOP, until the test set has MAX_TEST rows (0: no limit)."""
    ratings = read_rating_files(spark, args.input)
    splitting.write_all_but_n(
        ratings, args.output, args.name, args.start, args.stop, args.max_test
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Turn delivered text files into the input tables that the ready-made jobs read."""
    loading.import_files(
        spark,
        args.data,
        {name: getattr(args, name) for name in loading.FILE_KINDS},
        args.encoding,
    )


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made job on a folder of input tables."""
    job = all_jobs()[args.job]
    accepted = inspect.signature(job).parameters
    arguments = {"output": args.output} if "output" in accepted else {}
    if args.source:
        if "feed" not in accepted:
            raise SystemExit(f"{args.job} does not follow a topic")
        arguments["feed"] = _open_feed(spark, args)
    result = job(spark, args.data, **arguments)
    return write_table(result, f"{args.output}/result") if args.output else result


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelgraph", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    meaning = "the most that a micro-batch reads of a folder topic"
    parser.add_argument(
        "--max-batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        metavar="BYTES",
        help=meaning,
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *optional: Callable[[ArgumentParser], None], **required: str
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        for option, meaning in required.items():
            options.add_argument(f"--{option}", required=True, help=meaning)
        for extend in optional:
            extend(options)
        return options

    add(publish, _connection_options, input=_FILES_HELP, destination=_TOPIC_HELP)

    options = add(
        ingest,
        _feed_options,
        source=_TOPIC_HELP,
        destination=_STORE_HELP,
        checkpoint="a folder",
    )
    options.add_argument(
        "--split",
        choices=["random", "pair"],
        default="random",
        help="80/20 by message or by pair",
    )
    options.add_argument(
        "--index-scope",
        choices=["stream", "batch"],
        default="stream",
        help="where an index holds",
    )
    options.add_argument("--seed", type=int, default=defaults.SEED)

    add(
        relay,
        _connection_options,
        input=_FILES_HELP,
        topic=_TOPIC_HELP,
        destination="a folder",
        checkpoint="a folder",
    )
    add(
        train,
        _input_options,
        _training_options,
        output="a folder for the model and its history",
    )

    options = add(
        evaluate,
        _input_options,
        _list_options,
        model="a saved model, or a folder of stored vectors",
    )
    options.add_argument("--layers", type=int, default=defaults.LAYERS)

    add(
        suggest,
        _input_options,
        _list_options,
        model="a saved model",
        output="a folder for the lists",
    )
    add(chain, _training_options, input=_FILES_HELP, output="a folder for all tables")
    add(folds, input=_FILES_HELP, output="a folder").add_argument(
        "--folds", type=int, default=defaults.FOLDS
    )
    add(holdouts, input=_FILES_HELP, output="a folder")

    options = add(all_but, input=_FILES_HELP, output="a folder")
    options.add_argument("name", help="the name of the split")
    for number in ("start", "stop", "max_test"):
        options.add_argument(number, type=int)

    options = add(load, data="the folder of input tables to write")
    for name, layout in loading.FILE_KINDS.items():
        options.add_argument(f"--{name}", metavar="FILES", help=layout)
    options.add_argument("--encoding", default="UTF-8", help="of the film files")

    options = add(run, _feed_options, data="the folder of input tables")
    options.add_argument(
        "--source", help=f"a topic for a streaming job to follow: {_TOPIC_HELP}"
    )
    options.add_argument("job", choices=all_jobs(), metavar="JOB")
    options.add_argument(
        "--output", help="a folder for the job's tables and its result"
    )
    purposes = (
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in all_jobs().items()
    )
    options.epilog, options.formatter_class = (
        "\n".join(["jobs:", *purposes]),
        RawDescriptionHelpFormatter,
    )
    return parser


def _connection_options(options: ArgumentParser) -> None:
    for name, system in (("topic", "Kafka"), ("database", "JDBC")):
        meaning = f"a JSON file of Spark's {system} options, such as credentials"
        options.add_argument(
            f"--{name}-options",
            type=_json_file,
            default={},
            metavar="FILE",
            help=meaning,
        )


def _feed_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep following the topic, such as every '1 minute'",
    )
    _connection_options(options)


def _input_options(options: ArgumentParser) -> None:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help=f"the destination of an ingest: {_STORE_HELP}")
    source.add_argument(
        "--files", nargs=2, metavar=("BASE", "TEST"), help="two sets of rating files"
    )
    source.add_argument(
        "--tables",
        nargs=3,
        metavar=("URL", "TRAIN", "TEST"),
        help="any two with user_id and item_id",
    )
    meaning = "an evenly spread numeric column by which --tables are read in parallel (default: %(default)s)"
    options.add_argument(
        "--partition-column", default="item_id", metavar="COLUMN", help=meaning
    )
    _connection_options(options)


def _list_options(options: ArgumentParser) -> None:
    options.add_argument("--list-length", type=int, default=defaults.LIST_LENGTH)


def _training_options(options: ArgumentParser) -> None:
    for setting in fields(TrainingSettings):
        kind = (
            {"action": "store_true"}
            if setting.type is bool
            else {"type": float if setting.type is float else int}
        )
        name = setting.name.replace("_", "-")
        options.add_argument(
            f"--{name}", default=setting.default, help="default: %(default)s", **kind
        )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())


def _build_training_settings(args: Namespace) -> TrainingSettings:
    return TrainingSettings(
        **{
            setting.name: getattr(args, setting.name)
            for setting in fields(TrainingSettings)
        }
    )


def _topic(
    spark: SparkSession, location: str, args: Namespace
) -> FolderTopic | KafkaTopic:
    if not location.startswith(_KAFKA):
        return FolderTopic(spark, location, args.max_batch_bytes)
    servers, _, name = location.removeprefix(_KAFKA).partition("/")
    return KafkaTopic(spark, servers, name, args.topic_options)


def _open_feed(spark: SparkSession, args: Namespace) -> Feed:
    return Feed(_topic(spark, args.source, args).stream(), args.every)


def _open_store(spark: SparkSession, location: str, args: Namespace) -> Store:
    if location.startswith(_DATABASE):
        return DatabaseStore(spark, location, args.database_options)
    return FolderStore(spark, location)


def _load_train_test_split(spark: SparkSession, args: Namespace) -> DataFrame:
    """The train and the test rows. Empty input is refused, lest it replace a good model or good lists."""
    if args.files:
        split = splits.union_splits(
            *(read_rating_files(spark, path) for path in args.files)
        )
    elif args.tables:
        url, *tables = args.tables
        database = DatabaseStore(spark, url, args.database_options)
        ids = [f"bigint({end}) AS {end}" for end in PAIR_KEY]
        split = splits.union_splits(
            *(
                database.scan(table, args.partition_column).selectExpr(*ids)
                for table in tables
            )
        )
    else:
        split = ingested_split(_open_store(spark, args.input, args))
    if split.isEmpty():
        raise SystemExit("the input holds no ratings")
    return split
