"""Command-line interface for the batch jobs, streaming jobs and built-in queries."""

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelftalk.functions.text import MIN_TOKEN_LENGTH
from shelftalk.jobs import (
    audit,
    chain,
    merge_feed,
    predict,
    preprocess,
    sample,
    summarize,
    vectorize,
)
from shelftalk.models import predictors
from shelftalk.operators.preprocessing import DEFAULT_LIMITS, LengthLimits
from shelftalk.operators.sampling import DEFAULT_RULES, SamplingRules
from shelftalk.plans.catalogue import get_queries
from shelftalk.session import get_spark
from shelftalk.sources import schemas
from shelftalk.sources.files import write_parquet
from shelftalk.sources.stop_words import load_stop_words
from shelftalk.streaming import appending, arrivals, live_tables

Report = dict[str, Any] | None

_JSON_INPUT_HELP = "file, folder or glob of JSON lines"
_STOP_WORDS_HELP = (
    "file with one stop word per line (default: the built-in English list)"
)
_PREDICTION_TARGETS = {
    "rating": predictors.RATING,
    "sentiment": predictors.SENTIMENT,
    "helpfulness": predictors.HELPFULNESS,
}
_APPEND_STREAMS = ("preprocess", "scores")
_LIVE_TABLES = {
    "book-counts": live_tables.BookCounts,
    "most-helpful": live_tables.MostHelpfulReviews,
    "term-weights": live_tables.TermWeights,
    "daily-profile": live_tables.DailyProfile,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its report, if any, as JSON."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        _describe_queries(args.name)
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelftalk").setLevel(logging.INFO)
    report = args.run(
        get_spark(
            f"shelftalk {args.command}", args.master, args.log_level, dict(args.conf)
        ),
        args,
    )
    if report is not None:
        print(json.dumps(report, indent=2))


def _describe_queries(query_name: str | None) -> None:
    for name, query in get_queries().items():
        if query_name is None:
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        elif query_name == name:
            print(inspect.getdoc(query))


def _audit(spark: SparkSession, args: Namespace) -> Report:
    """Audit every line of a raw export and quarantine those that sampling would drop."""
    return audit.run(spark, args.input, args.output)


def _sample(spark: SparkSession, args: Namespace) -> Report:
    """Sample whole books from a raw export."""
    return sample.run(spark, args.input, args.output, _rules(args), args.single_file)


def _preprocess(spark: SparkSession, args: Namespace) -> Report:
    """Clean sampled reviews and filter them by text length."""
    return preprocess.run(
        spark, args.input, args.output, _get_length_limits(args), args.single_file
    )


def _vectorize(spark: SparkSession, args: Namespace) -> Report:
    """Score the sentences of preprocessed reviews and nest them by review and book."""
    options = {"by_review": args.by_review, "min_token_length": args.min_token_length}
    return vectorize.run(
        spark, args.input, args.output, args.stop_words, args.single_file, **options
    )


def _run_pipeline(spark: SparkSession, args: Namespace) -> Report:
    """Sample, preprocess and vectorize, skipping completed stages."""
    return chain.run(
        spark,
        args.input,
        args.output,
        args.stop_words,
        _rules(args),
        _get_length_limits(args),
    )


def _summarize(spark: SparkSession, args: Namespace) -> Report:
    """Summarize each book from the output of the vectorize command."""
    return summarize.run(
        spark, args.input, args.output, args.sentences, args.single_file
    )


def _merge_feed(spark: SparkSession, args: Namespace) -> Report:
    """Upsert reviews into a store, and refresh its term statistics and capped corpus."""
    return merge_feed.run(spark, args.export, args.feed, args.store, args.stop_words)


def _predict(spark: SparkSession, args: Namespace) -> Report:
    """Score reviews with a saved model."""
    return predict.run(
        spark, _PREDICTION_TARGETS[args.target], args.model, args.input, args.output
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    query = get_queries()[args.name]
    if args.keep and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} has nothing to keep beside its result.")
    _write_or_show(
        (
            query(spark, args.data_dir, output_dir=args.keep)
            if args.keep
            else query(spark, args.data_dir)
        ),
        args,
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream files from a directory, resuming from the last checkpoint."""
    if args.kind in ("preprocess", "book-counts"):
        stream_df = arrivals.read_raw_review_stream(
            spark, args.input, args.files_per_batch
        )
    else:
        schema = (
            schemas.FEED_MESSAGE
            if args.kind in ("scores", "daily-profile")
            else schemas.REVIEW
        )
        stream_df = arrivals.read_parquet_stream(
            spark, args.input, schema, args.files_per_batch
        )

    checkpoint_path = f"{args.output}/_checkpoint"
    if args.kind == "preprocess":
        query = appending.preprocess_stream(
            stream_df, args.output, checkpoint_path, args.every
        )
    elif args.kind == "scores":
        if not args.vocabulary or args.stop_words:
            raise SystemExit(
                "Scoring needs --vocabulary, and takes its stop words from there."
            )
        query = appending.score_deliveries(
            stream_df, args.vocabulary, args.output, checkpoint_path, args.every
        )
    elif args.kind == "term-weights":
        stop_words = load_stop_words(spark, args.stop_words)
        query = live_tables.TermWeights(spark, args.output, stop_words).follow(
            stream_df, args.every
        )
    else:
        query = _LIVE_TABLES[args.kind](spark, args.output).follow(
            stream_df, args.every
        )
    query.awaitTermination()


def _read_live_table(spark: SparkSession, args: Namespace) -> None:
    """Read a table maintained by a stream, as of its latest micro-batch."""
    _write_or_show(_LIVE_TABLES[args.kind](spark, args.table).read(), args)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_parquet(df, args.output, args.mode)
    else:
        df.show(truncate=80)


def _rules(args: Namespace) -> SamplingRules:
    return SamplingRules(args.min_reviews, args.cap, args.target, args.seed)


def _get_length_limits(args: Namespace) -> LengthLimits:
    return LengthLimits(args.shortest, args.longest)


def _parse_setting(argument: str) -> tuple[str, str]:
    name, separator, value = argument.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="shelftalk", description="Sample, clean, score and summarize book reviews."
    )
    parser.add_argument(
        "--master",
        help="Spark master (default: that of spark-submit, or all local cores)",
    )
    parser.add_argument("--log-level", default="WARN", help="Spark's log level")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable[..., Report],
        *arg_adders: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in arg_adders:
            add_arguments(subparser)
        return subparser

    add_command("audit", _audit, _add_path_args)

    target_options = {
        "type": int,
        "default": DEFAULT_RULES.target,
        "help": "number of reviews to reach",
    }
    sample_parser = add_command(
        "sample", _sample, _add_sampling_args, _add_single_file_arg
    )
    sample_parser.add_argument("input", help=_JSON_INPUT_HELP)
    sample_parser.add_argument(
        "output", nargs="?", default=sample.DEFAULT_OUTPUT, help="folder to replace"
    )
    sample_parser.add_argument("target", nargs="?", **target_options)

    add_command(
        "preprocess",
        _preprocess,
        _add_path_args,
        _add_length_limit_args,
        _add_single_file_arg,
    )
    add_command(
        "vectorize",
        _vectorize,
        _add_path_args,
        _add_stop_words_arg,
        _add_single_file_arg,
        _add_vectorize_args,
    )
    add_command(
        "chain",
        _run_pipeline,
        _add_path_args,
        _add_stop_words_arg,
        _add_sampling_args,
        _add_length_limit_args,
    ).add_argument("--target", **target_options)

    summarize_parser = add_command(
        "summarize", _summarize, _add_path_args, _add_single_file_arg
    )
    summarize_parser.add_argument(
        "--sentences", type=int, default=5, help="sentences per book"
    )

    add_command("merge-feed", _merge_feed, _add_store_args, _add_stop_words_arg)
    add_command("predict", _predict, _add_model_args)
    queries_parser = subparsers.add_parser(
        "queries", help="List the ready-made queries, or describe one."
    )
    queries_parser.add_argument(
        "name", nargs="?", choices=sorted(get_queries()), metavar="name"
    )
    add_command("query", _query, _add_query_args, _add_output_args)
    add_command("stream", _stream, _add_stream_args)
    add_command("current", _read_live_table, _add_live_table_args, _add_output_args)
    return parser


def _add_path_args(parser: ArgumentParser) -> None:
    parser.add_argument("input", help=_JSON_INPUT_HELP)
    parser.add_argument(
        "output", help="folder to write; what the job wrote there before is replaced"
    )


def _add_stop_words_arg(parser: ArgumentParser) -> None:
    parser.add_argument("stop_words", nargs="?", help=_STOP_WORDS_HELP)


def _add_single_file_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--single-file",
        action="store_true",
        help="write one file; for small results only",
    )


def _add_vectorize_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--by-review",
        action="store_true",
        help="write a line per review; for books without a cap",
    )
    parser.add_argument(
        "--min-token-length",
        type=int,
        default=MIN_TOKEN_LENGTH,
        help="least characters of a token",
    )


def _add_sampling_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--min-reviews",
        type=int,
        default=DEFAULT_RULES.min_reviews,
        help="reviews that a book needs",
    )
    parser.add_argument(
        "--cap",
        type=int,
        default=DEFAULT_RULES.cap,
        help="most reviews kept of one book",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_RULES.seed,
        help="seed of the order of the draw",
    )


def _add_length_limit_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--shortest",
        type=int,
        default=DEFAULT_LIMITS.shortest,
        help="least characters of a text",
    )
    parser.add_argument(
        "--longest",
        type=int,
        default=DEFAULT_LIMITS.longest,
        help="most characters of a text",
    )


def _add_store_args(parser: ArgumentParser) -> None:
    parser.add_argument("export", help="Parquet reviews from which a new store starts")
    parser.add_argument("feed", help="Parquet messages to apply")
    parser.add_argument("store", help="folder of the stored tables")


def _add_model_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "target", choices=_PREDICTION_TARGETS, help="what the model predicts"
    )
    parser.add_argument(
        "model", help="folder that the training query wrote with --keep"
    )
    parser.add_argument("input", help="Parquet reviews")
    parser.add_argument("output", help="Parquet folder to replace")


def _add_query_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=sorted(get_queries()),
        metavar="name",
        help="see the command 'queries'",
    )
    parser.add_argument(
        "data_dir", help="folder with reviews.parquet and the other tables"
    )
    parser.add_argument(
        "--keep",
        help="folder for the model, table or quarantine that the query also produces",
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "output",
        nargs="?",
        help="Parquet folder for the result (default: show its first rows)",
    )
    parser.add_argument(
        "--mode",
        default="errorifexists",
        choices=("errorifexists", "overwrite", "append", "ignore"),
    )


def _add_stream_args(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=[*_APPEND_STREAMS, *_LIVE_TABLES])
    parser.add_argument("input", help="folder in which files arrive")
    parser.add_argument("output", help="folder for the result and the checkpoint")
    parser.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes' (default: catch up and stop)",
    )
    parser.add_argument("--files-per-batch", type=int, default=arrivals.FILES_PER_BATCH)
    parser.add_argument("--stop-words", help=f"for term-weights: {_STOP_WORDS_HELP}")
    parser.add_argument(
        "--vocabulary", help="for scores: the folder that 'query term_idf --keep' wrote"
    )


def _add_live_table_args(parser: ArgumentParser) -> None:
    parser.add_argument("kind", choices=_LIVE_TABLES)
    parser.add_argument("table", help="the stream's output folder")
