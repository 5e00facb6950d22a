"""Run Gleaner's jobs and queries. Paths may be any that Spark can reach."""

import argparse
import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gleaner.functions.html import BOOTSTRAP_FILES, StylesheetRule
from gleaner.operators.adoption import MIN_SITES
from gleaner.operators.words import KEYWORDS
from gleaner.plans.archives import jobs as archive_jobs
from gleaner.plans.archives import sequence_jobs
from gleaner.plans.catalog import all_queries
from gleaner.plans.crawl import jobs as crawl_jobs
from gleaner.plans.geo import jobs as geo_jobs
from gleaner.plans.recommender import jobs as recommender_jobs
from gleaner.plans.text import jobs as text_jobs
from gleaner.session import build_session
from gleaner.sources import blocks
from gleaner.sources.archives import read_archives, stream_archives
from gleaner.sources.countries import read_countries
from gleaner.sources.feeds import stream_lines
from gleaner.sources.merge_table import MergeTable
from gleaner.streaming import crawl as crawl_streams
from gleaner.streaming import text as text_streams
from gleaner.streaming import trades as trade_streams
from gleaner.streaming.runner import TIMED_RUN_SECONDS, Schedule


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and print or save the table that it returns."""
    args = _build_parser().parse_args(arguments)
    overrides = dict(setting.split("=", 1) for setting in args.conf)
    result = args.run(build_session(f"gleaner {args.command}", overrides), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=80)


def ratio_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank country domains by their share of Bootstrap sites, from archive files."""
    countries = read_countries(spark, args.countries)
    rule = StylesheetRule(args.needles)
    return crawl_jobs.write_ratio_report(
        spark, args.archives, args.output, countries, args.min_sites, rule
    ).orderBy("position")


def follow_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the Bootstrap ratios current while archive files arrive."""
    frames = stream_archives(spark, args.archives, keep=blocks.page_heads)
    countries = read_countries(spark, args.countries)
    schedule = Schedule(seconds=args.seconds)
    rule = StylesheetRule(args.needles)
    return crawl_streams.track_ratios(
        frames, countries, args.output, schedule, args.min_sites, rule
    )


def load_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the records of archive files as a table."""
    load = (
        archive_jobs.summarize_archives if args.summary else archive_jobs.load_archives
    )
    return load(spark, args.archives, args.output, strict=args.strict).records


def import_crawl(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store archive files as one crawl of the table that the crawl queries read."""
    return archive_jobs.import_crawl(spark, args.archives, args.label, args.data_dir)


def check_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the damaged archive files, with a reason each."""
    frames = read_archives(spark, args.archives, keep=blocks.no_blocks)
    return archive_jobs.quarantine_damaged(frames, args.output).filter("damaged")


def convert_archives(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store archive files as SequenceFiles, which many tasks can read at once."""
    records = sequence_jobs.convert_archives(spark, args.archives, args.output)
    return records.select("file_path", "seq_file", "record_key", "url")


def sequence_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Summarise or audit the archive records that SequenceFiles hold."""
    if args.audit:
        return sequence_jobs.audit_sequence_files(spark, args.files)
    return sequence_jobs.summarize_sequence_files(spark, args.files)


def art_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer SQL over the views addresses, artworks and matches, made from two CSV exports."""
    addresses = geo_jobs.load_addresses(
        spark, args.addresses, multiline=not args.splittable
    )
    artworks = geo_jobs.load_artworks(
        spark, args.artworks, multiline=not args.splittable
    )
    return geo_jobs.run_sql_query(artworks, addresses, args.question)


def word_count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count every word in a folder of text files."""
    return text_jobs.write_word_counts(spark, args.input, args.output)


def keyword_count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count keywords in a folder of text files, crediting each word once."""
    return text_jobs.write_keyword_counts(spark, args.input, args.output, args.keywords)


def keyword_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Total keywords in all their spellings from the output of word-count."""
    return text_jobs.sum_stored_keyword_counts(spark, args.counts, args.keywords)


def follow_words(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep word counts current while lines arrive in a folder or on socket://host:port."""
    lines = stream_lines(spark, args.source)
    return text_streams.track_word_counts(
        lines, args.output, Schedule(seconds=args.seconds)
    )


def follow_sales(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the trade lines of a folder or socket://host:port as sales, quarantining the rest."""
    feed = stream_lines(spark, args.source)
    sales, _ = trade_streams.record_sales(
        feed, args.output, Schedule(seconds=args.seconds)
    )
    return sales


def top_materials(spark: SparkSession, args: Namespace) -> DataFrame:
    """Print the leading materials of a folder or socket://host:port every five seconds."""
    feed = stream_lines(spark, args.source)
    schedule = Schedule(seconds=args.seconds)
    return trade_streams.track_leaders(feed, args.output, schedule, echo=True)


def obsolete_folders(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the folders of a stream's table that earlier runs left behind and that can go."""
    folders = MergeTable(spark, args.table, schema="").obsolete_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit and save the vacancy model from a Parquet click log."""
    return recommender_jobs.train_vacancy_model(
        spark.read.parquet(args.clicks), args.model
    ).factors


def recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write ten vacancies per candidate from a saved model, leaving out those already clicked."""
    history = spark.read.parquet(args.clicks)
    return recommender_jobs.publish_vacancy_lists(args.model, history, args.output)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a folder of Parquet tables."""
    options = {
        option.name: getattr(args, option.name)
        for option in _get_optional_parameters(args.query)
    }
    return args.query(spark, args.data_dir, **options)


def _build_parser() -> argparse.ArgumentParser:
    result = argparse.ArgumentParser(add_help=False)
    result.add_argument("--rows", type=int, default=20, help="how many rows to print")
    result.add_argument(
        "--save", metavar="PATH", help="write all rows to a new Parquet table"
    )
    ratios = argparse.ArgumentParser(add_help=False)
    ratios.add_argument(
        "--countries", metavar="PATH", help="Parquet lookup of tld and country"
    )
    ratios.add_argument(
        "--min-sites", type=int, default=MIN_SITES, help="sites a domain needs"
    )
    ratios.add_argument(
        "--needles", nargs="+", default=BOOTSTRAP_FILES, help="stylesheet names"
    )
    keywords = argparse.ArgumentParser(add_help=False)
    keywords.add_argument("--keywords", nargs="+", default=KEYWORDS)
    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--seconds",
        type=float,
        nargs="?",
        const=TIMED_RUN_SECONDS,
        help="run this long (%(const)s if no number follows; inf for ever), not to the input's end",
    )

    parser = argparse.ArgumentParser(prog="gleaner", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add(run: Callable, positionals: str, *parents) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        command = commands.add_parser(name, parents=parents, **_build_help_kwargs(run))
        for positional in positionals.split():
            command.add_argument(positional)
        command.set_defaults(run=run)
        return command

    add(ratio_report, "archives output", ratios, result)
    add(follow_archives, "archives output", ratios, timed, result)
    load = add(load_archives, "archives output", result)
    load.add_argument(
        "--summary", action="store_true", help="keep only URL, length and type"
    )
    load.add_argument("--strict", action="store_true", help="fail on a damaged file")
    add(import_crawl, "archives label data_dir", result)
    add(check_archives, "archives output", result)
    add(convert_archives, "archives output", result)
    pairs = add(sequence_files, "files", result)
    pairs.add_argument(
        "--audit", action="store_true", help="check digests, URIs and header sizes"
    )
    art = add(art_sql, "addresses artworks question", result)
    art.add_argument(
        "--splittable", action="store_true", help="no value has a line break"
    )
    add(word_count, "input output", result)
    add(keyword_count, "input output", keywords, result)
    add(keyword_totals, "counts", keywords, result)
    add(follow_words, "source output", timed, result)
    add(follow_sales, "source output", timed, result)
    add(top_materials, "source output", timed, result)
    add(obsolete_folders, "table", result)
    add(train, "clicks model", result)
    add(recommend, "model clicks output", result)
    _add_query_subcommands(add(query, ""), result)
    return parser


def _add_query_subcommands(
    command: argparse.ArgumentParser, shared: argparse.ArgumentParser
) -> None:
    """Each query becomes a subcommand whose options are its keyword parameters."""
    names = command.add_subparsers(metavar="NAME", required=True)
    for name, function in all_queries().items():
        parser = names.add_parser(
            name, parents=[shared], **_build_help_kwargs(function)
        )
        parser.add_argument("data_dir")
        parser.set_defaults(query=function)
        for option in _get_optional_parameters(function):
            flag = "--" + option.name.replace("_", "-")
            if option.default is False:
                parser.add_argument(flag, action="store_true")
            else:
                kind = str if option.default is None else type(option.default)
                parser.add_argument(flag, type=kind, default=option.default)


def _get_optional_parameters(function: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _build_help_kwargs(function: Callable) -> dict[str, str]:
    return {
        "description": function.__doc__,
        "help": function.__doc__.replace("%", "%%"),
    }
