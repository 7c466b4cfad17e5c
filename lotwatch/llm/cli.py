"""Corpus jobs that run on their own. See ``python -m lotwatch.llm --help``.

Each reads one table of a data folder and writes new Parquet tables; none is ever overwritten.
"""

from __future__ import annotations

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lotwatch.llm import (
    collocations,
    conversation_repair,
    phrase_counts,
    queries,
    url_filter,
)
from lotwatch.llm.repair_grammar import Costs
from lotwatch.llm.tables import CONVERSATIONS, DOCUMENTS, PAGES
from lotwatch.scaling.workspace import written_table
from lotwatch.session import build_session
from lotwatch.sources import files
from lotwatch.sources.tables import read_table, table_path


def repair_conversations(spark: SparkSession, args: Namespace) -> None:
    """Write the repaired conversations, and a report with each one's faults and edits."""
    costs = Costs(*(getattr(args, f"{edit}_cost") for edit in Costs._fields))
    given = read_table(spark, args.data, CONVERSATIONS)
    repairs = written_table(conversation_repair.repair_conversations(given, costs))
    turns = conversation_repair.repaired_turns(repairs)
    turns.write.parquet(table_path(args.output, CONVERSATIONS))
    report = conversation_repair.repair_report(repairs)
    report.write.parquet(files.join(args.output, "repair_report.parquet"))


def filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Write the pages that lists of rules and of blocked urls allow."""
    lines = spark.read.schema("value string").text
    rules = url_filter.parse_rules(lines(args.rules))
    if malformed := rules.filter("host IS NULL").first():
        raise ValueError(f"not a rule: {malformed.line!r}")
    blocked = lines(args.blocked).selectExpr("trim(value) AS url")
    url_list = url_filter.compile_url_list(rules, blocked)
    allowed = url_filter.drop_blocked(read_table(spark, args.data, PAGES), url_list)
    allowed.write.parquet(table_path(args.output, PAGES))


def mine_collocations(spark: SparkSession, args: Namespace) -> None:
    """Write each language's most tightly bound phrases."""
    docs = read_table(spark, args.data, DOCUMENTS)
    counts = phrase_counts.count_phrases(docs, args.max_words, args.min_count)
    best = collocations.top_collocations(
        collocations.score_collocations(counts), args.top
    )
    best.write.parquet(files.join(args.output, "collocations.parquet"))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lotwatch.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(job: Callable[[SparkSession, Namespace], None]) -> Callable:
        name = job.__name__.replace("_", "-")
        subparser = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder with tables as <name>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="folder for the new tables"
        )
        return subparser.add_argument

    option = command(repair_conversations)
    for edit, cost in Costs()._asdict().items():
        option(f"--{edit}-cost", type=int, default=cost, help="default: %(default)s")
    option = command(filter_urls)
    option("--rules", nargs="+", default=[], help="text files with a rule on each line")
    option(
        "--blocked", nargs="+", default=[], help="text files with a url on each line"
    )
    option = command(mine_collocations)
    option("--max-words", type=int, default=queries.PHRASE_WORDS, help="longest phrase")
    option(
        "--min-count",
        type=int,
        default=queries.MIN_PHRASE_COUNT,
        help="fewest occurrences",
    )
    option(
        "--top",
        type=int,
        default=queries.PHRASES_PER_LANGUAGE,
        help="phrases per language",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.job(spark or build_session(f"lotwatch {args.command}"), args)
