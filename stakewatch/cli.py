"""The command line from which a scheduler starts the jobs."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stakewatch.analysis.alerts import ANALYST_RULE, TRADER_RULE, AlertRule
from stakewatch.functions.times import MINUTE_MS
from stakewatch.models.classifier import QUICK_HYPERPARAMETERS, Settings
from stakewatch.models.training_sets import SetDesign
from stakewatch.models.tuning import PARAM_GRIDS
from stakewatch.plans.backfill import Backfill, ServiceBackfill
from stakewatch.plans.daily import (
    DailyJob,
    ResponseSource,
    TableSource,
    explain_daily_scores,
)
from stakewatch.plans.monthly import MonthlyJob, stage_winners, load_winning_bets
from stakewatch.queries import (
    accounts,
    alerts,
    evaluation,
    features,
    history,
    ingest,
    labels,
    streams,
    training,
)
from stakewatch.queries.common import resolve_deployment
from stakewatch.schemas import SETTLED_STATES
from stakewatch.session import build_session
from stakewatch.sources.fraud_list import load_fraud_list
from stakewatch.sources.service import (
    REQUEST_MS,
    Fetch,
    ResponseLog,
    fetch_slices,
    http_fetch,
    subdivide,
)
from stakewatch.sources.slices import Slices
from stakewatch.sources.stores import BatchTable
from stakewatch.sources.tables import InputTables, write_table


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ready-made query by its name."""
    return {
        name: query
        for module in (
            ingest,
            features,
            alerts,
            history,
            labels,
            training,
            evaluation,
            accounts,
            streams,
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_fetcher(options: Namespace) -> Fetch:
    return http_fetch(
        options.url,
        json.loads(options.headers.read_text()) if options.headers else {},
        options.states,
    )


def fetch(tables: InputTables, options: Namespace) -> None:
    """Fetch one day's slices from the bet service into OUTPUT/responses/DATE."""
    spark = tables.spark
    day = options.date.isoformat()
    log = ResponseLog(BatchTable(spark, f"{options.output}/response_log/{day}"))
    ranges = subdivide(
        Slices.of_day(options.date).table(spark), options.request_minutes * MINUTE_MS
    )
    incomplete = fetch_slices(ranges, _build_fetcher(options), log)
    write_table(log.best_responses(ranges), f"{options.output}/responses/{day}")
    if n_incomplete := incomplete.count():
        raise SystemExit(
            f"{n_incomplete} requests of {day} still lack a good answer; run this again to retry them"
        )


def daily(tables: InputTables, options: Namespace) -> None:
    """Score and report a day's bets, or work off the unfinished days of a range."""
    source = (
        ResponseSource(options.responses)
        if options.responses
        else TableSource(tables.path("raw_bets"))
    )
    job = DailyJob(
        tables.spark,
        source,
        resolve_deployment(tables, options.output).locations,
        AlertRule(options.min_prob, options.min_profit),
        write_features=not options.alerts_only,
        analyst_rule=(
            None
            if options.extended is None
            else AlertRule(options.min_prob, options.extended)
        ),
    )
    if options.until:
        job.catch_up(options.date, options.until)
    else:
        job.run(options.date)
    job.finished_days().orderBy("batch_date", ascending=False).show()


def explain(tables: InputTables, options: Namespace) -> None:
    """Explain the scores of a day that the daily job has seen, with the model in use, in OUTPUT/explanations."""
    deployment = resolve_deployment(tables, options.output)
    explained = deployment.table("explanations").write(
        explain_daily_scores(deployment, options.date), options.date.isoformat()
    )
    explained.filter("flagged").select(
        "id", "customer_id", "prob_1", "daily_profit"
    ).show()


def monthly(tables: InputTables, options: Namespace) -> None:
    """Retrain, tune and validate the model on the history and all that the daily job has added."""
    spark = tables.spark
    deployment = resolve_deployment(tables, options.output)
    fraud_ids = (
        load_fraud_list(spark, options.fraud_list, strict=True)
        if options.fraud_list
        else tables.fraud_ids
    )
    if options.stored_features:
        winners = load_winning_bets(deployment.features_path, fraud_ids)
    else:
        winners = stage_winners(deployment.history.read(), fraud_ids)
    design = SetDesign(options.cutoff, options.exclude_months, options.negatives)
    baseline = QUICK_HYPERPARAMETERS if options.grid == "quick" else Settings()
    job = MonthlyJob(spark, f"{options.output}/monthly")
    job.run(winners, design, PARAM_GRIDS[options.grid], baseline, options.recall).show()
    if options.publish and not job.publish(
        deployment.registry, None if options.force else deployment.model()
    ):
        raise SystemExit(
            "the model in use ranks the validation set better, so it stays; --force replaces it anyway"
        )


def backfill(tables: InputTables, options: Namespace) -> None:
    """Land the bets up to the end of a day, from raw_bets or the service, resuming an earlier such backfill."""
    name = (
        f"{options.since}_{options.date}" if options.since else options.date.isoformat()
    )
    path = f"{options.output}/backfill/{name}"
    last_day = Slices.of_day(options.date)
    slices = (
        Slices.of_days(options.since, options.date)
        if options.since
        else Slices(last_day.end_ms)
    )
    if not options.url:
        print(
            "Landed chunks:",
            Backfill(tables.raw_bets, slices, path, states=options.states).run(
                options.max_chunks
            ),
        )
        return
    if not options.since:
        raise SystemExit("a backfill from the service needs --since")
    request_ms = options.request_minutes * MINUTE_MS
    job = ServiceBackfill(
        tables.spark, _build_fetcher(options), slices, path, options.states, request_ms
    )
    due = job.missing_chunks(options.max_chunks)
    print("Landed chunks:", landed := job.run(options.max_chunks))
    if landed != due:
        raise SystemExit(
            f"{len(due) - len(landed)} chunks still lack a good answer; run this again to retry them"
        )


def query(tables: InputTables, options: Namespace) -> None:
    """Run a ready-made query with the model in use. Its result goes to OUTPUT/queries/NAME."""
    run = get_named_queries()[options.name]
    folders = {
        "deployed": options.output,
        "output": f"{options.output}/query_files/{options.name}",
    }
    taken = {
        name: folder
        for name, folder in folders.items()
        if name in inspect.signature(run).parameters
    }
    write_table(
        run(tables.spark, tables.folder, **taken),
        f"{options.output}/queries/{options.name}",
    ).show()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stakewatch", description="Fraud detection for a betting exchange."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the input tables, which is only read",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder under which all jobs keep what they write",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable[[InputTables, Namespace], None]) -> Callable[..., object]:
        subparser = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    def service_options(option: Callable[..., object], required: bool) -> None:
        option("--url", required=required, help="the address of the bet service")
        option(
            "--headers",
            type=Path,
            help="a JSON file with the HTTP headers that carry the credentials",
        )
        option("--states", type=int, nargs="+", default=SETTLED_STATES)
        option(
            "--request-minutes",
            type=int,
            default=REQUEST_MS // MINUTE_MS,
            help="the time that one request covers",
        )

    option = command(fetch)
    option("date", type=date.fromisoformat)
    service_options(option, required=True)

    option = command(daily)
    option("date", type=date.fromisoformat)
    option("--until", type=date.fromisoformat, help="the last day of a range")
    option(
        "--responses",
        help="read the bets from this table of responses, where {date} stands for the day",
    )
    option(
        "--min-prob",
        type=float,
        help="instead of the threshold that the model was published with",
    )
    option("--min-profit", type=float, default=TRADER_RULE.min_profit)
    option(
        "--alerts-only",
        action="store_true",
        help="skip the feature tables, which saves most of the work",
    )
    floor = {
        "type": float,
        "nargs": "?",
        "const": ANALYST_RULE.min_profit,
        "metavar": "MIN_PROFIT",
    }
    option(
        "--extended",
        **floor,
        help="also write the analyst's report, with this profit floor or %(const)s",
    )

    option = command(explain)
    option("date", type=date.fromisoformat)

    option, design = command(monthly), SetDesign()
    option(
        "--cutoff",
        type=date.fromisoformat,
        default=design.cutoff,
        help="the first day of the validation period",
    )
    option(
        "--exclude-months", nargs="*", default=design.excluded_months, metavar="YYYY-MM"
    )
    option(
        "--negatives",
        type=int,
        default=design.n_negatives,
        help="the ordinary bets drawn for each set",
    )
    option("--grid", choices=PARAM_GRIDS, default="production")
    option(
        "--fraud-list",
        help="take the labels from this text file, with one bet id per line",
    )
    option(
        "--stored-features",
        action="store_true",
        help="train from the feature table of the last daily run",
    )
    option(
        "--recall",
        type=float,
        help="choose the threshold that catches this share of held-out fraud",
    )
    option(
        "--publish",
        action="store_true",
        help="make the tuned model the one in use, unless it is the worse one",
    )
    option("--force", action="store_true", help="publish without comparing the two")

    option = command(backfill)
    option("date", type=date.fromisoformat)
    option("--since", type=date.fromisoformat, help="the first day")
    service_options(option, required=False)
    option("--max-chunks", type=int, help="stop after this many chunks")

    option = command(query)
    option(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stakewatch").setLevel(logging.INFO)
    options.run(InputTables(spark or build_session(), options.data), options)
