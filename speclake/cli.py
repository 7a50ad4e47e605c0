"""The command line: `python -m speclake <job> ...`."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from speclake.operators.sampling import DEFAULT_SEED
from speclake.plans.code_repair import repair_codes
from speclake.plans.compaction import compact_zone
from speclake.plans.daily import run_daily_load
from speclake.plans.inbound_report import validate_inbound
from speclake.plans.ingest import ingest_backlog, ingest_latest
from speclake.plans.load_report import LoadReport, validate_standardized
from speclake.plans.publishing import Limits, publish_loads
from speclake.plans.recovery import recover_listings
from speclake.plans.rules import Rules
from speclake.plans.standardize import backfill, read_devices, standardize_day
from speclake.plans.takeover import take_over
from speclake.session import build_session
from speclake.sources.csv_tables import export_csv, read_csv
from speclake.sources.files import is_hidden, list_files
from speclake.sources.zones import FORMAT_OPTIONS, Zone
from speclake.streaming.zones import watch_drop_folder
from speclake.tournament.draws import build_match_table, draw_teams, export_tournament
from speclake.tournament.standings import leaderboard

PATH_HELP = {
    "drop": "the folder that suppliers deliver CSV files to",
    "raw": "the raw zone",
    "standardized": "the standardized zone",
    "quarantine": "the zone for lines that are no valid records",
    "reports": "the folder to write reports to",
    "checkpoint": "the folder in which the stream notes its progress",
    "target": "the folder to write to",
    "surnames": "a CSV table with the one column surname",
    "teams": "a CSV table of team_id,team_name",
    "matches": "a CSV table of match_number,winner,loser",
}


class Jobs:
    """The jobs, bound to a session and to the parsed arguments. Each prints a short summary."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    def daily(self) -> None:
        """Report on the newest delivery, land it, standardize it and reconcile it with history."""
        zones = self._zone("raw"), self._zone("standardized")
        _show_report(
            run_daily_load(
                self.args.drop,
                *zones,
                self.args.reports,
                self._rules(),
                self.args.multi_line,
            )
        )

    def validate_inbound(self) -> None:
        """Compare the newest delivery with the newest raw load."""
        report = validate_inbound(
            self.args.drop, self._zone("raw"), self.args.reports, self.args.multi_line
        )
        report["profile_comparison"].show(truncate=False)
        report["column_changes"].show(truncate=False)

    def ingest(self) -> None:
        """Land the newest delivery in the raw zone."""
        day = ingest_latest(
            self.args.drop,
            self._zone("raw"),
            self._zone("quarantine"),
            self.args.multi_line,
        )
        print(f"Landed {day}.")

    def ingest_backlog(self) -> None:
        """Land the newest delivery of every day that is not landed yet."""
        zones = self._zone("raw"), self._zone("quarantine")
        days = ingest_backlog(self.args.drop, *zones, multi_line=self.args.multi_line)
        days.orderBy("load_date", ascending=False).show(truncate=False)

    def watch(self) -> None:
        """Land every CSV delivery that is new since the last look, late and superseded ones too."""
        for file in list_files(self.spark, self.args.drop, hidden=True):
            if is_hidden(file.name) and file.name.endswith(".csv"):
                print(
                    f"Not watching {file.name}: a stream does not see such a name. Rename it, or use ingest."
                )
        job = watch_drop_folder(
            self.args.drop,
            self._zone("raw"),
            self._zone("quarantine"),
            self.args.checkpoint,
        )
        job.start(self.args.every).awaitTermination()

    def standardize(self) -> None:
        """Standardize one raw day."""
        day = standardize_day(
            self._zone("raw"), self._zone("standardized"), self._rules(), self.args.day
        )
        print(f"Standardized {day}.")

    def backfill(self) -> None:
        """Standardize every raw day that is new, has changed or was left unfinished."""
        days = backfill(self._zone("raw"), self._zone("standardized"), self._rules())
        print(f"Rebuilt {', '.join(map(str, days)) or 'nothing'}.")

    def validate_standardized(self) -> None:
        """Reconcile one standardized day with all others."""
        _show_report(
            validate_standardized(
                self._zone("standardized"),
                self.args.reports,
                self._rules(),
                self.args.day,
            )
        )

    def compact(self) -> None:
        """Convert the raw zone's new and changed days into a Parquet zone, checked by control totals."""
        totals = compact_zone(
            self._zone("raw"), Zone(self.spark, self.args.target, "parquet")
        )
        totals.orderBy("load_date", ascending=False).show(truncate=False)

    def take_over(self) -> None:
        """Standardize a raw zone that other tools wrote, under the headers that their readers expect."""
        days = take_over(
            self._zone("raw"),
            self._zone("standardized"),
            self._rules(),
            self.args.id_column,
        )
        print(f"Rebuilt {', '.join(map(str, days)) or 'nothing'}.")

    def publish(self) -> None:
        """Copy the standardized loads that pass their checks to <target>/published, and the others to <target>/held."""
        limits = Limits(
            self.args.max_bad_codes, self.args.min_volume, self.args.max_drift
        )
        devices = read_devices(self._zone("standardized"), self._rules())
        decisions = publish_loads(devices, *self._targets("published", "held"), limits)
        decisions.orderBy("load_date", ascending=False).show(truncate=False)

    def repair_codes(self) -> None:
        """Write the standardized zone with sound codes to <target>/repaired, beside its quarantine and changes."""
        rules = self._rules()
        devices = read_devices(self._zone("standardized"), rules)
        changes = repair_codes(
            devices, rules, *self._targets("repaired", "quarantine", "changes")
        )
        changes.groupBy("action").count().show()

    def recover(self) -> None:
        """Add the listings that were dropped for a mistyped brand to the standardized zone."""
        zones = self._zone("standardized"), self._zone("quarantine")
        recover_listings(self._zone("raw").read(), *zones, self._rules()).groupBy(
            "repair"
        ).count().show()

    def draw_tournament(self) -> None:
        """Draw teams and their matches, and export both as CSV tables."""
        surnames = read_csv(self.spark, self.args.surnames, "surname string")
        teams = draw_teams(surnames, self.args.team_count, self.args.seed)
        export_tournament(
            teams,
            build_match_table(teams, self.args.match_count, self.args.seed),
            self.args.target,
        )
        print(f"Wrote teams and matches to {self.args.target}.")

    def leaderboard(self) -> None:
        """Export the teams by matches won, and show the first places."""
        teams = read_csv(
            self.spark, self.args.teams, "team_id bigint, team_name string"
        )
        matches = read_csv(
            self.spark,
            self.args.matches,
            "match_number bigint, winner bigint, loser bigint",
        )
        export_csv(
            leaderboard(matches, teams), f"{self.args.target}/leaderboard"
        ).orderBy("place").show(truncate=False)

    def _zone(self, name: str) -> Zone:
        return Zone(self.spark, getattr(self.args, name), self.args.format)

    def _targets(self, *names: str) -> list[Zone]:
        return [
            Zone(self.spark, f"{self.args.target}/{name}", self.args.format)
            for name in names
        ]

    def _rules(self) -> Rules:
        if not self.args.brands:
            return Rules(corrected=self.args.corrected)
        brands = read_csv(
            self.spark, self.args.brands, "mobile_brand string, mobile_prefix string"
        )
        return Rules.from_brands(brands, self.args.corrected)


def build_parser() -> argparse.ArgumentParser:
    """The parser, with one subcommand per job."""
    root = argparse.ArgumentParser(
        prog="speclake", description="Device catalogue and tournament jobs on Spark."
    )
    commands = root.add_subparsers(required=True, metavar="job")

    def add(
        job: Callable, *paths: str, rules: bool = False, day: bool = False
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in paths:
            command.add_argument(f"--{name}", required=True, help=PATH_HELP[name])
        if {"raw", "standardized"} & set(paths):
            command.add_argument(
                "--format",
                choices=FORMAT_OPTIONS,
                default="csv",
                help="the zones' file format",
            )
        if "drop" in paths and job is not Jobs.watch:
            command.add_argument(
                "--multi-line",
                action="store_true",
                help="let quoted fields hold line breaks",
            )
        if rules:
            command.add_argument(
                "--brands",
                help="your own brand list: a CSV file of mobile_brand,mobile_prefix",
            )
            command.add_argument(
                "--corrected",
                action="store_true",
                help="keep fractions and units when parsing",
            )
        if day:
            command.add_argument(
                "--day",
                type=date.fromisoformat,
                help="YYYY-MM-DD; the newest day by default",
            )
        return command

    add(Jobs.daily, "drop", "raw", "standardized", "reports", rules=True)
    add(Jobs.validate_inbound, "drop", "raw", "reports")
    add(Jobs.ingest, "drop", "raw", "quarantine")
    add(Jobs.ingest_backlog, "drop", "raw", "quarantine")
    watch = add(Jobs.watch, "drop", "raw", "quarantine", "checkpoint")
    watch.add_argument(
        "--every", help="keep running and look at this interval, such as '5 minutes'"
    )
    add(Jobs.standardize, "raw", "standardized", rules=True, day=True)
    add(Jobs.backfill, "raw", "standardized", rules=True)
    add(Jobs.validate_standardized, "standardized", "reports", rules=True, day=True)
    add(Jobs.compact, "raw", "target")
    takeover = add(Jobs.take_over, "raw", "standardized", rules=True)
    takeover.add_argument(
        "--id-column",
        help="the column that holds the source order; by default that of the files",
    )
    publish = add(Jobs.publish, "standardized", "target", rules=True)
    limits = Limits()
    publish.add_argument(
        "--max-bad-codes",
        type=float,
        default=limits.bad_code_share,
        help="as a share of the rows",
    )
    publish.add_argument(
        "--min-volume",
        type=float,
        default=limits.volume_share,
        help="as a share of the baseline",
    )
    publish.add_argument(
        "--max-drift",
        type=float,
        default=limits.drift,
        help="of any monitored column, from 0 to 1",
    )
    add(Jobs.repair_codes, "standardized", "target", rules=True)
    add(Jobs.recover, "raw", "standardized", "quarantine", rules=True)
    draw = add(Jobs.draw_tournament, "surnames", "target")
    draw.add_argument("--team-count", type=int, default=20)
    draw.add_argument(
        "--match-count",
        type=int,
        help="by default all pairs and one rematch for every 19 of them",
    )
    draw.add_argument("--seed", type=int, default=DEFAULT_SEED)
    add(Jobs.leaderboard, "teams", "matches", "target")
    return root


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. A problem with its input ends the program with a one-line message."""
    args = build_parser().parse_args(argv)
    try:
        args.job(Jobs(build_session(), args))
    except ValueError as problem:
        raise SystemExit(f"speclake: {problem}") from problem


def _show_report(report: LoadReport) -> None:
    report.mobile_code_comparison.show(truncate=False)
    if not report.skipped_files.isEmpty():
        report.skipped_files.show(truncate=False)
