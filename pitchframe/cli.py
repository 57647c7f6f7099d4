"""Command-line interface. Run `python -m pitchframe <command>`, or pass the same arguments via spark-submit."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Sequence
from dataclasses import MISSING, fields

from pyspark.sql import DataFrame

from pitchframe.analysis.publish import publish_analyses
from pitchframe.plans.audit import audit
from pitchframe.plans.clustering import recluster
from pitchframe.plans.curation import with_possession
from pitchframe.plans.folder import FolderCuration
from pitchframe.replay.single import ReplayRequest, export_replay
from pitchframe.schemas import MATCH, TEAMS
from pitchframe.session import build_session
from pitchframe.settings import MODELS, SHIPPED_SETTINGS_FILE

_DIR_OPTIONS = ("tracking_dir", "metadata_dir", "export_dir", "log_dir")
_OPTION_TYPES = {"int": int, "float": float, "str": str}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    overrides = {name: getattr(args, name) for name in ("model", *_DIR_OPTIONS)}
    try:
        result = args.command(
            FolderCuration(build_session(), args.settings, args.storage, **overrides),
            args,
        )
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    else:
        print(result)


def _curate(job: FolderCuration, args: Namespace) -> DataFrame:
    """Curate the named matches, or the whole tracking folder."""
    matches = args.matches[0] if len(args.matches) == 1 else args.matches or None
    return job.run(
        matches,
        save=args.save,
        teams=args.teams,
        output_name=args.output_name,
        resume=args.resume,
    )


def _repair(job: FolderCuration, args: Namespace) -> DataFrame:
    """Build Parquet copies of the feeds whose match has no valid Parquet source."""
    return job.repair_sources()


def _recluster(job: FolderCuration, args: Namespace) -> DataFrame:
    """Sort again the per-match outputs whose files overlap."""
    return recluster(job.warehouse().processed)


def _audit(job: FolderCuration, args: Namespace) -> DataFrame:
    """Test the curated data, and list the tests that fail in each match."""
    results_df = audit(job.warehouse(args.output_name).read(), job.catalog())
    return results_df.filter("failed_rows > 0").orderBy(MATCH, "test_name")


def _analyse(job: FolderCuration, args: Namespace) -> DataFrame:
    """Publish the nine analyses of the curated data, or run SQL on the view `tracking`."""
    df = job.warehouse(args.output_name).read()
    return (
        job.spark.sql(args.sql)
        if args.sql
        else publish_analyses(df, f"{job.profile.export_to}/analysis", job.settings)
    )


def _replay(job: FolderCuration, args: Namespace) -> str:
    """Export a replay document for a window of one match."""
    request = ReplayRequest(
        **{field.name: getattr(args, field.name) for field in fields(ReplayRequest)}
    )
    match_df = (
        job.warehouse(args.output_name)
        .read()
        .filter(f"{MATCH} = {request.opta_match_id:d}")
    )
    possession_df = with_possession(match_df, job.settings.possession)
    return export_replay(
        request, possession_df, f"{job.profile.export_to}/replays", job.settings.zones
    )


def _log(job: FolderCuration, args: Namespace) -> DataFrame:
    """List the performance log, or run SQL on the view `performance_logs`."""
    return job.query_log(args.sql)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", default=SHIPPED_SETTINGS_FILE, help="a YAML settings file"
    )
    common.add_argument(
        "--storage", default="local", help="the storage profile to use from that file"
    )
    common.add_argument("--model", choices=MODELS)
    common.add_argument("--output-name", help="the base name of the compacted outputs")
    common.add_argument(
        "--show", type=int, default=50, help="how many result rows to print"
    )
    for dir_option in _DIR_OPTIONS:
        common.add_argument(_to_cli_flag(dir_option))

    parser = ArgumentParser(
        prog="pitchframe", description="Curate and analyse football tracking data."
    )
    subparsers = parser.add_subparsers(required=True)
    parsers = {}
    for command in (_curate, _repair, _recluster, _audit, _analyse, _replay, _log):
        parsers[command] = subparsers.add_parser(
            command.__name__.lstrip("_"), parents=[common], help=command.__doc__
        )
        parsers[command].set_defaults(command=command)

    parsers[_curate].add_argument("matches", nargs="*", help="ids, file names or paths")
    parsers[_curate].add_argument("--teams", nargs="+", choices=TEAMS)
    parsers[_curate].add_argument("--save", action=BooleanOptionalAction)
    parsers[_curate].add_argument(
        "--resume", action="store_true", help="keep the outputs that are up to date"
    )
    parsers[_analyse].add_argument("--sql")
    parsers[_log].add_argument("--sql")
    for field in fields(ReplayRequest):
        arg_type = _OPTION_TYPES.get(field.type.removesuffix(" | None"))
        if field.default is MISSING:
            parsers[_replay].add_argument(field.name, type=arg_type)
        elif arg_type is None:
            parsers[_replay].add_argument(_to_cli_flag(field.name), action="store_true")
        else:
            parsers[_replay].add_argument(
                _to_cli_flag(field.name), type=arg_type, default=field.default
            )
    return parser
