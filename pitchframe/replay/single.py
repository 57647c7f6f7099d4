"""Export a single replay for an ad hoc request."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from pitchframe.replay.documents import export_documents
from pitchframe.schemas import MATCH, REPLAY_REQUEST_SCHEMA
from pitchframe.settings import ZoneGeometry


@dataclass(frozen=True)
class ReplayRequest:
    """A replay window within one period, defined by game clock if either clock bound is set, otherwise by frames."""

    opta_match_id: int
    period: int = 1
    clock_start: float | None = None
    clock_end: float | None = None
    frame_start: int = 0
    frame_end: int | None = None
    max_frames: int = 250
    step: int = 1
    fps: int = 12
    only_live: bool = False
    ball_tail: int = 8
    focus_tail: int = 8
    focus_opta_player_id: int | None = None
    focus_player_id: str | None = None
    focus_player_name: str | None = None
    replay_id: int = 1


def export_replay(
    request: ReplayRequest,
    curated_df: DataFrame,
    output_dir: str,
    geometry: ZoneGeometry = ZoneGeometry(),
) -> str:
    """Export one replay from the saved curated table as uncompressed JSON, and return its directory.

    Only files for the requested match are read. Raises ValueError if the request cannot be replayed.
    """
    options = asdict(request)
    options |= {
        name: float(options[name])
        for name in ("clock_start", "clock_end")
        if options[name] is not None
    }
    requests_df = curated_df.sparkSession.createDataFrame(
        [options], REPLAY_REQUEST_SCHEMA
    )
    period_df = curated_df.filter(
        f"{MATCH} = {request.opta_match_id:d} AND period = {request.period:d}"
    )

    report = export_documents(
        requests_df,
        period_df,
        f"{output_dir}/documents",
        f"{output_dir}/reports",
        geometry,
        "none",
    ).first()
    error_messages = {
        "bad_window": "The window ends before it starts.",
        "empty": "No curated frame lies in the window.",
        "unknown_focus": f"The focus player isn't in the window. Try: {', '.join(report.available_names or [])}",
    }
    if report.status in error_messages:
        raise ValueError(error_messages[report.status])
    return f"{output_dir}/documents/replay_id={request.replay_id}"
