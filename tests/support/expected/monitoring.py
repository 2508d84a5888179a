from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from functools import cache
from types import SimpleNamespace as Record

from tests.support.plain import coalesce, group_by, drop_nulls


class LogJobsReference:
    """Reference implementations of the jobs that process the run log."""

    def events(self) -> list[Record]:
        return sorted(
            self.distinct("run_events", "event_id"),
            key=lambda e: (e.logged_at, e.event_id),
        )

    @cache
    def attempts(self) -> list[Record]:
        """Return one attempt per run, phase and video, ordered by run ID."""
        video_events = (e for e in self.events() if e.video_path is not None)
        attempts = []
        for key, events in sorted(
            group_by(video_events, lambda e: (e.run_id, e.phase, e.video_path)).items()
        ):
            by_kind = group_by(events, lambda e: e.event_kind)
            attempt = Record(
                **dict(zip(("run_id", "phase", "video_path"), key)),
                status=(
                    "failed"
                    if by_kind["error"]
                    else "ok" if by_kind["finish"] else "open"
                ),
                began_at=min((e.logged_at for e in by_kind["start"]), default=None),
                ended_at=max((e.logged_at for e in by_kind["finish"]), default=None),
                n_frames=max(
                    drop_nulls(*(e.n_items for e in by_kind["loaded"])), default=None
                ),
                error_detail=next((e.detail for e in by_kind["error"]), None),
                device=next((e.device for e in by_kind["start"]), None),
                seconds=None,
            )
            if attempt.began_at and attempt.ended_at:
                attempt.seconds = (attempt.ended_at - attempt.began_at).total_seconds()
            attempts.append(attempt)
        return attempts

    def ok_attempts(self, phase: int | None = None) -> list[Record]:
        return [
            a for a in self.attempts() if a.status == "ok" and phase in (None, a.phase)
        ]

    def build_attempt_ledger(self):
        return (list(vars(attempt).values())[:8] for attempt in self.attempts())

    def list_pending_videos(self):
        attempts_by_key = group_by(self.attempts(), lambda a: (a.phase, a.video_path))
        for file in self.video_rows():
            for phase in (0, 1):
                attempts = attempts_by_key[phase, file.video_path]
                start_times = [a.began_at for a in attempts if a.status == "ok"]
                if not any(
                    start >= file.modified_at for start in drop_nulls(*start_times)
                ):
                    reason = (
                        "changed" if start_times else "retry" if attempts else "new"
                    )
                    yield phase, file.video_path, reason, len(attempts), file.size_bytes

    def ingest_report(self):
        attempts_by_key = group_by(self.attempts(), lambda a: (a.run_id, a.phase))
        for key, events in group_by(
            self.events(), lambda e: (e.run_id, e.phase)
        ).items():
            by_kind, by_status = group_by(events, lambda e: e.event_kind), group_by(
                attempts_by_key[key], lambda a: a.status
            )
            yield (
                *key,
                sum(e.n_items or 0 for e in by_kind["found"]),
                *(len(by_status[status]) for status in ("ok", "failed", "open")),
                sum(a.n_frames or 0 for a in by_status["ok"]),
                *(len(by_kind[kind]) for kind in ("insert_error", "model_error")),
            )

    def device_throughput(self):
        timed_attempts = (
            attempt
            for attempt in self.ok_attempts()
            if (attempt.seconds or 0) > 0
            and None not in (attempt.n_frames, attempt.device)
        )
        for key, attempts in group_by(
            timed_attempts, lambda a: (a.phase, a.device)
        ).items():
            n_frames = sum(a.n_frames for a in attempts)
            seconds = sum(a.seconds for a in attempts)
            yield *key, len(attempts), n_frames, seconds, n_frames / seconds

    def repeated_failures(self):
        for key, attempts in group_by(
            self.attempts(), lambda a: (a.phase, a.video_path)
        ).items():
            streak = []
            for a in attempts:
                streak = {"ok": [], "open": streak, "failed": [*streak, a.run_id]}[
                    a.status
                ]
            if len(streak) > 1:
                yield *key, len(streak), streak[0], streak[-1]

    def stream_ingest_progress(self):
        def get_window_key(event: Record) -> tuple:
            minute = event.logged_at.replace(second=0, microsecond=0)
            return minute - timedelta(minutes=minute.minute % 10), event.phase

        for key, events in group_by(self.events(), get_window_key).items():
            counts = Counter(e.event_kind for e in events)
            n_frames = sum(e.n_items or 0 for e in events if e.event_kind == "loaded")
            n_errors = counts["error"] + counts["insert_error"] + counts["model_error"]
            yield *key, counts["start"], counts["finish"], n_frames, n_errors

    def stream_stalled_attempts(self):
        for a in self.attempts():
            if a.began_at and coalesce(a.seconds, math.inf) > 300:
                yield a.run_id, a.phase, a.video_path, a.began_at, a.ended_at
