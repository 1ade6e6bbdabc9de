"""Tunable constants shared by the jobs.

Everything that a report compares against (zones, time bands, URL prefixes,
markers) lives here, so a deployment can change it in one place.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Wall-clock zone of the bandwidth manager and of every report.
    local_zone: str = "Europe/Paris"
    # Zone in which session-manager and streaming-server logs are stamped.
    source_zone: str = "UTC"
    # Player setups match a VoD setup when -1 <= sec(player) - sec(setup) < 9.
    setup_band: tuple[int, int] = (-1, 9)
    # Player setups match a reservation when -1 <= sec(player) - sec(request) < 9.
    reservation_band: tuple[int, int] = (-1, 9)
    # Session assignment joins players on cseq when |sec(player) - sec(assign)| < 300.
    assign_band: tuple[int, int] = (-299, 300)
    # Content names containing this text are adverts.
    advert_marker: str = "PUB"
    # Content names containing this text belong to the provider report.
    provider_marker: str = "COD"
    # Text used for an unmatched session assignment date in the VoD probe.
    probe_missing_date: str = "2016-07-07 00:00:24.000000"
    # Width in seconds of the time buckets that split hot join keys.  A key that
    # holds a third of a week's rows puts about 1/30000 of them in one bucket.
    bucket_seconds: int = 60
    # Joins whose output outgrows their inputs cut a key value into parts of about
    # this many row pairs.
    pairs_per_task: int = 2_000_000
    # Hash buckets in which streams keep rows and output by key; a stream's state
    # folder keeps the number it started with.
    stream_buckets: int = 32


DEFAULT = Settings()
