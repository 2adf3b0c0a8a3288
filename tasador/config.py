"""Run parameters shared by every job.

A job's result depends on a few parameters only: the fixed exchange rate, the
percentile cut-offs, and the run clock (the fallback publication date and the
audit timestamps). They live in one frozen object so a run is repeatable.

The clock comes, in order, from the explicit argument, the Spark session
settings ``spark.tasador.runDate`` / ``spark.tasador.runTs``, the environment
variables ``TASADOR_RUN_DATE`` / ``TASADOR_RUN_TS``, and finally today's date
in UTC. A scheduler passes its logical date through either of the middle two.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timezone

RUN_DATE_CONF = "spark.tasador.runDate"
RUN_TS_CONF = "spark.tasador.runTs"
RUN_DATE_ENV = "TASADOR_RUN_DATE"
RUN_TS_ENV = "TASADOR_RUN_TS"


def _parse_ts(text: str) -> datetime:
    ts = datetime.fromisoformat(text.strip().replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one warehouse run.

    ``usd_rate`` is pesos per dollar. ``price_probs`` are the price cut-offs
    per operation, ``area_probs`` the global area cut-offs.
    """

    usd_rate: float = 1520.0
    run_date: date = field(default_factory=lambda: datetime.now(timezone.utc).date())
    run_ts: datetime = field(
        default_factory=lambda: datetime.now(timezone.utc).replace(microsecond=0)
    )
    price_probs: tuple[float, float] = (0.05, 0.95)
    area_probs: tuple[float, float] = (0.001, 0.999)
    source_table: str = "bronze.properties_bronze"

    def with_clock(self, run_date: date, run_ts: datetime) -> "RunConfig":
        return replace(self, run_date=run_date, run_ts=run_ts)

    @classmethod
    def from_session(cls, spark) -> "RunConfig":
        """Build the config from session settings, then the environment."""
        date_text = spark.conf.get(RUN_DATE_CONF, None) or os.environ.get(RUN_DATE_ENV)
        ts_text = spark.conf.get(RUN_TS_CONF, None) or os.environ.get(RUN_TS_ENV)
        cfg = cls()
        if date_text:
            cfg = replace(cfg, run_date=date.fromisoformat(date_text.strip()))
        if ts_text:
            cfg = replace(cfg, run_ts=_parse_ts(ts_text))
        elif date_text:
            cfg = replace(
                cfg,
                run_ts=datetime.combine(cfg.run_date, datetime.min.time(), timezone.utc),
            )
        return cfg


def resolve(spark, config: RunConfig | None) -> RunConfig:
    return config if config is not None else RunConfig.from_session(spark)
