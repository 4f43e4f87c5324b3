"""Approximate busiest (window, cell) pairs with memory independent of distinct pairs.

Misra-Gries summaries: every task folds its rows, one Arrow batch at a time, into at
most ``k`` counters (``k >= 1 / epsilon``), so a task never holds more than ``k`` pairs
plus one batch.  The per-task summaries (``k`` rows each) are summed by an
ordinary aggregate.  Each estimate undercounts the true count by at most
``epsilon * N`` (N = counted readings), which gives the guarantee: every pair whose count
exceeds the fifth largest by ``2 * epsilon * N`` is returned, and every returned pair is
within ``2 * epsilon * N`` of it.
"""

from __future__ import annotations

import math
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import snap_half_up
from fleetlens.operators.filters import DEFAULT_MAX_SPEED, speed_cap
from fleetlens.operators.locations import CELL_DECIMALS, TOP_PAIRS, pair_order
from fleetlens.operators.windows import tumbling

SUMMARY_SCHEMA = "start timestamp, end timestamp, latitude double, longitude double, freq long"
PAIR = ["start", "end", "latitude", "longitude"]


def misra_gries(k: int, n: int = TOP_PAIRS):
    """The per-task summarizer for ``mapInPandas`` (self-contained, so it ships by value)."""
    pair = list(PAIR)

    def summarize(batches):
        import math

        summary = None
        for pdf in batches:
            if pdf.empty:
                continue
            # A null coordinate becomes +inf (never produced by decoding) so it can be a key.
            pdf = pdf.fillna({"latitude": math.inf, "longitude": math.inf})
            batch = pdf.groupby(pair, sort=False).size().astype("int64")
            summary = batch if summary is None else summary.add(batch, fill_value=0).astype("int64")
            if len(summary) > k:
                # Misra-Gries merge: subtract the (k+1)-th largest count, keep the positives,
                # but never fewer than n pairs (estimates clamped at 0), so that the result
                # always holds min(n, pairs) rows.
                cut = summary.nlargest(k + 1).iloc[-1]
                reduced = summary - cut
                kept = reduced[reduced > 0]
                if len(kept) < n:
                    kept = reduced.loc[summary.nlargest(n).index].clip(lower=0)
                summary = kept
        if summary is not None and len(summary):
            out = summary.rename("freq").reset_index()
            out.columns = pair + ["freq"]
            for name in ("latitude", "longitude"):
                out[name] = out[name].where(out[name] != math.inf, None)
            yield out

    return summarize


def top_locations_approx(
    readings: DataFrame,
    epsilon: float = 0.001,
    n: int = TOP_PAIRS,
    time_col: str = "ingest_ts",
    window: str = "10 seconds",
    decimals: int = CELL_DECIMALS,
    max_speed: float = DEFAULT_MAX_SPEED,
    counters: int | None = None,
) -> DataFrame:
    """About the ``n`` busiest (window, cell) pairs, estimates within ``epsilon * N``.

    ``counters`` per task defaults to ``10 / epsilon``: ten times what the bound needs, so
    estimates are tighter, with memory still fixed (about a megabyte per task).
    """
    k = max(counters or int(math.ceil(10.0 / epsilon)), int(math.ceil(1.0 / epsilon)), n)
    capped = speed_cap(readings, max_speed)
    pairs = capped.select(
        tumbling(time_col, window).alias("w"),
        snap_half_up(F.col("latitude"), decimals).alias("latitude"),
        snap_half_up(F.col("longitude"), decimals).alias("longitude"),
    ).select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "latitude", "longitude")
    summaries = pairs.mapInPandas(misra_gries(k, n), SUMMARY_SCHEMA)
    merged = summaries.groupBy(*PAIR).agg(F.sum("freq").cast("long").alias("freq"))
    return merged.orderBy(*pair_order()).limit(n)
