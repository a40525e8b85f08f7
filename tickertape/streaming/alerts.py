"""One warning for each fall of a ticker's quote below its peak.

The state of a ticker is one short row: its latest landing and trading day, its peak,
and whether that peak has its alert.  It lives in the query's checkpoint, and the
alerts of a micro-batch go to a folder that a replay overwrites.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickertape.functions.dates import epoch_millis_to_date
from tickertape.functions.numbers import is_usable_close
from tickertape.sources.payloads import parse_payloads

# An alert is due at or below this share of the peak, in hundredths.
ALERT_PERCENT = 80
STATE = "landed long, day long, peak double, alerted boolean"
ALERT = "symbol string, landed long, day long, close_price double, peak_close double"


def quotes(payloads: DataFrame) -> DataFrame:
    """``symbol, landed, day, close_price``: the bar of the latest day of each payload, the highest close among ties.

    Times are microseconds and days since 1970.  Payloads without a usable bar give no row.
    """
    bars = F.transform("bars", lambda bar: F.struct(F.unix_date(epoch_millis_to_date(bar["t"])).cast("long").alias("day"), bar["c"].alias("close_price")))
    usable = F.filter(bars, lambda bar: bar["day"].isNotNull() & is_usable_close(bar["close_price"]))
    latest = parse_payloads(payloads).where("reason is null").select("symbol", F.unix_micros("landed_at").alias("landed"), F.array_max(usable).alias("bar"))
    return latest.where("bar is not null").select("symbol", "landed", "bar.*")


def is_fallen(close: np.ndarray, peak: np.ndarray, percent: int = ALERT_PERCENT) -> np.ndarray:
    """Whether each close is at or below ``percent`` of its peak, decided on the decimal numbers."""
    bound = peak * (percent / 100)
    fallen = close <= bound
    for i in np.flatnonzero(np.abs(close - bound) <= 1e-9 * bound):
        fallen[i] = 100 * Decimal(repr(float(close[i]))) <= percent * Decimal(repr(float(peak[i])))
    return fallen


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alerts of one ticker's new quotes, in the order of landing."""
    landed, day, peak, alerted = state.get if state.exists else (np.iinfo(np.int64).min, np.iinfo(np.int64).min, -np.inf, True)
    new = pd.concat(list(batches)).sort_values(["landed", "day", "close_price"]).drop_duplicates("landed", keep="last")
    new = new[new["landed"] > landed]
    if not len(new):
        return
    latest = np.maximum.accumulate(np.append(day, new["day"]))
    now = new[new["day"].to_numpy() >= latest[:-1]]
    close = now["close_price"].to_numpy()
    peaks = np.maximum.accumulate(np.append(peak, close))
    # Every new peak begins a stretch, whose first fallen quote raises the alert.
    stretch = np.cumsum(close > peaks[:-1])
    fallen = np.flatnonzero(is_fallen(close, peaks[1:]))
    stretches, first = np.unique(stretch[fallen], return_index=True)
    due = fallen[first[(stretches > 0) | (not alerted)]]
    last = stretch[-1] if len(stretch) else 0
    state.update((int(new["landed"].iloc[-1]), int(latest[-1]), float(peaks[-1]), bool(last in stretches or (last == 0 and alerted))))
    if len(due):
        yield pd.DataFrame({
            "symbol": key[0], "landed": now["landed"].to_numpy()[due], "day": now["day"].to_numpy()[due],
            "close_price": close[due], "peak_close": peaks[1:][due],
        })


def start_drawdown_alerts(payloads: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Starts writing alerts on streamed ``payloads`` to ``table_dir``.

    A quote at or below 80% of the ticker's highest quote so far raises an alert, and
    the next one takes a new high first.  Quotes that land after one of a
    later day are ignored, and so are payloads that come again or out of order.
    """
    followed = quotes(payloads).groupBy("symbol").applyInPandasWithState(_follow, ALERT, STATE, "append", GroupStateTimeout.NoTimeout)
    alerts = followed.select(
        "symbol", F.timestamp_micros("landed").alias("alerted_at"), F.date_from_unix_date(F.col("day").cast("int")).alias("trade_date"), "close_price", "peak_close"
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    writer = alerts.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every alert so far: ``symbol, alerted_at, trade_date, close_price, peak_close``."""
    return spark.read.parquet(table_dir).drop("batch_id")
