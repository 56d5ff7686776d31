"""Streaming load of catalog file lines.

Lines of a delivery can arrive in any order, even before the delivery's header, and a
data line's status depends on that header.  A stateful step keyed by delivery
(``applyInPandasWithState``) remembers whether the header is valid and holds back the
delivery's data lines until the header has arrived; from then on lines pass straight
through.  The state per delivery is one flag plus at most the lines of one file.
Parsing, typing and validation are the same Spark expressions as the batch load.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from spokes.plans import feeds
from spokes.session import output_dir, ship_package
from spokes.streaming.common import read_batches, read_table_stream, run_until_caught_up, write_batch

RELEASED_SCHEMA = ("feed_file string, received_at timestamp, line_no int, line string, "
                   "header_ok boolean")
STATE_SCHEMA = "header_seen boolean, header_ok boolean, line_nos array<int>, lines array<string>"


def _release(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the data lines of one delivery once its header's validity is known."""
    feed_file, received_at = key
    if state.exists:
        seen, ok, held_nos, held_lines = state.get
        held_nos, held_lines = list(held_nos or []), list(held_lines or [])
    else:
        seen, ok, held_nos, held_lines = False, None, [], []
    out_nos, out_lines = [], []
    for pdf in batches:
        for line_no, line, flag in zip(pdf["line_no"], pdf["line"], pdf["header_flag"]):
            if int(line_no) == 1:
                seen, ok = True, bool(flag) if (ok is None or ok) else ok
            else:
                held_nos.append(int(line_no))
                held_lines.append(line)
    if seen:
        out_nos, out_lines = held_nos, held_lines
        held_nos, held_lines = [], []
    state.update((seen, ok, held_nos, held_lines))
    if out_nos:
        yield pd.DataFrame({"feed_file": feed_file, "received_at": received_at,
                            "line_no": out_nos, "line": out_lines, "header_ok": ok})


def stream_catalog_files(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                         source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously load catalog lines into the catalog table and the quarantine.

    Once every line has arrived and been processed, the catalog table equals the batch
    load of the whole feed and the quarantine holds its unreadable lines, each once.
    """
    root = out_dir or output_dir(spark, sf_dir, "catalog_stream")
    ship_package(spark)
    stream = read_table_stream(spark, source or sf_dir, None if source else "feed_lines",
                               max_files_per_trigger)
    flagged = stream.select("feed_file", "received_at", "line_no", "line",
                            F.when(F.col("line_no") == 1, feeds.header_ok(F.col("line")))
                            .alias("header_flag"))
    released = flagged.groupBy("feed_file", "received_at").applyInPandasWithState(
        _release, RELEASED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = feeds.classify_lines(batch)
        loaded = feeds.loaded_frame(feeds.typed_frame(parsed))
        write_batch(loaded, f"{root}/catalog", batch_id)
        write_batch(parsed.where(F.col("status") != "ok").select(*feeds.QUARANTINE_COLUMNS),
                    f"{root}/quarantine", batch_id)

    query = (released.writeStream.foreachBatch(load)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    schema = feeds.loaded_frame(feeds.typed_frame(feeds.classify_lines(
        spark.createDataFrame([], RELEASED_SCHEMA)))).schema
    return read_batches(spark, f"{root}/catalog", schema)
