"""Continuous ingestion of landing files and a continuously updated daily demand table.

Each job reads new landing files as they arrive, keeps its progress in a
checkpoint folder, and writes through a
sink that makes every micro-batch count exactly once, so a job may be
stopped and restarted at any point without losing or doubling rows.  Jobs
run with an ``availableNow`` trigger by default: they process what has
arrived and stop, which suits a scheduler; pass ``continuous=True`` to keep
them running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from demandlab.operators import conform
from demandlab.schemas import LANDING_ORDER_ITEMS, LANDING_ORDER_UPDATES, LANDING_ORDERS
from demandlab.sources import demand_store

# Columns the order-line extract promises are never null; a file without them is rejected.
REQUIRED_ITEM_COLUMNS = ("order_id", "order_item_id", "product_id")

# Stands for the values of a column that a file doesn't have; a null is a value that the file leaves out.
NO_COLUMN = "(no such column)"


def _reject_missing(df: DataFrame, required: tuple[str, ...], what: str) -> DataFrame:
    """Fail the stream on a row lacking a required value, as a file with a wrong schema yields."""
    bad = None
    for c in required:
        cond = F.col(c).isNull()
        bad = cond if bad is None else (bad | cond)
    return df.where(F.when(bad, F.raise_error(F.lit(f"{what}: row without required columns {required}")))
                    .otherwise(F.lit(True)))


def _marked(schema: T.StructType) -> T.StructType:
    """``schema`` whose text columns default to ``NO_COLUMN``, which Spark reads from files that lack the column."""
    default = {"CURRENT_DEFAULT": f"'{NO_COLUMN}'", "EXISTS_DEFAULT": f"'{NO_COLUMN}'"}
    return T.StructType([T.StructField(f.name, f.dataType, True, default if f.dataType == T.StringType() else None)
                         for f in schema])


def _reader(spark: SparkSession, schema: T.StructType, source: str | tuple[str, str | None],
            max_files_per_trigger: int | None) -> DataFrame:
    """New files of ``source`` as a stream, which fails on rows of a file without one of the text columns it uses."""
    folder, name_filter = (source, None) if isinstance(source, str) else source
    reader = spark.readStream.schema(_marked(schema))
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*[
        F.when(F.col(f.name) == NO_COLUMN, F.raise_error(F.lit(f"landing file without column {f.name}")))
        .otherwise(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else F.col(f.name) for f in schema])


def _start(writer, continuous: bool, processing_time: str) -> StreamingQuery:
    if continuous:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


def _run(query: StreamingQuery, continuous: bool) -> StreamingQuery:
    if not continuous:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def stream_landing_items(spark: SparkSession, source: str | tuple[str, str | None], raw_path: str, checkpoint: str,
                         continuous: bool = False, processing_time: str = "1 minute",
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Copy newly arrived landing order-line files into the raw table, exactly once.

    The file sink records each committed batch in its own log, and the
    checkpoint records which files were read, so restarts neither skip nor
    repeat a file.  A file without one of the columns fails the stream, as does a
    row without a required value.
    """
    stream = _reader(spark, LANDING_ORDER_ITEMS, source, max_files_per_trigger)
    lines = _reject_missing(stream, REQUIRED_ITEM_COLUMNS, "landing order lines")
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", raw_path))
    return _run(_start(writer, continuous, processing_time), continuous)


def streaming_order_ingest(spark: SparkSession, source: str | tuple[str, str | None], trusted_path: str, checkpoint: str,
                           continuous: bool = False, processing_time: str = "1 minute",
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Conform newly arrived landing order files into the trusted orders table, exactly once."""
    stream = _reader(spark, LANDING_ORDERS, source, max_files_per_trigger)
    typed = conform.conform_orders(stream)
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", trusted_path))
    return _run(_start(writer, continuous, processing_time), continuous)


Source = str | tuple[str, str | None]


def live_demand(spark: SparkSession, items: Source, orders: Source, store: str, checkpoint: str,
                order_updates: Source | None = None, continuous: bool = False, processing_time: str = "1 minute",
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the daily demand in ``store`` current as order lines, orders and newer versions of orders arrive.

    Rows may arrive in any order: a line counts as soon as its order is there,
    and a newer version of an order moves or withdraws all its lines.  Every
    micro-batch adds its changes to the store at once, see
    :mod:`demandlab.sources.demand_store`; a batch repeated after a restart
    changes nothing.  A store belongs to one ``checkpoint``.
    """
    def arrivals(source: Source, schema: T.StructType, conformed: Callable[[DataFrame], DataFrame], table: str) -> DataFrame:
        rows = conformed(_reader(spark, schema, source, max_files_per_trigger))
        fields = {t: T.StructType.fromDDL(ddl) for t, ddl in demand_store.SCHEMAS.items() if t != "changes"}
        return rows.select(*[F.struct(*[F.col(f.name) for f in kind]).alias(t) if t == table else F.lit(None).cast(kind).alias(t)
                             for t, kind in fields.items()])

    def full(raw: DataFrame) -> DataFrame:
        return conform.conform_orders(raw).withColumn("extracted_at", F.lit(None).cast("timestamp_ntz"))

    stream = arrivals(items, LANDING_ORDER_ITEMS, conform.conform_order_items, "lines").unionByName(
        arrivals(orders, LANDING_ORDERS, full, "orders"))
    if order_updates:
        stream = stream.unionByName(arrivals(order_updates, LANDING_ORDER_UPDATES, conform.conform_order_updates, "orders"))

    def add(batch: DataFrame, batch_id: int) -> None:
        lines, changed = (batch.where(F.col(t).isNotNull()).select(f"{t}.*") for t in ("lines", "orders"))
        demand_store.add_batch(batch.sparkSession, store, batch_id, lines, changed)

    writer = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return _run(_start(writer, continuous, processing_time), continuous)
