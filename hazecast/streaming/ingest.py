"""Streaming ingestion of export files and individual readings from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from hazecast.operators.readings import filter_accepted_readings
from hazecast.schema import ACCEPTED_QUALITY, READINGS_SCHEMA, TABLE_SCHEMAS
from hazecast.sources import exports
from hazecast.sources.stored_table import StoredTable, by_period
from hazecast.sources.tables import small_table
from hazecast.streaming.base import BatchedTable, LiveTable


class ExportIngest(LiveTable):
    """Ingests accepted-quality readings from export files and quarantines invalid input.

    Both outputs are partitions of one file sink, so a batch is parsed once and commits atomically.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        stream_writer = (
            self._shelve(stream).writeStream.format("parquet").partitionBy("shelf")
        )
        return stream_writer.option("path", f"{self.folder}/lines")

    def read(self) -> DataFrame:
        return exports.accepted_lines(self._shelf("readings"))

    def quarantine(self) -> DataFrame:
        """Return the rejected lines and unusable files quarantined so far."""
        return exports.quarantined_lines(self._shelf("quarantine"))

    @staticmethod
    def _shelve(export_files: DataFrame) -> DataFrame:
        is_accepted = (col("verdict") == "accepted") & (
            col("code_quality") == ACCEPTED_QUALITY
        )
        partition = when(exports.is_quarantined(), "quarantine").when(
            is_accepted, "readings"
        )
        return (
            exports.parse_export_table(export_files)
            .withColumn("shelf", partition)
            .dropna(subset="shelf")
        )

    def _shelf(self, partition: str) -> DataFrame:
        schema = self._shelve(
            small_table(self.spark, [], TABLE_SCHEMAS["export_files"])
        ).schema
        lines = self.spark.read.schema(schema).parquet(f"{self.folder}/lines")
        return lines.filter(col("shelf") == partition)


class ReadingIngest(BatchedTable):
    """Ingests and deduplicates accepted readings for the five pollutants.

    Duplicates from later batches are dropped on read and physically removed during compaction.
    """

    def __init__(self, spark: SparkSession, folder: str, period: str = "month"):
        super().__init__(spark, folder)
        partitioning = by_period("date_start", period)
        self._table = StoredTable(
            spark,
            f"{folder}/readings",
            READINGS_SCHEMA,
            partitioning,
            DataFrame.distinct,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(filter_accepted_readings(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
