"""Access the landing folder, where each raw table is a file or folder named ``<name>.parquet``."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiffin.functions.times import timestamp_ntz_literal
from tiffin.operators.columns import conform_to_schema, union_all
from tiffin.session import configure_session
from tiffin.sources import schemas
from tiffin.storage.folders import Folder

# Bytes of compressed JSON that one task can parse in a minute or two.
_PARSED_PER_TASK = 64 * 1024 * 1024
# Maximum file size, as a multiple of the average bytes per core, before its task is a straggler.
_MAX_SPLITS = 4


class Sources:
    """Access to a landing folder's raw tables, either in full or as of an earlier time."""

    def __init__(self, spark: SparkSession, folder: str, until: datetime | None = None):
        self.spark = configure_session(spark)
        self.folder = folder.rstrip("/")
        self.until = until

    def before(self, cutoff: datetime | None) -> "Sources":
        """Return a point-in-time view of the data before ``cutoff``, for backfills and restatements."""
        return Sources(self.spark, self.folder, cutoff)

    def path(self, name: str) -> str:
        """Return the path of a raw table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        df = self.spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
            self.path(name)
        )
        return df if self.until is None else _filter_known_before(df, name, self.until)

    def read_for_parsing(self, name: str) -> DataFrame:
        """Read a table of JSON strings, balanced across cores regardless of its file layout.

        Parsing costs far more than shuffling, so the table is repartitioned if its files are too
        few, too large or too skewed.
        """
        files = self.spark.read.format("binaryFile").load(self.path(name))
        file_count, total_bytes, max_bytes = files.agg(
            F.count("*"), F.sum("length"), F.max("length")
        ).first()
        cores = self.spark.sparkContext.defaultParallelism
        if file_count > cores // 2 and max_bytes <= min(
            _PARSED_PER_TASK, _MAX_SPLITS * total_bytes / cores
        ):
            return self.read(name)
        return self.read_dealt(name)

    def read_dealt(self, name: str) -> DataFrame:
        """Read a raw table, hash-partitioned on its first column to spread it across all cores."""
        total_bytes = Folder(self.spark, self.path(name)).size()
        num_partitions = (
            self.spark.sparkContext.defaultParallelism + total_bytes // _PARSED_PER_TASK
        )
        df = self.read(name)
        return df.repartition(num_partitions, df.columns[0])

    def version_log(self, names: Iterable[str] = schemas.DOCUMENT_TABLES) -> DataFrame:
        """Return distinct document versions: ``source`` table, change id, key and update time."""
        columns = ("change_id", "_id AS object_id", "update_ts")
        logs = [
            self.read(name).selectExpr(f"'{name}' AS source", *columns)
            for name in names
        ]
        return union_all(logs).distinct()

    def read_stream(self, name: str, batch_bytes: int | None = None) -> DataFrame:
        """Stream the files that arrive in a raw table's folder, using its declared schema."""
        reader = self.spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name])
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a raw table."""
        schema = StructType.fromDDL(schemas.SCHEMAS_BY_TABLE[name])
        conform_to_schema(df, schema).write.mode("append").parquet(self.path(name))


def _filter_known_before(df: DataFrame, name: str, cutoff: datetime) -> DataFrame:
    cutoff_ts = timestamp_ntz_literal(cutoff)
    if name in schemas.DOCUMENT_TABLES:
        return df.filter(F.col("update_ts") < cutoff_ts)
    if name in schemas.PAGE_TABLES:
        return df.filter(F.col("fetched_at") < cutoff_ts)
    if name == "bonus_outbox":
        # Ids follow commit order and event times do not, so filter the outbox by id.
        last_id = df.filter(F.col("event_ts") < cutoff_ts).agg(F.max("id")).first()[0]
        return df.filter(F.col("id") <= F.lit(last_id))
    return df
