"""A Parquet table partitioned by day, for records that a stream needs to look up later."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from templatelens.sources import files
from templatelens.sources.store import Store
from templatelens.sources.tables import escape_glob


class DailyLog:
    """Rows partitioned by ``day``. Readers must tolerate duplicates from replayed batches."""

    def __init__(self, store: Store, name: str, schema: StructType):
        self._spark = store.spark
        self.path = f"{store.folder}/{name}"
        self._schema = schema

    def append(self, df: DataFrame) -> None:
        """Append rows, writing about one file per day, or more for large partitions."""
        partitioned_df = df.selectExpr("*", "string(day) AS date").hint(
            "rebalance", "date"
        )
        partitioned_df.write.mode("append").partitionBy("date").parquet(self.path)

    def on_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partition of each ``day`` in ``df`` without listing other partitions' files."""
        requested_partitions = (
            df.selectExpr("concat('date=', string(day))").distinct().collect()
        )
        existing_partitions = {name for (name,) in requested_partitions} & set(
            files.list_entry_names(self._spark, self.path)
        )
        folders = (
            escape_glob(f"{self.path}/{name}") for name in sorted(existing_partitions)
        )
        return self._spark.read.schema(self._schema).parquet(*folders)
