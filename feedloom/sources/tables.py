"""Relational tables: Parquet folders or JDBC databases.

A ``TableSource`` names where a table lives. Reads of an id range keep the
bound in the scan: Parquet gets it as a pushed filter (row groups outside
the range are skipped by their statistics), JDBC as a ``WHERE`` clause sent
to the database. The range is always fixed before the read starts, so rows
committed during a read cannot slip past a mark.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of a Parquet table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class TableSource:
    """A table to read: a Parquet path, or a JDBC url plus table name."""

    name: str
    path: str | None = None
    url: str | None = None
    properties: dict = field(default_factory=dict)
    appended: tuple[str, ...] = ()  # folders of rows appended to a Parquet table

    @classmethod
    def parquet(cls, tables_dir: str, name: str) -> "TableSource":
        return cls(name=name, path=table_path(tables_dir, name))

    @classmethod
    def jdbc(cls, url: str, table: str, **properties) -> "TableSource":
        return cls(name=table, url=url, properties=dict(properties))

    @property
    def is_jdbc(self) -> bool:
        return self.url is not None

    def _jdbc_reader(self, spark: SparkSession):
        reader = spark.read.format("jdbc").option("url", self.url)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        return reader

    def _extreme(self, spark: SparkSession, function: str, column: str) -> int | None:
        row = self._jdbc_reader(spark).option("query", self.extreme_query(spark, function, column)).load().first()
        return None if row is None or row["m"] is None else int(row["m"])

    def extreme_query(self, spark: SparkSession, function: str, column: str) -> str:
        """SQL for the lowest or highest value of ``column``, quoted as the
        database of this url quotes names (MySQL takes ``"id"`` for a text)."""
        dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return f"SELECT {function}({dialect.quoteIdentifier(column)}) AS m FROM {self.name}"

    def read(self, spark: SparkSession) -> DataFrame:
        if self.is_jdbc:
            return self._jdbc_reader(spark).option("dbtable", self.name).load()
        if self.appended:
            base = spark.read.parquet(self.path)
            return spark.read.schema(base.schema).parquet(self.path, *self.appended)
        return spark.read.parquet(self.path)

    def with_appended(self, folder: str) -> "TableSource":
        """The same table after rows were appended into ``folder``."""
        return TableSource(self.name, self.path, self.url, self.properties, self.appended + (folder,))

    def max_value(self, spark: SparkSession, column: str) -> int | None:
        """Highest value of ``column`` now; computed by the store, one row back.

        JDBC pushes ``max`` as a query (Spark does not push it by itself);
        Parquet answers from footer statistics when aggregate pushdown is on.
        """
        if self.is_jdbc:
            return self._extreme(spark, "MAX", column)
        row = self.read(spark).agg(F.max(column).alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def min_value(self, spark: SparkSession, column: str) -> int | None:
        if self.is_jdbc:
            return self._extreme(spark, "MIN", column)
        row = self.read(spark).agg(F.min(column).alias("m")).first()
        return None if row is None or row["m"] is None else int(row["m"])

    def read_range(
        self,
        spark: SparkSession,
        column: str,
        lo: int | None,
        hi: int | None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Rows with ``lo < column <= hi``; open ends when a bound is None.

        With JDBC and ``num_partitions``, the range is split into that many
        id stripes read by parallel tasks.
        """
        if self.is_jdbc and num_partitions and lo is not None and hi is not None and hi > lo:
            df = (
                self._jdbc_reader(spark)
                .option("dbtable", self.name)
                .option("partitionColumn", column)
                .option("lowerBound", str(lo + 1))
                .option("upperBound", str(hi + 1))
                .option("numPartitions", str(num_partitions))
                .load()
            )
        else:
            df = self.read(spark)
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(column) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(column) <= F.lit(hi))
        return df.where(cond)


def snapshot(spark: SparkSession, source: TableSource, column: str, num_partitions: int) -> DataFrame:
    """The whole table as it stands, read by parallel readers.

    For JDBC the id bounds come from the database (one pushed ``MIN``/``MAX``
    query) and the range ``[min, max]`` is cut into ``num_partitions``
    stripes, each read by its own task with its own ``WHERE`` clause; the
    first and last stripes are open-ended, so no row is lost or read twice.
    A Parquet table is already split across readers by its files and row
    groups, so it is scanned once without a shuffle.
    """
    if not source.is_jdbc:
        return source.read(spark)
    lo = source.min_value(spark, column)
    hi = source.max_value(spark, column)
    if lo is None or hi is None:
        return source.read(spark).where(F.lit(False))
    return source.read_range(spark, column, lo - 1, None, num_partitions=num_partitions) if hi <= lo else (
        source._jdbc_reader(spark)
        .option("dbtable", source.name)
        .option("partitionColumn", column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )
