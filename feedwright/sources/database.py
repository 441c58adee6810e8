"""JDBC access to an external SQL database."""

from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedwright.functions.columns import quote_identifier
from feedwright.storage.files import resolve_filesystem
from feedwright.storage.scratch import checkpoint, new_scratch_folder
from feedwright.storage.tables import empty_dataframe


class Statement(NamedTuple):
    """A SQL statement that returns no rows, with a string bind parameter for each ``?`` placeholder."""

    sql: str
    values: Sequence[str] = ()


def identifier(name: str) -> str:
    """Quote a column name as a standard SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A database at a JDBC ``url``. ``properties``, such as user and password, are passed to every connection."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an empty embedded Derby database in the driver process, for testing jobs on a single machine."""
        _, folder = resolve_filesystem(new_scratch_folder(spark, "database"))
        # Additional writers would only block each other in Derby.
        return cls(spark, f"jdbc:derby:{folder};create=true", connections=4)

    def has_table(self, table: str) -> bool:
        """Return whether a table exists, given its unquoted name, optionally qualified with a schema and catalog."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                table = table.upper()
            elif metadata.storesLowerCaseIdentifiers():
                table = table.lower()
            catalog, schema, name = [None, None, *table.split(".")][-3:]
            schema = schema or connection.getSchema()
            # getTables treats names as LIKE patterns, where an underscore is a wildcard, so check for an exact match.
            result_set = metadata.getTables(catalog, schema, name, None)
            while result_set.next():
                if (
                    result_set.getString("TABLE_SCHEM"),
                    result_set.getString("TABLE_NAME"),
                ) == (schema, name):
                    return True
            return False

    def create(
        self, table: str, schema: StructType, text_widths: Mapping[str, int]
    ) -> None:
        """Create an empty table. String columns are unbounded unless ``text_widths`` sets a maximum length."""
        varchar_defs = (
            f"{quote_identifier(name)} VARCHAR({width})"
            for name, width in text_widths.items()
            if name in schema.names
        )
        writer = empty_dataframe(self.spark, schema.toNullable()).write
        if column_types := ", ".join(varchar_defs):
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, "errorifexists", dict(self.properties))

    def transact(self, statements: Iterable[Statement]) -> None:
        """Execute the statements in order in a single transaction, rolling back on failure."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for sql, params in statements:
                    with closing(connection.prepareStatement(sql)) as prepared:
                        for index, value in enumerate(params, start=1):
                            prepared.setString(index, value)
                        prepared.executeUpdate()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def append(
        self,
        df: DataFrame,
        table: str,
        batch_rows: int = 1000,
        row_id: str | None = None,
    ) -> None:
        """Append ``df`` in batches over parallel connections, creating the table if it does not exist.

        Each task writes in one transaction, so a failed task leaves no partial output. However, a task lost just
        after committing is retried and writes duplicates. ``row_id`` names an extra column of IDs assigned before
        the write, which distinguishes those duplicates from duplicates in the source data. It also partitions a
        later ``query`` evenly. The IDs are unique only within one call, so ``row_id`` requires a new table.
        """
        df = df.repartition(self.connections)
        if row_id:
            df = checkpoint(df.withColumn(row_id, F.monotonically_increasing_id()))
        mode = "errorifexists" if row_id else "append"
        df.write.jdbc(
            self.url, table, mode, {**self.properties, "batchsize": str(batch_rows)}
        )

    def query(self, sql: str, split_on: str | None = None) -> DataFrame:
        """Run a query in the database and return the result as a DataFrame.

        If ``split_on`` names a numeric column of the result, the read is partitioned on it, one range per connection.
        """
        reader = self.spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ="true", fetchsize="10000"
        )
        reader = reader.options(**self.properties)
        if split_on:
            quoted_col = identifier(split_on)
            bounds_query = f"(SELECT MIN({quoted_col}) AS low, MAX({quoted_col}) AS high FROM ({sql}) queried) bounds"
            lower_bound, upper_bound = reader.load(dbtable=bounds_query).first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_on,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        return reader.load(dbtable=f"({sql}) queried")

    def _connect(self) -> JavaObject:
        """Open a direct JDBC connection for statements that transfer no rows, which Spark has no API for."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)
