"""JDBC access to a readings table in a relational database."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.functions.periods import DAY, EPOCH, HOUR, to_utc, to_micros
from wattledger.sources.table import Batch

# JDBC's calendar lacks the ten days that the Gregorian reform skipped.
GREGORIAN_GAP_PREDICATE = (
    "tm >= TIMESTAMP '1582-10-05 00:00:00Z' AND tm < TIMESTAMP '1582-10-15 00:00:00Z'"
)

_SQLSTATE_DATABASE_CLOSED = "08006"
# SQLSTATE codes for a missing table in Derby, PostgreSQL and most other databases.
_SQLSTATES_TABLE_NOT_FOUND = ("42X05", "42P01", "42S02")


@dataclass(frozen=True)
class DatabaseTable:
    """A database table that is read and written over parallel JDBC connections.

    `properties`, such as `user` and `password`, are passed through to JDBC. Set `time_as_micros`
    for a database without a timezone-aware timestamp type: `tm` is then stored as epoch
    microseconds, which are unambiguous during a DST overlap. `meter_id` identifies the meter of a
    single-meter table, which has no such column. `time_column` replaces `tm` for tables that hold
    data other than readings.

    Appends are atomic and exactly-once, using a staging table. With `staged=False` rows are
    inserted directly, which is faster, but losing an executor just after it commits causes its
    partition to be inserted twice.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 5000
    time_as_micros: bool = False
    meter_id: int | None = None
    staged: bool = True
    time_column: str = "tm"

    @property
    def columns(self) -> list[str]:
        """The table's column names, including `meter_id` for a single-meter table."""
        return self._read(["1 = 0"]).columns

    def generated_columns(self) -> set[str]:
        """Return the names of auto-increment and generated columns."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            generated = set()
            fold_case = (
                str.upper if metadata.storesUpperCaseIdentifiers() else str.lower
            )
            parts = [
                p.strip('"') if p.startswith('"') else fold_case(p)
                for p in self.name.split(".")
            ]
            schema, table = [connection.getSchema(), *parts][-2:]
            cursor = metadata.getColumns(None, schema, table, None)
            while cursor.next():
                flags = cursor.getString("IS_AUTOINCREMENT"), cursor.getString(
                    "IS_GENERATEDCOLUMN"
                )
                if "YES" in flags and cursor.getString("TABLE_NAME") == table:
                    generated.add(cursor.getString("COLUMN_NAME"))
            return generated

    def meters(self) -> DataFrame:
        """Return distinct meter IDs, pushing the query down to avoid transferring readings."""
        if self.meter_id is not None:
            return self.spark.range(1).select(
                F.lit(self.meter_id).cast("bigint").alias("meter_id")
            )
        subquery = f'(SELECT DISTINCT "meter_id" FROM {self.name}) meters'
        return self.spark.read.jdbc(self.url, subquery, properties=self._options())

    def own_rows(self, readings_df: DataFrame) -> DataFrame:
        """Filter readings to this table's meter, or return all of them if `meter_id` is unset."""
        if self.meter_id is None:
            return readings_df
        return readings_df.filter(F.col("meter_id") == self.meter_id)

    def create(self, schema: StructType) -> "DatabaseTable":
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        if self._has_rows(self.name, "1 = 0") is None:
            nulls = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            self._write(
                self._as_stored(self.spark.range(0).select(*nulls)), self.name, "append"
            )
        return self

    def append(self, readings_df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows by column name, creating the table if it does not exist.

        A batch is recorded in `<name>_batches` in the same transaction that inserts its rows, so
        replaying it is idempotent.
        """
        self.create(readings_df.schema)
        if batch is None and not self.staged:
            self._write(self._as_stored(readings_df), self.name, "append")
        elif batch is None:
            self._insert_through_staging(readings_df, [])
        else:
            log_table = f"{self.name}_batches"
            writer_id = uuid.uuid5(uuid.NAMESPACE_OID, batch.writer).hex
            batch_key = f"'{writer_id}:{batch.number}'"
            is_applied = self._has_rows(log_table, f"batch = {batch_key}")
            if is_applied is None:
                self.execute(
                    f"CREATE TABLE {log_table} (batch VARCHAR(64) PRIMARY KEY)"
                )
            if not is_applied:
                self._insert_through_staging(
                    readings_df, [f"INSERT INTO {log_table} VALUES ({batch_key})"]
                )

    def replace(self, df: DataFrame) -> None:
        """Overwrite all rows in a single transaction, creating the table if it does not exist."""
        self.create(df.schema)._insert_through_staging(df, [f"DELETE FROM {self.name}"])

    def read(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read the table, partitioned into time ranges with roughly equal row counts.

        Rows are filtered to `since` and `until`, with a one-day margin to allow for time zones.
        """
        bounds = [(">=", since, -DAY), ("<=", until, DAY)]
        time_filter = " AND ".join(
            f'"{self.time_column}" {op} {self._literal(to_utc(timestamp) - EPOCH + margin)}'
            for op, timestamp, margin in bounds
            if timestamp
        )
        time_filter = time_filter or "1 = 1"
        return self._read(
            [f"({pred}) AND {time_filter}" for pred in self._time_ranges(time_filter)]
        )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self) -> closing:
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _has_rows(self, table: str, predicate: str) -> bool | None:
        """Return whether any row matches the predicate, or None if the table does not exist."""
        with self._connect() as connection:
            try:
                query = f"SELECT 1 FROM {table} WHERE {predicate}"
                return connection.createStatement().executeQuery(query).next()
            except Py4JJavaError as exc:
                if exc.java_exception.getSQLState() not in _SQLSTATES_TABLE_NOT_FOUND:
                    raise
                return None

    def _read(self, predicates: list[str]) -> DataFrame:
        options = self._options()
        df = self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=options
        )
        if self.time_as_micros:
            df = df.withColumn(self.time_column, F.timestamp_micros(self.time_column))
        if self.meter_id is not None:
            df = df.select(F.lit(self.meter_id).cast("bigint").alias("meter_id"), "*")
        return df

    def _as_stored(self, df: DataFrame) -> DataFrame:
        """Convert rows to the table's storage schema, with one partition per connection."""
        if self.meter_id is not None:
            df = self.own_rows(df).drop("meter_id")
        if self.time_as_micros:
            df = df.withColumn(self.time_column, F.unix_micros(self.time_column))
        elif (
            not df.select(self.time_column)
            .toDF("tm")
            .filter(GREGORIAN_GAP_PREDICATE)
            .isEmpty()
        ):
            raise ValueError(
                "a timestamp would shift times in October 1582; set time_as_micros"
            )
        return df.repartition(self.connections)

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        # By default Spark maps strings to a LOB type, which some databases cannot compare.
        ddl = ", ".join(
            f"{name} VARCHAR(4000)" for name, dtype in df.dtypes if dtype == "string"
        )
        type_options = {"createTableColumnTypes": ddl} if ddl else {}
        df.write.jdbc(self.url, table, mode, type_options | self._options())

    def _insert_through_staging(
        self, df: DataFrame, pre_statements: Sequence[str]
    ) -> None:
        """Stage rows, then run `pre_statements` and the insert in a single transaction.

        A retried task assigns the same row IDs, so the rows it writes again can be deduplicated.
        """
        partitioned_df = self._as_stored(df)
        staging_table = f"{self.name}_staging_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f'"{name}"' for name in partitioned_df.columns)
        staged_df = partitioned_df.sortWithinPartitions(
            *partitioned_df.columns
        ).withColumn("staged_row", F.monotonically_increasing_id())
        self._write(staged_df.limit(0), staging_table, "error")
        try:
            self._write(staged_df, staging_table, "append")
            dedup_query = (
                f"SELECT {columns} FROM (SELECT DISTINCT * FROM {staging_table}) once"
            )
            self.execute(
                *pre_statements, f"INSERT INTO {self.name} ({columns}) {dedup_query}"
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _time_ranges(self, time_filter: str) -> list[str]:
        """Build partition predicates that match each row once, including null and outlier times.

        Equal-width ranges would skew most rows onto one connection: recent weeks are the densest,
        and clock resets produce timestamps decades old. Boundaries therefore come from an hourly
        histogram computed in the database.
        """
        ts_col = f'"{self.time_column}"'
        date_hour_expr = f"CAST({ts_col} AS DATE), {{fn HOUR({ts_col})}}"
        hour_expr = (
            f"{ts_col} / {to_micros(HOUR)}" if self.time_as_micros else date_hour_expr
        )
        histogram_query = (
            f"(SELECT MIN({ts_col}) AS earliest, COUNT(*) AS readings FROM {self.name}"
            f" WHERE {ts_col} IS NOT NULL AND {time_filter} GROUP BY {hour_expr}) hours"
        )
        hourly_df = self.spark.read.jdbc(
            self.url, histogram_query, properties=self._options()
        )
        earliest = (
            F.col("earliest") if self.time_as_micros else F.unix_micros("earliest")
        )
        quantiles = [n / self.connections for n in range(self.connections)]
        starts = hourly_df.agg(
            F.percentile(earliest, quantiles, F.expr("bigint(readings)"))
        ).first()[0]
        epoch_hours = sorted({int(start // to_micros(HOUR)) for start in starts or []})
        bounds = [self._literal(epoch_hour * HOUR) for epoch_hour in epoch_hours[1:]]
        if not bounds:
            return ["1 = 1"]
        ranges = [
            f"{ts_col} >= {start} AND {ts_col} < {end}"
            for start, end in pairwise(bounds)
        ]
        return [
            f"{ts_col} < {bounds[0]} OR {ts_col} IS NULL",
            *ranges,
            f"{ts_col} >= {bounds[-1]}",
        ]

    def _literal(self, since_epoch: timedelta) -> str:
        if self.time_as_micros:
            return str(to_micros(since_epoch))
        return f"{{ts '{(EPOCH + since_epoch).replace(tzinfo=None)}'}}"

    def _options(self) -> dict[str, str]:
        size = str(self.batch_size)
        return {"fetchsize": size, "batchsize": size, **self.properties}


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the JDBC URL of a new in-memory Derby database, and drop the database on exit.

    It needs no server but is not visible to other processes, so it only works in local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("executors cannot reach an embedded database; pass a JDBC URL")
    java = spark.sparkContext._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:readings{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield url
    finally:
        try:
            java.sql.DriverManager.getConnection(f"{url};drop=true")
        except Py4JJavaError as exc:
            # Derby signals a successful drop by raising a connection exception.
            if exc.java_exception.getSQLState() != _SQLSTATE_DATABASE_CLOSED:
                raise
