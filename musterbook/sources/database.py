"""Source connector for the live records database, read in parallel over JDBC."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from musterbook.dates import DateLike, month_end, to_date
from musterbook.sources.schemas import INTERVAL_TABLES, MissingTable

# Login timeout property and its units per second, for the JDBC subprotocols that don't accept
# loginTimeout in seconds.
_TIMEOUT_PROPERTIES = {
    "informix-sqli": ("INFORMIXCONTIME", 1),
    "mariadb": ("connectTimeout", 1000),
    "mysql": ("connectTimeout", 1000),
    "oracle": ("oracle.net.CONNECT_TIMEOUT", 1000),
}

# History tables are partitioned by date, which also avoids skew from a person with many rows.
_DATE_PARTITION_COLUMNS = {
    **{table: columns.start for table, columns in INTERVAL_TABLES.items()},
    "prsn_rlse": "rlse_dt",
    "ad_seg_typ": "begin_dt",
    "dcpln_case": "filing_dt",
}

# The other growing tables are partitioned by id modulo the connection count. Range partitions would
# be skewed, because a few mistyped ids are extreme outliers.
_ID_PARTITION_COLUMNS = {
    "ofndr": "ofndr_num",
    "ofndr_name": "name_id",
    "ofndr_dob": "name_id",
    "dio_bed": "bed_id",
    "parole_eligibility_tracking": "parole_elig_tracking_id",
    "parole_eligibility_dates": "parole_elig_tracking_id",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database that holds the source tables under their original names.

    ``properties`` are passed to Spark's JDBC reader (``user``, ``password`` and so on). Each
    growing table is read over ``connections`` parallel connections, and a connection attempt
    times out after ``timeout_seconds``.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    today: DateLike = field(default_factory=date.today)
    connections: int = 8
    timeout_seconds: int = 10

    def connection_properties(self) -> dict[str, str]:
        """Return the JDBC connection properties; the caller's values override the defaults."""
        subprotocol = self.url.removeprefix("jdbc:").split(":")[0]
        timeout_key, units_per_second = _TIMEOUT_PROPERTIES.get(
            subprotocol, ("loginTimeout", 1)
        )
        return {
            timeout_key: str(self.timeout_seconds * units_per_second),
            "fetchsize": "10000",
            # Dates that are stored as timestamps must not shift with the time zone.
            "preferTimestampNTZ": "true",
            **self.properties,
        }

    def reader(self, spark: SparkSession) -> Callable[[str], DataFrame]:
        """Return a function that reads a source table by name."""
        return partial(self._read, spark)

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        try:
            return spark.read.jdbc(
                self.url,
                table,
                predicates=self._shares(spark, table),
                properties=self.connection_properties(),
            )
        except (Py4JJavaError, PySparkException) as error:
            raise MissingTable(
                f"source table {table} can't be read from the database"
            ) from error

    def _shares(self, spark: SparkSession, table: str) -> list[str] | None:
        """Build one JDBC partition predicate per connection; every row matches exactly one."""
        if self.connections < 2:
            return None
        if table in _ID_PARTITION_COLUMNS:
            column = _ID_PARTITION_COLUMNS[table]
            mod_expr = f"ABS({{fn MOD({column}, {self.connections})}})"
            predicates = [
                f"{mod_expr} = {partition}" for partition in range(self.connections)
            ]
        elif table in _DATE_PARTITION_COLUMNS:
            column = _DATE_PARTITION_COLUMNS[table]
            bounds = [f"{{d '{day}'}}" for day in self._date_cuts(spark, table, column)]
            ranges = [
                f"{column} >= {lo} AND {column} < {hi}"
                for lo, hi in zip(bounds, bounds[1:])
            ]
            predicates = [
                f"{column} < {bounds[0]}",
                *ranges,
                f"{column} >= {bounds[-1]}",
            ]
        else:
            return None
        return [f"{predicates[0]} OR {column} IS NULL", *predicates[1:]]

    def _date_cuts(self, spark: SparkSession, table: str, column: str) -> list[date]:
        """Compute balanced date boundaries from monthly row counts aggregated in the database."""
        subquery = (
            f"SELECT {{fn YEAR({column})}} AS y, {{fn MONTH({column})}} AS m"
            f" FROM {table} WHERE {column} IS NOT NULL"
        )
        query = f"(SELECT y, m, COUNT(*) AS n FROM ({subquery}) dated GROUP BY y, m) monthly"
        counts_df = spark.read.jdbc(
            self.url, query, properties=self.connection_properties()
        )
        counts = {
            date(int(year), int(month), 1): int(n)
            for year, month, n in counts_df.collect()
        }
        return compute_partition_boundaries(
            counts or {to_date(self.today).replace(day=1): 1}, self.connections
        )


def compute_partition_boundaries(
    rows_per_month: Mapping[date, int], num_partitions: int
) -> list[date]:
    """Return date boundaries for equal-sized partitions, assuming rows are uniform in a month."""
    months = sorted(rows_per_month)
    cumulative_counts = list(accumulate(rows_per_month[month] for month in months))
    boundaries = []
    for partition in range(1, num_partitions):
        target_count = cumulative_counts[-1] * partition / num_partitions
        index = bisect_right(cumulative_counts, target_count)
        fraction = (
            1
            - (cumulative_counts[index] - target_count) / rows_per_month[months[index]]
        )
        boundaries.append(
            months[index] + timedelta(int(fraction * month_end(months[index]).day))
        )
    return boundaries
