"""Input tables accessed through a connector rather than a file path, such as warehouse tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

from pressgauge.sources.arrow_source import ArrowSource
from pressgauge.sources.evolution import (
    ColumnDefaults,
    conform_to_schema,
    with_defaults,
)
from pressgauge.sources.schemas import SCHEMAS
from pressgauge.sources.snapshots import parameters_folder_name

PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
BUILTIN_CONNECTORS = {ArrowSource.name(): ArrowSource}


@dataclass(frozen=True)
class Connection:
    """Connection settings for one input table.

    Attributes:
        connector: A Spark data source name, such as ``jdbc`` or ``arrow``, or a Python data source class.
        options: Connector options. They may contain passwords, so they are never printed or persisted.
        takes_or: Whether the connector supports OR predicates. Spark does not push these down to Python data sources.
    """

    connector: str | type[DataSource]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    takes_or: bool = False

    def __str__(self) -> str:
        return f"{self._name}:{parameters_folder_name({name: str(value) for name, value in self.options.items()})}"

    def request(
        self,
        spark: SparkSession,
        table: str,
        predicates: Sequence[Column],
        optional: ColumnDefaults | None = None,
    ) -> DataFrame:
        """Read the rows that match any of the ``predicates``, which must be mutually exclusive.

        Materialize the result before using it. Otherwise every use queries the source again, and Spark gives a Python
        data source the filters of the most recently planned query. For the same reason, each predicate gets its own
        load of the source.
        """
        source = BUILTIN_CONNECTORS.get(self.connector, self.connector)
        if not isinstance(source, str):
            spark.dataSource.register(source)
        if spark.conf.get(PUSHDOWN_SETTING, None) is None:
            spark.conf.set(PUSHDOWN_SETTING, True)

        def read_filtered(predicate: Column) -> DataFrame:
            df = spark.read.format(self._name).options(**self.options).load()
            return (
                conform_to_schema(df, table, optional or ())
                .select(*SCHEMAS[table])
                .filter(predicate)
            )

        df = reduce(
            DataFrame.union,
            map(
                read_filtered,
                [reduce(or_, predicates)] if self.takes_or else predicates,
            ),
        )
        return with_defaults(df, optional or {}).select(*SCHEMAS[table])

    @property
    def _name(self) -> str:
        return (
            self.connector if isinstance(self.connector, str) else self.connector.name()
        )
