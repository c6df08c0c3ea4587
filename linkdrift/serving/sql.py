"""Read-only SQL over the five published tables."""

from collections.abc import Callable, Mapping
from importlib import resources
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from linkdrift.errors import QueryExecutionError
from linkdrift.frames import bind_to_session
from linkdrift.functions.rendering import stringify
from linkdrift.serving.guard import SelectValidator
from linkdrift.session import fork_session
from linkdrift.sources.database import Version

_SESSION_CONFIG = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.caseSensitive": "false",
    # Disable the row limit. Spark's recursion depth limit still stops infinite recursion.
    "spark.sql.cteRecursionRowLimit": "-1",
}

type Arguments = Mapping[str, object] | None


class SqlService:
    """Runs Spark SQL queries in an isolated session whose only views are the published tables.

    `table` loads a published table by name. It is called lazily, only for tables that a query references.
    """

    def __init__(self, spark: SparkSession, table: Callable[[str], DataFrame]):
        self.spark = spark
        self._table = table
        self._session = fork_session(spark, _SESSION_CONFIG)
        self._guard = SelectValidator(self._session)
        self._views: set[str] = set()
        self._views_lock = Lock()

    @classmethod
    def of(cls, version: Version) -> "SqlService":
        """Create a service pinned to `version`, unaffected by later commits."""
        return cls(version.spark, version.table)

    def select(self, query: str | None, params: Arguments = None) -> DataFrame:
        """Return the query's typed result as a lazy DataFrame. `params` are bound to `:name` markers as literals."""
        return bind_to_session(self.spark, self._analyse(query, params))

    def select_text(self, query: str | None, params: Arguments = None) -> DataFrame:
        """Return the result of `select` with every value converted to a string."""
        return stringify(self.select(query, params))

    def export(
        self,
        query: str | None,
        folder: str,
        params: Arguments = None,
        render: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Execute the query, write the result as Parquet to a new `folder`, and read it back."""
        result = self._analyse(query, params)
        result = render(result) if render else result
        try:
            result.write.parquet(folder)
        except (PySparkException, Py4JJavaError) as error:
            raise QueryExecutionError(str(error)) from error
        return self.spark.read.schema(result.schema).parquet(folder)

    def _analyse(self, query: str | None, params: Arguments) -> DataFrame:
        referenced_tables = self._guard.check(query)
        with self._views_lock:
            for name in referenced_tables - self._views:
                bind_to_session(self._session, self._table(name)).createTempView(name)
                self._views.add(name)
        try:
            result = self._session.sql(query, dict(params or {}))
        except (PySparkException, Py4JJavaError) as error:
            raise QueryExecutionError(str(error)) from error
        if len(set(result.columns)) < len(result.columns):
            raise QueryExecutionError(
                f"output columns need distinct names, but they are {', '.join(result.columns)}"
            )
        return result


def load_saved_query(name: str) -> str:
    """Load the SQL text of a query bundled with the service."""
    return (
        resources.files(__package__)
        .joinpath("saved", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
