"""Validate and execute a log of SQL requests (`sql_id`, `sql_text`).

Only the driver can parse or plan SQL, so each *distinct* query is fetched in bounded batches, and its
outcome is written to storage and joined back to the log. Result rows are never collected to the driver.
"""

import logging
from collections.abc import Callable
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, sha2

from linkdrift.errors import QueryExecutionError, QueryRejectedError
from linkdrift.functions.rendering import tab_separated
from linkdrift.operators.skew import HotKeys, grid_join, lookup_join
from linkdrift.schema import STRING, columns
from linkdrift.serving.guard import SelectValidator
from linkdrift.serving.sql import SqlService
from linkdrift.session import run_concurrently
from linkdrift.sources.files import HadoopPath
from linkdrift.sources.scratch import new_scratch_folder

log = logging.getLogger(__name__)

TEXTS_PER_BATCH = 1000


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return an `allowed` flag and any rejection `reason` for each request, without executing the queries."""
    validator = SelectValidator(requests.sparkSession)
    outcomes = _with_outcomes(
        _with_digests(requests), lambda digest, query: validator.refusal(query)
    )
    return outcomes.select(
        "sql_id",
        col("outcome").isNull().alias("allowed"),
        col("outcome").alias("reason"),
    )


def answer_requests(service: SqlService, requests: DataFrame) -> DataFrame:
    """Execute the requests and return each result row as tab-separated text with status ok.

    A request without results gets a single row with status refused, failed or empty.
    """
    spark = requests.sparkSession
    folder = new_scratch_folder(spark, "answers")
    HadoopPath(spark, folder).make_folder()

    def execute_query(digest: str, query: str) -> str | None:
        try:
            service.export(query, f"{folder}/digest={digest}", render=tab_separated)
        except QueryRejectedError:
            return "refused"
        except QueryExecutionError as error:
            log.info("query %s failed: %s", digest, error)
            return "failed"
        return None

    requests = _with_digests(requests)
    outcomes = _with_outcomes(requests, execute_query)
    results = spark.read.schema(columns(row_text=STRING, digest=STRING)).parquet(folder)
    with_results = grid_join(
        results, outcomes.filter(col("outcome").isNull()), ["digest"]
    )
    nonempty_digests = results.select("digest", lit(True).alias("has_rows")).distinct()
    no_results = lookup_join(
        outcomes, nonempty_digests, ["digest"], "left", HotKeys(requests, ["digest"])
    ).filter(col("outcome").isNotNull() | col("has_rows").isNull())
    return with_results.select(
        "sql_id", lit("ok").alias("status"), "row_text"
    ).unionByName(
        no_results.select("sql_id", coalesce("outcome", lit("empty")).alias("status")),
        allowMissingColumns=True,
    )


def _with_digests(requests: DataFrame) -> DataFrame:
    query = coalesce("sql_text", lit(""))
    return requests.select(
        "sql_id", sha2(query, 256).alias("digest"), query.alias("text")
    )


def _with_outcomes(
    requests: DataFrame, get_outcome: Callable[[str, str], str | None]
) -> DataFrame:
    spark = requests.sparkSession
    folder = new_scratch_folder(spark, "outcomes")
    HadoopPath(spark, folder).make_folder()
    for batch in batched(
        requests.select("digest", "text").distinct().toLocalIterator(), TEXTS_PER_BATCH
    ):
        batch_outcomes = run_concurrently(
            spark, [partial(get_outcome, row.digest, row.text) for row in batch]
        )
        table = pa.table(
            {
                "digest": [row.digest for row in batch],
                "outcome": pa.array(batch_outcomes, pa.string()),
            }
        )
        spark.createDataFrame(table).coalesce(1).write.mode("append").parquet(folder)
    outcomes = spark.read.schema(columns(digest=STRING, outcome=STRING)).parquet(folder)
    return lookup_join(requests.select("sql_id", "digest"), outcomes, ["digest"])
