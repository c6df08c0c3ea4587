"""Tests for the read-only query service. The attack queries are synthetic and would be harmless if executed."""

import pytest

from linkdrift import SqlService, TableFolder, outdated_page
from linkdrift.errors import (
    CategoryNotFoundError,
    QueryExecutionError,
    QueryRejectedError,
)
from linkdrift.queries.serving import select_guard, select_service
from linkdrift.queries.workspace import create_published_warehouse
from linkdrift.serving.guard import SelectValidator
from tests.support.plain import ProductionState
from tests.support.tables import assert_same_rows, collect_sorted_rows, write_tables

ALLOWED_QUERIES = [
    "SELECT 1",
    " select * from PAGE ; ",
    "/* DROP TABLE page; */ SELECT ';' FROM `page` -- ; DELETE",
    "SELECT no_such_column, no_such_function(1) FROM pageoutdatedness",
    "SELECT 'reflect(' AS reflect FROM categoryoutdated",
    "WITH a AS (SELECT * FROM page), b AS (SELECT * FROM A) SELECT * FROM b",
    "WITH RECURSIVE r (n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM r WHERE n < 3) SELECT * FROM r",
    "(SELECT pl_from FROM pagelinks) EXCEPT (SELECT cl_from FROM categorylinks)",
    "SELECT * FROM page WHERE EXISTS (SELECT 1 FROM pagelinks WHERE pl_from = page_id)",
    "SELECT * FROM IDENTIFIER('pa' || 'ge')",
    "SELECT from_xml('<a/>', 'b INT')",
    "SELECT from_xml('<a><b>1</b></a>', 'b INT', map('MODE', 'PERMISSIVE', 'rowTag', 'a'))",
    "SELECT * FROM range(3), explode(array(1, 2))",
    "SELECT count(*) FROM (TABLE page) GROUP BY page_namespace",
]

REJECTED_QUERIES = [
    *(
        None,
        "",
        " \n",
        "-- nothing",
        ";",
        "SELEC 1",
        "SELECT 'open",
        "SELECT 1; SELECT 2",
        "SELECT 1 LIMIT 5, 10",
    ),
    *(
        "DROP TABLE page",
        "DELETE FROM page",
        "SET a = 1",
        "USE other",
        "CACHE TABLE page",
        "BEGIN SELECT 1; END",
    ),
    *(
        "SHOW TABLES",
        "DESCRIBE page",
        "EXPLAIN SELECT 1",
        "EXECUTE IMMEDIATE 'SELECT 1'",
    ),
    "CREATE TABLE copy AS SELECT * FROM page",
    "WITH a AS (SELECT * FROM page) INSERT INTO page SELECT * FROM a",
    "FROM page INSERT INTO page SELECT * INSERT INTO page SELECT *",
    "SELECT TRANSFORM (page_id) USING 'cat' AS x FROM page",
    "SELECT `Reflect`('java.lang.Math', 'abs', -1)",
    "SELECT IDENTIFIER('java_' || 'method')('java.lang.Math', 'abs', -1)",
    "SELECT 1 FROM page WHERE EXISTS (SELECT try_reflect('java.lang.Math', 'abs', -1))",
    "SELECT rank() OVER w FROM page WINDOW w AS (ORDER BY reflect('java.lang.Math', 'abs', -1))",
    "SELECT * FROM VALUES (reflect('java.lang.Math', 'abs', -1))",
    "SELECT transform(array(1), x -> reflect('java.lang.Math', 'abs', x))",
    "SELECT * FROM parquet.`/no/such/folder`",
    "SELECT from_xml('<a/>', 'b INT', map('rowValidationXSDPath', '/no/such/file'))",
    "SELECT from_xml('<a/>', 'b INT', map('mode', 'PERMISSIVE', reverse('htaPDSXnoitadilaVwor'), '/no/such/file'))",
    "SELECT from_xml('<a/>', 'b INT', str_to_map('rowValidationXSDPath:/no/such/file'))",
    *("VALUES (1)", "TABLE page", "FROM page", "SELECT * FROM python_worker_logs()"),
    "SELECT * FROM default.page",
    "SELECT * FROM IDENTIFIER('stg_' || 'page')",
    "SELECT (SELECT max(id) FROM accounts)",
    "SELECT * FROM page LIMIT (SELECT count(*) FROM accounts)",
    "WITH accounts AS (SELECT * FROM accounts) SELECT * FROM accounts",
    "WITH a AS (SELECT * FROM b), b AS (SELECT 1) SELECT * FROM a",
    "SELECT * FROM (WITH accounts AS (SELECT 1) SELECT * FROM accounts) UNION SELECT * FROM accounts",
]


@pytest.fixture(scope="module")
def published(spark, odd_dir):
    return create_published_warehouse(TableFolder(spark, odd_dir)).production.latest()


@pytest.fixture(scope="module")
def service(published):
    return SqlService.of(published)


@pytest.mark.parametrize("text", ALLOWED_QUERIES)
def test_validator_accepts_allowed_queries(spark, text):
    assert SelectValidator(spark).refusal(text) is None


@pytest.mark.parametrize("text", REJECTED_QUERIES)
def test_validator_rejects_disallowed_queries(spark, text):
    assert SelectValidator(spark).refusal(text)


def test_select_text_binds_parameters_as_literals_and_returns_strings(service):
    sql = "SELECT count(*) AS pages FROM page WHERE page_title = :title"
    assert collect_sorted_rows(service.select_text(sql, {"title": "It's"})) == [("1",)]
    assert collect_sorted_rows(service.select_text(sql, {"title": "x' OR '1'='1"})) == [
        ("0",)
    ]


def test_recursive_cte_runs_to_completion(service):
    sql = "WITH RECURSIVE r (n) AS (SELECT 1 UNION ALL SELECT 2 * n FROM r WHERE n < :last) SELECT n FROM r"
    assert collect_sorted_rows(service.select(sql, {"last": 8})) == [
        (1,),
        (2,),
        (4,),
        (8,),
    ]


def test_sql_variable_substitution_is_disabled(service):
    assert collect_sorted_rows(service.select("SELECT '${system:java.version}'")) == [
        ("${system:java.version}",)
    ]


def test_service_temp_views_are_isolated_from_caller(spark, service):
    spark.range(1).createOrReplaceTempView("callers_view")
    with pytest.raises(QueryRejectedError):
        service.select("SELECT * FROM callers_view")
    service.select("SELECT * FROM page")
    assert not spark.catalog.tableExists("page")


@pytest.mark.parametrize(
    "text", ["SELECT no_such_column FROM page", "SELECT page_id, page_id FROM page"]
)
def test_allowed_query_can_raise_execution_error(service, text):
    with pytest.raises(QueryExecutionError):
        service.select(text)


def test_category_lookup_requires_exact_match(published, wiki):
    [expected] = (
        row
        for row in ProductionState.of(wiki).categoryoutdated
        if row[0] == "Living_villagers"
    )
    assert list(outdated_page(published, "Living_villagers").values()) == list(
        map(str, expected)
    )
    for category in (
        "living_villagers",
        "Living_villagers ",
        "Living%",
        "x' OR '1'='1",
    ):
        with pytest.raises(CategoryNotFoundError):
            outdated_page(published, category)


def test_every_logged_request_is_validated_and_gets_full_response(
    at_scale, wiki, tmp_path
):
    page_responses = [
        ("ok", f"{page[2]}\t{page[3].isoformat()}\tNULL") for page in wiki["wiki_page"]
    ]
    responses_by_sql = {
        "SELECT page_title, page_touched, NULL FROM page": page_responses,
        "SELECT 1 FROM page WHERE page_namespace = 4": [("ok", "1")] * 2,
        "SELECT * FROM categoryoutdated WHERE false": [("empty", None)],
        "SELECT no_such_column FROM page": [("failed", None)],
        "SELECT 1 DIV (page_id - 50) FROM page": [("failed", None)],
        "DROP TABLE page": [("refused", None)],
        None: [("refused", None)],
    }
    requests = list(enumerate([*responses_by_sql, *responses_by_sql]))
    input_dir = write_tables(tmp_path, wiki | {"sql_requests": requests})
    expected = [
        (sql_id, *response)
        for sql_id, sql in requests
        for response in responses_by_sql[sql]
    ]
    assert_same_rows(select_service(at_scale, input_dir).collect(), expected)

    rejected_ids = {sql_id for sql_id, status, _ in expected if status == "refused"}
    validation_results = sorted(
        (row.sql_id, row.allowed, row.reason is None)
        for row in select_guard(at_scale, input_dir).collect()
    )
    assert validation_results == [
        (sql_id, sql_id not in rejected_ids, sql_id not in rejected_ids)
        for sql_id, _ in requests
    ]


@pytest.mark.parametrize("query", [select_guard, select_service])
def test_empty_request_log_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
