"""Test that table references are extracted from SQL text without false positives."""

import pytest

from tests.builders import activity, expression, resource, make_submission, write_tables
from tests.comparing import JOBS, assert_same_rows

# Maps each statement to the tables it references. Write targets are prefixed with ">".
CASES = {
    "select 1": "",
    "SELECT * FROM Orders": "orders",
    "SELECT*FROM[core].[Order Lines]o": "core.order lines",
    'SELECT * FROM db.[a.b]."Say ""hi""" x': 'db.a.b.say "hi"',
    "SELECT * FROM server.db . core . [a]]b]": "db.core.a]b",
    "SELECT * FROM db..übersicht": "db.übersicht",
    "SELECT * FROM a JOIN b ON a.x = b.x LEFT OUTER JOIN s.c USING (x)": "a;b;s.c",
    "SELECT x, y FROM a p, s.b AS q WITH (NOLOCK, INDEX(i)), c ORDER BY x, y": "a;s.b;c",
    "SELECT * FROM (SELECT max(x), y FROM a, b) q, c": "a;b;c",
    "SELECT * FROM a (NOLOCK) WHERE x IN (SELECT x FROM b)": "a;b",
    "SELECT 'FROM no', [FROM nor] FROM a -- FROM neither\n/* JOIN it's not */ JOIN b ON 1=1": "a;b",
    "SELECT 'it''s -- FROM no' FROM [it's -- here]": "it's -- here",
    "SELECT EXTRACT(year FROM d), TRIM('x' FROM e) FROM a WHERE p IS DISTINCT FROM q": "a",
    "WITH c AS (SELECT * FROM a), d (x, y) AS (SELECT * FROM c) SELECT * FROM d, s.c": "a;s.c",
    "WITH t AS (SELECT 1 x) SELECT * FROM t; DELETE FROM t": ">t",
    "INSERT INTO orders SELECT * FROM stage.orders AS orders": ">orders;stage.orders",
    "SELECT * FROM stage.orders orders; TRUNCATE TABLE orders": ">orders;stage.orders",
    "SELECT ';' FROM a [;], b o; UPDATE o SET x = 1; DELETE FROM p FROM c p": "a;b;>o;>c;c",
    "SELECT * FROM dbo.split(@x) s JOIN #temp t ON 1=1 JOIN @rows r ON 1=1": "",
    "SELECT * INTO s.copy FROM a": ">s.copy;a",
    "SELECT * INTO #copy FROM a": "a",
    "INSERT INTO t (x, y) SELECT x, y FROM a": ">t;a",
    "INSERT t VALUES (1)": ">t",
    "UPDATE TOP (5) s.t SET x = 1": ">s.t",
    "UPDATE o SET x = 1 FROM s.orders AS o JOIN b ON 1=1": ">s.orders;s.orders;b",
    "UPDATE o SET x = 1 FROM #temp o": "",
    "DELETE FROM t WHERE x IN (SELECT x FROM a)": ">t;a",
    "DELETE o FROM orders o": ">orders;orders",
    "MERGE INTO t USING a ON 1=1 WHEN MATCHED THEN UPDATE SET x = 1 WHEN MATCHED THEN DELETE"
    " WHEN NOT MATCHED THEN INSERT VALUES (1);": ">t;a",
    "TRUNCATE TABLE [t (old, kept)]; DROP TABLE IF EXISTS u; CREATE TABLE v (x int)": (
        ">t (old, kept);>u;>v"
    ),
    "SELECT * FROM @{item().schema}.t JOIN s.x_@{item().n} ON 1=1 JOIN [@{item().t}] ON 1=1": "t",
    "@concat('SELECT * FROM core.orders WHERE d > ', pipeline().parameters.d)": "core.orders",
    "@concat('DELETE ', toLower('S.T'), ' WHERE ''', item(), ''' IN (SELECT y FROM a)')": ">s.t;a",
    f"SELECT * FROM {'(SELECT * FROM ' * 50}a{') q' * 50}, b": "a;b",
    "SELECT * FROM a JOIN b ON a.x = CASE WHEN f(b.x, 1) THEN 1 END, c": "a;b;c",
    "SELECT * FROM (a JOIN b ON 1=1), TABLE(f(1)), c FOR XML PATH, ROOT": "a;b;c",
    "DROP TABLE a, b; TRUNCATE core.t; CREATE TABLE u (x int, y int)": ">a;>b;>core.t;>u",
    "UPDATE STATISTICS core.t; SELECT x FROM a FOR UPDATE NOWAIT": "a",
    "/* a /* b */ FROM ghost /* it's /*/ c */ */ JOIN it */ SELECT '/*' FROM a /* /* */ , b": "a",
    f"SELECT 1 WHERE x IN ({'1, ' * 100_000}1) UNION SELECT '{'x' * 100_000}' FROM last": "last",
}


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    script_activity = activity(
        "run", "Script", scripts=[{"text": sql} for sql in CASES]
    )
    input_dir = write_tables(
        tmp_path_factory.mktemp("scripts"),
        factory_templates=[
            make_submission(1, resource("pipelines", "w", activities=[script_activity]))
        ],
        left_objects=[],
        right_tables=[],
    )
    return JOBS["sql_table_references"](spark, input_dir).collect()


@pytest.mark.parametrize("sql", CASES, ids=lambda sql: sql[:50])
def test_extracts_table_references(found, sql):
    statement_rows = [
        row for row in found if row.setting == f"scripts[{list(CASES).index(sql)}]"
    ]
    tables = [
        ">" * (row.access == "write") + ".".join(filter(None, row[6:9]))
        for row in statement_rows
    ]
    assert sorted(tables) == sorted(filter(None, CASES[sql].split(";")))


def test_nested_queries_are_matched_against_both_catalogs(spark, tmp_path):
    script_activity = activity(
        "tidy", "Script", scripts=[{"text": "DELETE FROM core.gone"}]
    )
    copy_activity = activity(
        "load",
        "Copy",
        source={"sqlReaderQuery": expression("SELECT * FROM core.Orders")},
        sink={"preCopyScript": "TRUNCATE TABLE orders"},
    )
    until_activity = activity("again", "Until", activities=[script_activity])
    input_dir = write_tables(
        tmp_path,
        factory_templates=[
            make_submission(
                1,
                resource("pipelines", "w", activities=[copy_activity, until_activity]),
            )
        ],
        left_objects=[
            {"schema_name": "core", "object_name": "Orders", "object_type": "U "}
        ],
        right_tables=[{"table_schema": "MART", "table_name": "ORDERS"}],
    )
    assert_same_rows(
        JOBS["sql_table_references"](spark, input_dir).drop(
            "factory_id", "workflow", "activity_type"
        ),
        [
            (
                *("load", "source.sqlReaderQuery", "read", None, "core", "orders"),
                *("schema and name", "name"),
            ),
            (
                "load",
                "sink.preCopyScript",
                "write",
                None,
                None,
                "orders",
                "name",
                "name",
            ),
            ("tidy", "scripts[0]", "write", None, "core", "gone", None, None),
        ],
    )


def test_all_sample_references_match_a_catalog(spark, sample):
    rows = JOBS["sql_table_references"](spark, sample.path).collect()
    assert {row.access for row in rows} == {"read", "write"}
    assert all(row.left_match or row.right_match for row in rows)
