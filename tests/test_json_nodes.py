"""JSON edge cases the generated templates cannot cover: formatting, duplicate keys, deep nesting."""

import json as python_json

import pytest

from templatelens.functions import json_nodes as json
from templatelens.functions.arrays import collect_descendants
from templatelens.functions.json_documents import parse_document
from templatelens.functions.sql import let, unpack
from templatelens.plans import shredding, template_imports
from templatelens.templates.documents import parse_templates
from tests.builders import activity, resource, make_submission, write_tables


def evaluate(spark, document, expression):
    df = spark.createDataFrame([(document,)], "text string")
    return df.selectExpr(
        unpack(let("root", parse_document("text"), expression))
    ).first()


@pytest.mark.parametrize(
    ("spelled", "code", "scalar", "fragment"),
    [
        (r'"[1]"', 1, "[1]", None),
        (r'"~"', 1, "~", None),
        (r'"1"', 1, "1", None),
        *(
            (n, 2, n, None)
            for n in ("12345678901234567.25", "12345678.5", "0.0001", "1e400", "-0")
        ),
        ('[ 1.50 ,"1.50", "\\" 2.50,"]', 4, None, '[1.50,"1.50","\\" 2.50,"]'),
        ('{"1.0": -1E+2}', 5, None, '{"1.0":-1E+2}'),
        ("1" * 1500, 2, "1" * 1500, None),
        (r'{ "b" : "é\/", "a" : [ "🚢" ] }', 5, None, '{"b":"é/","a":["🚢"]}'),
        (r'["\\ud83d\\udea2", "\\🚢"]', 4, None, r'["\\ud83d\\udea2","\\🚢"]'),
        (
            r'{"~k":"~v","[k":"\"[v","k\\":"{"}',
            5,
            None,
            r'{"~k":"~v","[k":"\"[v","k\\":"{"}',
        ),
    ],
    ids=lambda value: str(value)[:20],
)
def test_preserves_values_regardless_of_formatting(
    spark, spelled, code, scalar, fragment
):
    fields = json.read(
        "root",
        code=json.node_at("a").then(json.type_code),
        scalar=json.scalar_at("a"),
        fragment=json.fragment_at("a"),
    )
    assert evaluate(spark, rf'{{"a": {spelled}}}', fields) == (code, scalar, fragment)


def test_deduplicates_object_keys(spark):
    members = evaluate(spark, '{"b":1,"a":2,"b":3}', f"struct({json.members('root')})")[
        0
    ]
    assert [member.key for member in members] == ["b", "a"]


def test_reads_same_path_with_multiple_accessors(spark):
    fields = json.read(
        "root",
        whole=json.fragment_at("a"),
        members=json.members_at("a").then(lambda members: f"{members}.key"),
        text=json.fragment_at("a.b"),
        elements=json.elements_at("a.b"),
    )
    assert evaluate(spark, '{"a":{"b":[1]}}', fields) == (
        '{"b":[1]}',
        ["b"],
        "[1]",
        ["1"],
    )


def test_json_strings_are_not_parsed_as_resources_or_parameters(spark):
    valid = resource("datasets", "real")
    serialized = python_json.dumps(resource("datasets", "text"))
    body = python_json.dumps(
        {"parameters": '{"p":{}}', "resources": [serialized, None, 1, valid]}
    )
    bodies = [(body,), (body.replace('"{', '"\\u007B'),)]
    for row in parse_templates(spark.createDataFrame(bodies, "body string")).collect():
        assert [(r.resource_pos, r.resource_name) for r in row.resources] == [
            (3, "real")
        ]
        assert row.parameters is None


def test_resource_parses_identically_in_typical_and_edge_case_documents(spark):
    dataset = resource("datasets", "ship", note="[🚢] \x1f", size=1.5)
    bodies = [
        (python_json.dumps({"resources": [dataset], "other": text}),)
        for text in ("", "{")
    ]
    typical, edge_case = parse_templates(
        spark.createDataFrame(bodies, "body string")
    ).collect()
    assert typical.resources == edge_case.resources


def test_long_strings_are_not_truncated(spark):
    text = '["\\' * 500_000
    document = python_json.dumps({"a": text})
    assert evaluate(spark, document, json.read("root", a=json.scalar_at("a"))).a == text


def test_traverses_deeply_nested_json(spark, tmp_path):
    loop, settings = activity("same", "Wait"), "deep"
    for _ in range(120):
        loop = activity("same", "Until", activities=[loop])
        settings = {"k": settings}
    activities = [loop, {"name": "copy", "type": "Copy", "k": settings}]
    template = make_submission(1, resource("pipelines", "w", activities=activities))
    folder = write_tables(tmp_path, factory_templates=[template])
    assert (
        template_imports.duplicate_template_keys(spark, folder).first().occurrences
        == 121
    )
    assert shredding.shred_all_activities(spark, folder).tail(1)[0].json_level == 361
    deepest = shredding.shred_copy_attributes(spark, folder).filter(
        "attribute_value = 'deep'"
    )
    assert deepest.first().attribute == ".".join("k" * 121)


def test_distinguishes_parser_limit_errors_from_malformed_json(spark):
    deep = "[" * 1100 + "]" * 1100
    long_key = python_json.dumps({"k" * 60_000: 1.5})
    # Intentionally malformed JSON.
    invalid = [
        deep[:-1],
        f"{deep},1",
        f'{deep},"x":1',
        long_key.replace("kk", "\\x", 1),
        "[01.5]",
    ]
    bodies = spark.createDataFrame(
        [(body,) for body in (deep, long_key, *invalid)], "body string"
    )
    errors = [
        row.problem for row in parse_templates(bodies).select("problem").collect()
    ]
    assert ["is JSON, but" in error for error in errors] == [True] * 2 + [False] * 5


def test_raises_when_tree_exceeds_max_depth(spark):
    descendants = collect_descendants("id", "n", "IF(n < 2000, array(n + 1), array())")
    assert spark.range(1000, 1001).selectExpr(f"size({descendants})").first()[0] == 1000
    with pytest.raises(Exception, match="1024 levels"):
        spark.range(1).selectExpr(descendants).collect()
