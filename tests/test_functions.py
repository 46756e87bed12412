"""Test the column functions on edge cases, and against the Python reference model on generated values."""

import json
import re
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nestmill.functions import access, predicates, readers, scalars
from nestmill.functions.parsing import canonical, is_valid, parse, quote_numbers
from nestmill.functions.recursive import contains_pairwise, extract_leaves
from nestmill.functions.sql import register_functions
from nestmill.sources.formats import read_feed_responses
from tests import awkward
from tests import json_model as model
from tests.inputs import assert_rows, collect_rows

# Each Hypothesis example is a batch of values, evaluated in a single Spark job.
batch_settings = settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def nested_json_values(leaf_values, keys):
    return st.recursive(
        leaf_values,
        lambda children: st.lists(children, max_size=3)
        | st.dictionaries(keys, children, max_size=3),
        max_leaves=8,
    )


any_values = nested_json_values(
    st.none() | st.booleans() | st.integers(-(10**30), 10**30) | st.text(), st.text()
)
similar_values = nested_json_values(
    st.sampled_from([None, True, 1, 1.0, "1", "a"]), st.sampled_from(["a", 'b"'])
)
number_literals = st.from_regex(
    r"-?(0|[1-9][0-9]{0,9})(\.[0-9]{1,9})?([eE][-+]?0?1?[0-9])?", fullmatch=True
)


def evaluate_columns(spark, texts, build_columns):
    """Evaluate `build_columns(text, parsed_value)` for each input string and return the rows in input order."""
    df = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    parsed_df = df.withColumn("value", parse(F.col("text")))
    columns = build_columns(F.col("text"), F.col("value"))
    return collect_rows(
        parsed_df.select(*(column.alias(f"c{n}") for n, column in enumerate(columns)))
    )


def test_malformed_json_is_invalid_and_parses_to_null(spark):
    texts = [*awkward.MALFORMED_JSON, None]
    assert set(
        evaluate_columns(
            spark, texts, lambda text, value: [is_valid(text), F.isnull(value)]
        )
    ) == {(False, True)}


def test_distinguishes_json_null_missing_key_and_sql_null(spark):
    def build_columns(_, value):
        member = access.member(value, "a")
        return [
            canonical(member),
            access.text_of(member),
            predicates.has_key(value, "a"),
            access.type_of(member),
        ]

    assert evaluate_columns(
        spark, ['{"a":null}', '{"a":"null"}', "{}", None], build_columns
    ) == [
        ("null", None, True, "null"),
        ('"null"', "null", True, "string"),
        (None, None, False, None),
        (None, None, None, None),
    ]


def test_numeric_path_segment_matches_object_key_or_array_index(spark):
    def build_columns(_, value):
        elements = [access.text_of(access.element(value, n)) for n in (2, 5, -1)]
        return [
            access.get_path_text(value, 2),
            access.get_path_text(value, -1),
            *elements,
        ]

    assert evaluate_columns(
        spark, ['{"2":"x","-1":"y"}', '[0,1,"x"]'], build_columns
    ) == [
        ("x", "y", None, None, None),
        ("x", None, "x", None, None),
    ]


def test_keys_are_matched_literally(spark):
    keys = [*awkward.KEYS, "a", "b", "A", "a]", "$"]
    text = json.dumps({key: index for index, key in enumerate(keys)})
    [actual] = evaluate_columns(
        spark,
        [text],
        lambda _, value: [readers.as_int(access.member(value, key)) for key in keys],
    )
    assert actual == tuple(range(len(keys)))


def test_quote_numbers_preserves_number_format_and_strings(spark):
    [(quoted,)] = evaluate_columns(
        spark,
        [r'{"1 \" 2":[98000.0,-1E+2,true]}'],
        lambda text, _: [quote_numbers(text)],
    )
    assert quoted == r'{"1 \" 2":["98000.0","-1E+2",true]}'


def test_very_long_strings_do_not_overflow_regex_stack(spark):
    text = json.dumps(['"\\' * 200_000, 1e22])
    assert evaluate_columns(spark, [text], lambda _, value: [canonical(value)]) == [
        (model.canonical(model.load(text)),)
    ]


def test_extract_leaves_handles_unpaired_surrogates_and_huge_exponents(spark):
    texts = [r'["\ud83d"]', "[1e99999999999999999999]"]
    assert evaluate_columns(
        spark, texts, lambda text, _: [F.size(extract_leaves(text))]
    ) == [(1,), (1,)]


@batch_settings
@given(
    st.lists(any_values, min_size=30, max_size=30),
    st.lists(number_literals, min_size=30, max_size=30),
)
def test_canonical_json_matches_model_and_is_idempotent(spark, values, numbers):
    texts = (
        [json.dumps(value, indent=1) for value in values]
        + [f"[{number} ]" for number in numbers]
        + numbers
    )
    actual = evaluate_columns(
        spark,
        texts,
        lambda _, value: [canonical(value), canonical(parse(canonical(value)))],
    )
    assert actual == [(model.canonical(model.load(text)),) * 2 for text in texts]


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (readers.as_double, model.to_double),
        (readers.as_int, model.to_int),
        (readers.as_bigint, model.to_bigint),
        (readers.as_cut_int, model.to_pay),
        (readers.as_date, model.to_date),
        (readers.as_timestamp, model.to_timestamp),
        (readers.as_code(1), model.to_gender),
        (readers.as_boolean, lambda value: value if isinstance(value, bool) else None),
        (access.text_of, model.text),
        (access.type_of, model.type_name),
    ],
)
def test_readers_match_model(spark, reader, expected):
    texts = [
        *awkward.NUMBERS,
        *map(json.dumps, awkward.NUMBERS + awkward.TEXTS),
        "true",
        "null",
        "[1]",
        "{}",
        None,
    ]
    assert evaluate_columns(spark, texts, lambda _, value: [reader(value)]) == [
        (expected(model.load(t)),) for t in texts
    ]


@pytest.mark.parametrize(
    ("outer", "pattern", "expected"),
    [
        ("[1,2,3]", [3, 1, 1], True),
        ("[1,2,3]", [[1]], False),
        ("[1,2,3]", 1, True),
        ('{"a":[1]}', {"a": 1}, False),
        ('{"a":{"b":1}}', {"b": 1}, False),
        ('{"a":{"b":1}}', {"a": {}}, True),
        ('[{"a":1},{"b":2}]', [{"a": 1, "b": 2}], False),
        ('{"a":1}', {"a": Decimal("1.0")}, True),
        ('{"a":1}', {"a": "1"}, False),
        ('{"a":1}', {"a": True}, False),
        ("9007199254740993", 9007199254740992, False),
        (None, {}, None),
    ],
)
def test_containment_rules(spark, outer, pattern, expected):
    assert evaluate_columns(
        spark, [outer], lambda _, value: [predicates.contains(value, pattern)]
    ) == [(expected,)]


@batch_settings
@given(st.lists(similar_values, min_size=40, max_size=40))
def test_containment_predicates_match_model(spark, values):
    def build_predicates(text, value):
        for pattern in values[:5]:
            yield predicates.contains(value, pattern)
            yield contains_pairwise(text, F.lit(json.dumps(pattern)))
            yield predicates.contained_by(value, pattern)

    texts = [json.dumps(value) for value in values]
    parsed_values = [model.load(text) for text in texts]
    assert evaluate_columns(spark, texts, build_predicates) == [
        tuple(
            model.contains(*pair)
            for p in parsed_values[:5]
            for pair in [(value, p), (value, p), (p, value)]
        )
        for value in parsed_values
    ]


def test_key_predicates_match_object_keys_array_strings_and_scalar_strings(spark):
    def build_predicates(_, value):
        key_predicates = (predicates.has_any_key, predicates.has_all_keys)
        return [
            predicate(value, keys)
            for keys in (["a", "1"], [])
            for predicate in key_predicates
        ]

    assert evaluate_columns(
        spark,
        ['{"a":null,"1":2}', '["a",1]', '"a"', '{"x":{"a":1}}', "1", None],
        build_predicates,
    ) == [
        (True, True, False, True),
        (True, False, False, True),
        (True, False, False, True),
        (False, False, False, True),
        (False, False, False, True),
        (None, None, None, None),
    ]


def test_locations_split_only_on_trailing_state(spark):
    locations = [*awkward.LOCATIONS, None]
    actual = evaluate_columns(
        spark,
        locations,
        lambda text, _: [scalars.extract_city(text), scalars.state_of(text)],
    )
    assert actual == [model.split_location(location) for location in locations]


@pytest.mark.parametrize("pattern", [r"\.\d+", "a|b", "x*", "(😀)."])
def test_replace_first_preserves_later_matches(spark, pattern):
    texts = ["15.75 and 2.5", "one\n1.0.0", "😀ba😀a", ""]
    actual = evaluate_columns(
        spark, texts, lambda text, _: [scalars.replace_first(text, pattern, "$1")]
    )
    assert actual == [(re.sub(pattern, "$1", text, count=1),) for text in texts]


def test_assert_json_type_raises_on_mismatch_but_allows_null(spark):
    def build_columns(_, value):
        return [access.array_length(access.assert_json_type(value, "array"))]

    assert evaluate_columns(spark, ["[1]", None], build_columns) == [(1,), (None,)]
    with pytest.raises(Exception, match="expected a JSON array but found object"):
        evaluate_columns(spark, ["{}"], build_columns)


def test_sql_functions_match_column_functions(spark, inputs):
    register_functions(spark)
    doc, keys = F.col("doc"), ["status", "tags"]
    documents_df = read_feed_responses(spark, inputs.folder).withColumn(
        "doc", parse(F.col("response"))
    )
    columns_by_sql = {
        "doc_type(doc)": access.type_of(doc),
        "doc_length(doc)": access.array_length(doc),
        "doc_type(doc_member(doc, 'size \"xl\"'))": access.type_of(
            access.member(doc, 'size "xl"')
        ),
        "doc_string(doc_element(doc, 1))": access.get_string(access.element(doc, 1)),
        "doc_text(doc_path(doc, array('items', '1', 'qty')))": access.get_path_text(
            doc, "items", 1, "qty"
        ),
        "doc_has_key(doc, 'status')": predicates.has_key(doc, "status"),
        "doc_has_any(doc, array('status', 'tags', NULL))": predicates.has_any_key(
            doc, keys
        ),
        "doc_has_all(doc, array('status', 'tags', NULL))": predicates.has_all_keys(
            doc, keys
        ),
        'doc_contains(doc, parse_json(\'{"tags":["pier"]}\'))': predicates.contains(
            doc, {"tags": ["pier"]}
        ),
    }
    expected_df = documents_df.select(
        "doc_id",
        *(column.alias(f"c{n}") for n, column in enumerate(columns_by_sql.values())),
    )
    assert_rows(
        documents_df.selectExpr("doc_id", *columns_by_sql), collect_rows(expected_df)
    )

    unnest_query = """
        SELECT doc_id, CAST(pos AS string), doc_type(value) FROM {documents}, LATERAL doc_elements(doc)
        UNION ALL
        SELECT doc_id, key, doc_type(value) FROM {documents}, LATERAL doc_members(doc)
    """
    children = [
        (d.doc_id, path, value)
        for d in inputs.documents
        for path, value in model.walk(d.doc)
        if len(path) == 1
    ]
    assert_rows(
        spark.sql(unnest_query, documents=documents_df),
        [(doc_id, str(path[0]), model.type_name(v)) for doc_id, path, v in children],
    )


def test_sql_parsing_and_casting_match_column_functions(spark, inputs):
    register_functions(spark)
    values = [
        '"2"',
        "2.0",
        "25E-3",
        "-1.5e+21",
        '" 7 "',
        '"2024-02-30"',
        '"2024-02-29"',
        "true",
        "[5]",
        "1 2",
        "1,2]",
    ]
    values += [
        '{"\U0001f600":1,"\uffff":2,"\uff5e":3}',
        "3000000000",
        "0." + "0" * 40,
        '"1e3"',
        '"\\"1"',
    ]
    texts = [*values, *(row.response for row in inputs.table("api_documents"))]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    functions = {
        "canonical": canonical,
        "text": access.text_of,
        "is_given": access.is_given,
    }
    functions |= {
        name: readers.READERS_BY_TYPE[name]
        for name in ("double", "bigint", "int", "boolean", "date")
    }
    columns = (
        function(F.col("doc")).alias(f"as_{name}")
        for name, function in functions.items()
    )
    expected_df = df.withColumn("doc", parse(F.col("text"))).select(
        "text", is_valid(F.col("text")), *columns
    )
    parsed_df = df.selectExpr("text", "doc_parse(text) AS doc")
    sql_exprs = (f"doc_{name}(doc)" for name in functions)
    assert_rows(
        parsed_df.selectExpr("text", "doc_is_valid(text)", *sql_exprs),
        collect_rows(expected_df),
    )
