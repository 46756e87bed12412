-- The JSON functions as SQL. They follow the rules of the column functions of the same package.

-- Moves the point of a number by its exponent: 25E-3 gives 0.025. Spark would read it as an inexact double.
CREATE OR REPLACE TEMPORARY FUNCTION doc_plain_numbers(text STRING) RETURNS STRING
RETURN CASE
    WHEN text RLIKE r'[eE][-+0-9](?<=[0-9]..)[0-9]*+\s*+(?:[,\]}]|\z)|0{16}' THEN array_join(transform(
        regexp_extract_all(text, r'"(?:[^"\\]++|\\.)*+"|[-+.\w]++|[^-+.\w"]++|"', 0),
        piece -> CASE
            WHEN piece RLIKE r'\A-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?(?:[eE][-+]?0*[0-9]{1,2})?\z'
            THEN regexp_extract(piece, r'\A-?', 0) || regexp_replace(regexp_extract(overlay(
                repeat('0', 100) || regexp_replace(piece, r'\A-|\.|[eE].*', '') || repeat('0', 100)
                PLACING '.'
                FROM length(regexp_extract(piece, '[0-9]+', 0))
                    + ifnull(try_cast(regexp_extract(piece, '[eE](.*)', 1) AS int), 0) + 101
                FOR 0
            ), r'\A0*([0-9]+\.(?:[0-9]*[1-9]|0))', 1), r'(?<=[0-9]{20})\.0\z', '')
            ELSE piece
        END
    ), '')
    ELSE text
END;

-- Gives the first element of a list if the second is the seal.
CREATE OR REPLACE TEMPORARY FUNCTION doc_unsealed(pair VARIANT, seal BIGINT) RETURNS VARIANT
RETURN if(try_variant_get(pair, '$[1]', 'bigint') = seal, try_variant_get(pair, '$[0]'), NULL);

-- Parses text that is exactly one JSON value, and gives NULL for anything else. parse_json ignores trailing text.
CREATE OR REPLACE TEMPORARY FUNCTION doc_parse(text STRING) RETURNS VARIANT
RETURN doc_unsealed(
    try_parse_json('[' || doc_plain_numbers(text) || ',' || xxhash64(text) || ']'),
    if(is_valid_utf8(text), xxhash64(text), NULL)
);

CREATE OR REPLACE TEMPORARY FUNCTION doc_is_valid(text STRING) RETURNS BOOLEAN
RETURN doc_parse(text) IS NOT NULL;

-- Prints equal values alike, for GROUP BY and DISTINCT. Spark sorts keys by UTF-16 unit, so the highest
-- unit is put before each surrogate pair while they are sorted.
CREATE OR REPLACE TEMPORARY FUNCTION doc_canonical(doc VARIANT) RETURNS STRING
RETURN transform(array(to_json(doc)), text -> if(
    text RLIKE r'[\x{10000}-\x{10FFFF}]',
    regexp_replace(
        to_json(parse_json(regexp_replace(replace(text, '￿', '￿!'), r'[\x{10000}-\x{10FFFF}]', '￿$0'))),
        '(￿)!|￿',
        '$1'
    ),
    text
))[0];

CREATE OR REPLACE TEMPORARY FUNCTION doc_string(doc VARIANT) RETURNS STRING
RETURN CAST(try_variant_get(doc, '$', 'binary') AS string);

CREATE OR REPLACE TEMPORARY FUNCTION doc_text(doc VARIANT) RETURNS STRING
RETURN coalesce(doc_string(doc), if(is_variant_null(doc), NULL, doc_canonical(doc)));

CREATE OR REPLACE TEMPORARY FUNCTION doc_is_given(doc VARIANT) RETURNS BOOLEAN
RETURN doc IS NOT NULL AND NOT is_variant_null(doc);

-- The strict readers give NULL for a value that does not fit. A number may be quoted, but 2.0 is no integer.
CREATE OR REPLACE TEMPORARY FUNCTION doc_double(doc VARIANT) RETURNS DOUBLE
RETURN try_cast(
    regexp_extract(to_json(doc), r'\A"? *(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?) *"?\z', 1) AS double
);

CREATE OR REPLACE TEMPORARY FUNCTION doc_bigint(doc VARIANT) RETURNS BIGINT
RETURN try_cast(if(
    schema_of_variant(doc) = 'BIGINT',
    to_json(doc),
    regexp_extract(to_json(doc), r'\A" *(-?(?:0|[1-9][0-9]*+)) *"\z', 1)
) AS bigint);

CREATE OR REPLACE TEMPORARY FUNCTION doc_int(doc VARIANT) RETURNS INT
RETURN try_cast(doc_bigint(doc) AS int);

CREATE OR REPLACE TEMPORARY FUNCTION doc_boolean(doc VARIANT) RETURNS BOOLEAN
RETURN if(schema_of_variant(doc) = 'BOOLEAN', try_variant_get(doc, '$', 'boolean'), NULL);

CREATE OR REPLACE TEMPORARY FUNCTION doc_date(doc VARIANT) RETURNS DATE
RETURN try_cast(regexp_extract(doc_string(doc), r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z', 0) AS date);

CREATE OR REPLACE TEMPORARY FUNCTION doc_length(doc VARIANT) RETURNS INT
RETURN array_size(try_variant_get(doc, '$', 'array<struct<>>'));

CREATE OR REPLACE TEMPORARY FUNCTION doc_type(doc VARIANT) RETURNS STRING
RETURN CASE
    WHEN try_variant_get(doc, '$', 'struct<>') IS NOT NULL THEN 'object'
    WHEN doc_length(doc) IS NOT NULL THEN 'array'
    WHEN doc IS NOT NULL
        THEN decode(schema_of_variant(doc), 'STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'number')
END;

CREATE OR REPLACE TEMPORARY FUNCTION doc_member(doc VARIANT, key STRING) RETURNS VARIANT
RETURN try_element_at(try_variant_get(doc, '$', 'map<string,variant>'), key);

CREATE OR REPLACE TEMPORARY FUNCTION doc_element(doc VARIANT, place INT) RETURNS VARIANT
RETURN get(try_variant_get(doc, '$', 'array<variant>'), place);

CREATE OR REPLACE TEMPORARY FUNCTION doc_path(doc VARIANT, steps ARRAY<STRING>) RETURNS VARIANT
RETURN aggregate(steps, doc, (here, step) -> coalesce(
    try_element_at(try_variant_get(here, '$', 'map<string,variant>'), step),
    get(try_variant_get(here, '$', 'array<variant>'), if(step RLIKE r'\A[0-9]+\z', try_cast(step AS int), NULL))
));

CREATE OR REPLACE TEMPORARY FUNCTION doc_keys(doc VARIANT) RETURNS ARRAY<STRING>
RETURN coalesce(
    map_keys(try_variant_get(doc, '$', 'map<string,struct<>>')),
    array_compact(CAST(try_variant_get(doc, '$', 'array<binary>') AS array<string>)),
    if(doc IS NULL, NULL, array_compact(array(doc_string(doc))))
);

CREATE OR REPLACE TEMPORARY FUNCTION doc_has_key(doc VARIANT, key STRING) RETURNS BOOLEAN
RETURN array_contains(doc_keys(doc), key);

CREATE OR REPLACE TEMPORARY FUNCTION doc_has_any(doc VARIANT, wanted ARRAY<STRING>) RETURNS BOOLEAN
RETURN arrays_overlap(doc_keys(doc), array_compact(wanted));

CREATE OR REPLACE TEMPORARY FUNCTION doc_has_all(doc VARIANT, wanted ARRAY<STRING>) RETURNS BOOLEAN
RETURN array_size(array_except(array_compact(wanted), doc_keys(doc))) = 0;

CREATE OR REPLACE TEMPORARY FUNCTION doc_elements(doc VARIANT) RETURNS TABLE (pos INT, value VARIANT)
RETURN SELECT posexplode(try_variant_get(doc, '$', 'array<variant>'));

CREATE OR REPLACE TEMPORARY FUNCTION doc_members(doc VARIANT) RETURNS TABLE (key STRING, value VARIANT)
RETURN SELECT explode(try_variant_get(doc, '$', 'map<string,variant>'));
