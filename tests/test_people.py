"""Tests comparing the people jobs with brute-force reference implementations."""

from pyspark.sql import functions as F

from nestmill.plans import people
from nestmill.streaming.people import stream_people_files
from tests import json_model as model
from tests.inputs import (
    assert_rows,
    assert_sequential_ids,
    group_by,
    collect_rows,
    sound,
)
from tests.json_model import canonical, get, text

TYPED_COLUMNS = "id last_name first_name email phone gender company position"


def test_file_load_keeps_valid_records_and_quarantines_invalid_ones(
    spark, warehouse, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    # Synthetic person records and deliberately malformed lines.
    (export_dir / "a.json").write_bytes(
        b'[{"id":1,"gender":"F ","position":{"b":1.50,"a":[]}},7]\n[{"id"\n'
    )
    (export_dir / "b.json").write_bytes(
        b'{}\n["caf\xe9"]\n[{"id":"x","gender":"Male"},{"position":null}]'
    )

    for _ in range(2):
        loaded = people.load_people_files(spark, str(export_dir), warehouse)
        assert_rows(
            loaded.select("id", "gender", "position"),
            [("1", "F", '{"a":[],"b":1.5}'), (None,) * 3],
        )
    assert_rows(
        warehouse.read("people_raw").select("line_id", "line_no", F.isnotnull("doc")),
        [(1, 1, True), (2, 2, False), (3, 1, True), (4, 2, False), (5, 3, True)],
    )
    assert_rows(
        warehouse.read("people_quarantine").select("line_id", "pos", "reason"),
        [
            (1, 1, "stray"),
            (2, None, "invalid"),
            (3, None, "no_list"),
            (4, None, "invalid"),
            (5, 0, "misfit"),
        ],
    )
    assert warehouse.read("person_records").count() == 3
    assert dict(warehouse.read("people_parsed").dtypes)["position"] == "variant"


def test_stream_people_files(spark, inputs):
    expected = [
        p(f"line_id pos file_name {TYPED_COLUMNS}") for p in sound(inputs.persons)
    ]
    assert_rows(stream_people_files(spark, inputs.folder), expected)


def test_positions_flat(spark, inputs):
    def expected_row(person):
        position = get(person.raw, "position")
        pay = [get(position, key) for key in ("salary", "bonus")]
        skills = get(position, "skills")
        return (
            *person("line_id pos id"),
            text(get(position, "title")),
            *map(model.to_int, pay),
            len(skills) if isinstance(skills, list) else None,
            text(get(skills, 0)),
            any(
                text(amount) is not None and model.to_int(amount) is None
                for amount in pay
            ),
        )

    assert_rows(
        people.people_positions_flat(spark, inputs.folder),
        map(expected_row, inputs.persons),
    )


def test_skills_bridge(spark, inputs):
    expected = set()
    for person in {p.id: p for p in sound(inputs.persons) if p.id is not None}.values():
        skills = [
            text(skill)
            for skill in model.list_or_empty(get(person.raw, "position", "skills"))
        ]
        expected |= {
            (person.id, skill, skills.index(skill))
            for skill in skills
            if skill is not None
        }
    actual = collect_rows(people.people_skills_bridge(spark, inputs.folder))
    assert_rows([row[:3] for row in actual], expected)
    assert_sequential_ids((row[1], row[3]) for row in actual)


def test_skill_demand(spark, inputs):
    positions = [get(person.raw, "position") for person in sound(inputs.persons)]
    skill_rows = [
        (text(skill), "bonus" in p)
        for p in positions
        for skill in model.list_or_empty(get(p, "skills"))
    ]
    expected = [
        (skill, len(g), sum(b for _, b in g))
        for skill, g in group_by(skill_rows, lambda x: x[0]).items()
    ]
    assert_rows(people.people_skill_demand(spark, inputs.folder), expected)


def test_json_path_extraction(spark, inputs):
    expected = []
    for line in inputs.table("people_lines"):
        if (doc := model.load(line.text_json)) is not model.ABSENT:
            fields = [get(doc, 2, "id"), get(doc, 2, "email")]
            length = len(doc) if isinstance(doc, list) else None
            expected.append(
                (
                    line.line_id,
                    length,
                    *map(canonical, [get(doc, 2), *fields]),
                    *map(text, fields),
                )
            )
    assert_rows(people.people_path_probe(spark, inputs.folder), expected)


def test_key_existence(spark, inputs):
    def expected_row(person):
        key_exists = [
            model.has_key(get(person.raw, "position"), key)
            for key in ("bonus", "salary")
        ]
        flags = (
            (None,) * 3
            if person.position is None
            else (key_exists[0], any(key_exists), all(key_exists))
        )
        return *person("line_id pos id last_name first_name"), *flags

    expected = [expected_row(person) for person in sound(inputs.persons)]
    assert_rows(people.people_key_tests(spark, inputs.folder), expected)
    assert_rows(
        people.people_with_bonus(spark, inputs.folder),
        [r[2:5] for r in expected if r[5]],
    )


def test_containment(spark, inputs):
    def expected_row(person):
        flat_match = model.contains(person.raw, {"gender": "F", "company": "Quillmere"})
        nested_match = model.contains(
            person.raw, {"position": {"skills": ["mapping", "welding"]}}
        )
        return *person("line_id pos id"), flat_match, flat_match, nested_match

    assert_rows(
        people.people_containment(spark, inputs.folder),
        map(expected_row, inputs.persons),
    )


def merged_people(persons):
    for person_id, versions in group_by(persons, lambda p: p.id).items():
        merged = {
            attr: value for version in versions for attr, value in version.raw.items()
        }
        text_values = [
            text(get(merged, attr))
            for attr in "last_name first_name email phone company".split()
        ]
        if person_id is not None:
            yield person_id, *text_values, model.to_json(get(merged, "position")), len(
                versions
            )


def test_merge_attributes(spark, inputs):
    assert_rows(
        people.people_merge_attributes(spark, inputs.folder),
        merged_people(inputs.persons),
    )
