"""Generators for edge-case input rows. All people, places and malformed strings are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

FIRST_ID = 1_000_000

NUMBERS = (
    "0 -0 -0.0 1 1.0 1e0 2.50 -1.5 25E-3 1.5e3 1E+2 15.75 98000 98000.0 23456789.5 0.0000001 1e-7 "
    "2147483647 2147483648 -2147483648.9 2147483647.9999999999 9007199254740993 9223372036854775807 "
    "9223372036854775808 12345678901234567890123 1.2345678901234567890123e22"
).split()
TEXTS = [
    *(
        "",
        " ",
        "null",
        "true",
        "status",
        "bonus",
        "F",
        "F  ",
        " F",
        "1",
        " 52000 ",
        "52,000",
        "+1",
        "01",
    ),
    *(
        "1.50",
        "1.5e1",
        "-0.5",
        "1d",
        "NaN",
        "\t1",
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
    ),
    *(
        "1582-10-10",
        "9999-12-31",
        "2024-2-9",
        "2024-02-09\n",
        "a,b",
        'say "hi"',
        "back\\slash\\",
        "x\r\ny",
    ),
    *(
        "lone\rreturn",
        "\x1f\x7f",
        "é",
        "é",
        "😀",
        "￿",
        "1e5,",
        ":",
        '":"',
        "[1]",
        "#",
        '""',
    ),
]
KEYS = [
    "",
    "1",
    "-1",
    "a.b",
    "geo.zone",
    'size "xl"',
    "it's?",
    " a",
    "Status",
    "😀",
    "ﬁ",
    "￿",
    "a\\",
    "\n",
]
LOCATIONS = [
    *(
        "Varnholt, QB",
        "A, B, QB",
        ", QB",
        "Varnholt",
        "varnholt, qb",
        "Eld, XD ",
        "Eld, XD\n",
        "Eld,XD",
    ),
    *("Two\nlines, XD", "40417", "", " Pad , ZZ"),
]
MALFORMED_JSON = [
    *(
        "",
        "  ",
        "[",
        "[]]",
        "[],1",
        "1,2]",
        "1] x",
        '{"a":1} x',
        "{'a':1}",
        "[1,]",
        "NaN",
        "01",
        "1.",
        "1 2",
    ),
    *(
        '"\x01"',
        "﻿[]",
        "[] //",
        "\x0c[]",
        "[01e2]",
        "<html></html>",
        '["open',
        "nul",
        "[1e]",
    ),
]


class _JsonGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def string(self, text: str) -> str:
        return json.dumps(text, ensure_ascii=self.random.random() < 0.5)

    def one_of(self, *choices: str):
        return lambda: self.string(self.pick(choices))

    def spelled(self, literals: str):
        return lambda: self.pick(literals.split())

    def anything(self, depth: int = 2) -> str:
        kind = self.random.randrange(5 if depth else 3)
        if kind < 3:
            return self.pick(
                [NUMBERS, [self.string(self.pick(TEXTS))], ["null", "true", "false"]][
                    kind
                ]
            )
        children = [self.anything(depth - 1) for _ in range(self.random.randrange(4))]
        if kind == 3:
            return "[" + ", ".join(children) + "]"
        return (
            "{"
            + ",".join(
                f"{self.string(self.pick(KEYS))} : {value}" for value in children
            )
            + "}"
        )

    def list_of(self, factory, max_size: int = 4):
        def generate() -> str:
            count = self.random.randrange(max_size + 1)
            return "[" + ",".join(self._usually(factory) for _ in range(count)) + "]"

        return generate

    def object_of(self, **factories):
        def generate() -> str:
            keys = [key for key in factories if self.random.random() > 0.06]
            keys += self.random.sample(list(factories), self.random.random() < 0.15)
            pairs = [(key, self._usually(factories[key])) for key in keys]
            pairs += [
                (self.pick(KEYS), self.anything())
                for _ in range(self.pick([0, 0, 0, 1, 3]))
            ]
            self.random.shuffle(pairs)
            return (
                "{"
                + ",".join(f"{self.string(key)}:{value}" for key, value in pairs)
                + "}"
            )

        return generate

    def bodies(self, factory, count: int) -> list[str]:
        generated = [factory() for _ in range(count)]
        return [
            *generated,
            *generated[:3],
            *(f" {self.anything(3)}\t" for _ in range(count // 3)),
            *MALFORMED_JSON,
        ]

    def captures(self, bodies: list[str]):
        """Yield an ID and capture columns for each body. Timestamps often tie and fall on day boundaries."""
        for index, body in enumerate([*bodies, None]):
            offset = timedelta(
                days=self.pick([0, 3, 7, 18, 21, 27]),
                microseconds=self.pick([-1, 0, 0, 1]),
            )
            timestamp = datetime(2024, 2, 12, tzinfo=UTC) + offset
            yield FIRST_ID + 3 * index, {
                "response": body,
                "captured_at": timestamp,
                "captured_by": self.pick("ab"),
            }

    def _usually(self, factory) -> str:
        return factory() if self.random.random() > 0.05 else self.anything()


def tables(seed: int = 7, size: int = 60) -> dict[str, list[dict]]:
    """Generate rows for each input table, with IDs starting at ``FIRST_ID``."""
    gen = _JsonGenerator(seed)
    return {
        "people_lines": _generate_people_lines(gen, size),
        **_generate_job_tables(gen, size),
        **_generate_weather_tables(gen, size),
        "api_documents": _generate_documents(gen, 2 * size),
        "saved_filters": _generate_filters(gen),
    }


def _generate_people_lines(gen: _JsonGenerator, size: int) -> list[dict]:
    position = gen.object_of(
        salary=gen.spelled('52000 52000.0 "7" null'),
        bonus=gen.spelled("5 null 2147483648"),
        title=gen.one_of("Harbor Clerk", "harbor clerk"),
        skills=gen.list_of(gen.one_of("mapping", "welding", "Welding", "1")),
    )
    person = gen.object_of(
        id=lambda: gen.pick(
            [gen.string(f"p{gen.random.randrange(size)}"), "1", '"1"', "1e0"]
        ),
        gender=gen.one_of("F", "F", "F  ", "", "😀", " F", "Female"),
        company=gen.one_of("Quillmere", "quillmere"),
        position=lambda: gen.pick(
            [position(), position(), f"[{position()}]", '"bonus"', '["salary"]']
        ),
        **dict.fromkeys(("first_name", "last_name", "email", "phone"), gen.anything),
    )
    lines = gen.bodies(gen.list_of(person, 6), size)
    return [
        {"line_id": FIRST_ID + i, "file_name": f"f{i % 3}", "text_json": line}
        for i, line in enumerate(lines)
    ]


def _generate_job_tables(gen: _JsonGenerator, size: int) -> dict[str, list[dict]]:
    def random_pay() -> str:
        return gen.pick(
            [
                gen.pick(NUMBERS[:21]),
                gen.string(f" {gen.pick(NUMBERS[:21])}"),
                "70000",
                "200000",
            ]
        )

    day = gen.one_of(
        "2024-01-05",
        "2024-02-20",
        "2024-02-29",
        "2024-03-01",
        "9999-12-31",
        "0001-01-01",
        "1582-10-10",
    )
    posting = gen.object_of(
        id=lambda: gen.string(
            gen.pick([f"j{gen.random.randrange(size)}", gen.pick(TEXTS)])
        ),
        url=gen.one_of(*TEXTS),
        position_title=gen.one_of(*TEXTS),
        rate_interval_code=gen.one_of("YR", "yr"),
        minimum=random_pay,
        maximum=random_pay,
        start_date=day,
        end_date=day,
        locations=gen.list_of(
            lambda: gen.pick([gen.string(gen.pick(LOCATIONS))] * 5 + ["40417", "null"])
        ),
    )
    url = "https://jobs.example/search.json?lat_lon=0.000000,-0.000001&query=a+%7E*%C3%A9%26&size=2&from="
    search = {
        "search_id": FIRST_ID,
        "lat": Decimal(0),
        "lon": Decimal("-0.000001"),
        "search_text": "a ~*é&",
    }
    sizes = [
        (2, 7),
        (2, 7),
        (3, 6),
        (0, 5),
        (-1, 5),
        (5, 0),
        (5, -3),
        (None, 5),
        (5, None),
        (2**31 - 1, 2**31 - 1),
    ]
    responses = []
    for response_id, capture in gen.captures(gen.bodies(gen.list_of(posting, 6), size)):
        offset = gen.pick([0, 2, 4])
        search_id = gen.pick([FIRST_ID, FIRST_ID + 1, None])
        request = {
            "search_id": search_id,
            "page_offset": offset,
            "request_url": f"{url}{offset}",
        }
        responses.append({"response_id": response_id, **request, **capture})
    searches = [
        {**search, "page_size": page_size, "wanted": wanted}
        for page_size, wanted in sizes
    ]
    return {"job_searches": searches, "job_responses": responses}


def _generate_weather_tables(gen: _JsonGenerator, size: int) -> dict[str, list[dict]]:
    measure = gen.spelled('280 281.5 2.9e2 "283.25" null -0.0')
    percentage = gen.spelled('100 100 40 "55" null')
    condition = gen.object_of(
        id=gen.spelled('500 500 "500" 501 502 null'),
        icon=gen.one_of("25n", "25d", ""),
        main=gen.one_of("Rain", "Fog", "😀", "￿"),
        description=gen.one_of("light", "light", "heavy"),
    )
    observation = gen.object_of(
        id=lambda: str(gen.pick([1, 2, gen.random.randrange(size), 2**63 - 1])),
        name=gen.one_of("Varnholt", "Varnholt", "New Eldmoor", "varnholt", "😀", "￿"),
        dt=gen.spelled(
            '1707692400 1707692399 1707696000 1708300800 "1708300800" 0 253402300799'
        ),
        coord=gen.object_of(
            lat=gen.spelled('30.5 30.5000 "30.5" 2.5 -0.4 0.4 0 "-0"'),
            lon=gen.spelled("1 1e0 2"),
        ),
        sys=gen.object_of(country=gen.one_of("XA", "XA ", "", " XA", "XAB")),
        main=gen.object_of(
            humidity=percentage,
            **dict.fromkeys(
                "temp pressure temp_min temp_max sea_level grnd_level".split(), measure
            ),
        ),
        wind=gen.object_of(deg=measure, speed=measure),
        clouds=gen.object_of(all=percentage),
        weather=gen.list_of(condition, 3),
        rain=gen.spelled("null {}"),
    )
    bodies = gen.bodies(
        gen.object_of(status=gen.one_of("ok"), list=gen.list_of(observation, 12)), size
    )
    url = "https://weather.example/find?lat=0.00&lon=-0.50&cnt="
    responses = [
        {
            "response_id": n,
            "point_id": gen.pick([FIRST_ID, -1, None]),
            "request_url": f"{url}{n % 40}",
            **capture,
        }
        for n, capture in gen.captures(bodies)
    ]
    point = {"point_id": FIRST_ID, "lat": Decimal(0), "lon": Decimal("-0.5")}
    points = [{**point, "cnt": count} for count in [None, 0, *range(41)]] + [
        {**point, "lat": None}
    ]
    return {"weather_points": points, "weather_responses": responses}


def _generate_documents(gen: _JsonGenerator, size: int) -> list[dict]:
    def node_factory(depth: int):
        child_fields = (
            {"children": gen.list_of(node_factory(depth - 1), 2)} if depth else {}
        )
        return gen.object_of(
            name=gen.anything,
            staff=gen.spelled('0 3 2147483647 "4" 2.0'),
            **child_fields,
        )

    document = gen.object_of(
        **dict.fromkeys(("id", "status", "score", "meta"), gen.anything),
        issued=gen.one_of("2024-02-29", "2023-02-29"),
        tags=gen.list_of(gen.one_of("amber", "basin", "pier")),
        items=gen.list_of(
            gen.object_of(
                code=gen.one_of("K0"), qty=gen.spelled('1 2.0 "7"'), price=gen.anything
            )
        ),
        times=gen.list_of(gen.anything),
        values=gen.list_of(gen.anything),
        children=gen.list_of(node_factory(3), 2),
    )
    deep = '{"staff":1,"children":[' * 45 + "]}" * 45
    long = "[" + ",".join(map(str, range(1500))) + "]"
    wide = (
        "{"
        + ",".join(
            f"{gen.string(key)}:{gen.anything()}"
            for key in [*TEXTS, *KEYS, "id", *KEYS]
        )
        + "}"
    )
    bodies = [
        *gen.bodies(document, size),
        deep,
        long,
        wide,
        "{}",
        "[]",
        "[[]]",
        '"status"',
        '["status"]',
        "null",
    ]
    rows = [
        {"doc_id": n, "feed": gen.pick(["odd", "Odd", "", None]), **capture}
        for n, capture in gen.captures(bodies)
    ]
    for index, value in enumerate(
        ["true", "1", "2147483648", "2.0", '"2024-02-29"', '"1"', "[]", "null"]
    ):
        rows.append(
            {
                **rows[0],
                "doc_id": FIRST_ID + 3 * index + 1,
                "feed": value,
                "response": f'{{"a":{value}}}',
            }
        )
    return rows


def _generate_filters(gen: _JsonGenerator) -> list[dict]:
    filters = [
        (gen.pick(["contains", "contained_by", "has_any", "has_all"]), gen.anything())
        for _ in range(60)
    ]
    filters += [("has_key", gen.string(key)) for key in KEYS]
    filters += [
        (kind, json.dumps(KEYS[:3])) for kind in ("has_any", "has_all", "unknown", None)
    ]
    filters += [
        (kind, value)
        for kind in ("contains", "contained_by")
        for value in ("[[]]", "[{}]", "[]")
    ]
    filters += [
        (
            "contained_by",
            "["
            + ",".join([*NUMBERS, *map(gen.string, TEXTS), "null", "{}", "[]"])
            + "]",
        )
    ]
    return [
        {"filter_id": FIRST_ID + i, "test_kind": kind, "operand": value}
        for i, (kind, value) in enumerate(filters)
    ]
