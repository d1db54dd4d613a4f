"""Generators of synthetic JSON for fuzz tests. Many outputs are deliberately malformed."""

from __future__ import annotations

import json
from random import Random

from churnline.model.record import FIELD_GROUPS, FIELD_TYPES


def escaped(text: str) -> str:
    """Return a JSON string literal with every character written as a Unicode escape."""
    return '"' + "".join(f"\\u{ord(character):04x}" for character in text) + '"'


EDGE_CASE_VALUES = [
    *"null true false 0 -0 7 7.0 1.50 1e3 -1E-400 1e999 NaN Infinity -Infinity".split(),
    *"2147483647 2147483648 -2147483649 9223372036854775807 9223372036854775808".split(),
    *map(
        json.dumps,
        ["", " ", "7", "1.50", "NaN", "Infinity", "-Infinity", "+INF", "+Infinity"],
    ),
    *map(
        json.dumps,
        ["Yes", "null", 'say "hi"', "a\\", "a\nb", "{}", "],[", '{"age": 1}', "😀é"],
    ),
    '"ñ😀"',
    escaped("NaN"),
    "[]",
    "{}",
    '[1.0, "]", {"age" : NaN}]',
    '{ "age": 3, "x": [[], {"y": "}"}] }',
    "1" * 1200,
]
INVALID_JSON_VALUES = (
    "+INF -INF +Infinity INF nan oops 01 1. .5 +1 - 'a' [1,] {,} True 1_0 [1}".split()
)
INVALID_JSON_VALUES += [
    '"\\x"',
    '"a\tb"',
    '"open',
    "",
    "1 2",
    '{"a" 1}',
    "/**/1",
    "NaNa",
    "nulls",
    "1\x0c",
]

_VALID_VALUE_BY_TYPE = {
    "bigint": "7000000001",
    "int": "42",
    "double": "59.995",
    "string": '"Premium"',
}


def generate_fuzzed_record(rng: Random) -> str:
    mutation_rate = rng.choice([0, 0.03, 0.03, 0.3])

    def pick_whitespace() -> str:
        return rng.choice(["", "", " ", "\r\n\t"])

    def mutate_value(original: str) -> str:
        if rng.random() >= mutation_rate:
            return original
        return rng.choice(
            INVALID_JSON_VALUES if rng.random() < 0.08 else EDGE_CASE_VALUES
        )

    def build_object(base_fields: dict[str, str]) -> str:
        fields = [
            (name, mutate_value(text))
            for name, text in base_fields.items()
            if rng.random() < 0.9
        ]
        while rng.random() < mutation_rate:
            name = rng.choice(
                [*base_fields, "extra", "AGE", "_corrupt", "", "a.b", 'é"']
            )
            fields.insert(
                rng.randint(0, len(fields)),
                (name, mutate_value(rng.choice(EDGE_CASE_VALUES))),
            )
        encode_key = escaped if rng.random() < mutation_rate else json.dumps
        members = (
            f"{pick_whitespace()}{encode_key(name)}{pick_whitespace()}:{pick_whitespace()}{text}"
            for name, text in fields
        )
        return "{" + ",".join(members) + pick_whitespace() + "}"

    groups = {
        group: build_object(
            {field: _VALID_VALUE_BY_TYPE[FIELD_TYPES[field]] for field in field_names}
        )
        for group, field_names in FIELD_GROUPS.items()
    }
    return build_object({"customer_id": str(rng.randint(1, 9)), **groups})


def generate_fuzzed_message(rng: Random) -> bytes | None:
    payload = generate_fuzzed_record(rng).encode()
    offset = rng.randrange(len(payload))
    mutations = [
        None,
        b" \t\r\n",
        b"\x0c",
        b"\n " + payload + b', "usage": 1}',
        payload + b" +INF",
        payload + b"\xff",
        b"\xef\xbb\xbf" + payload,
        b"[" + payload + b"]",
        payload[:offset],
        payload[:offset] + payload[offset + 1 :],
        payload[:offset] + bytes([rng.choice(b'"\\,:{}[]0 \xc3')]) + payload[offset:],
        rng.choice(EDGE_CASE_VALUES + INVALID_JSON_VALUES).encode(),
    ]
    return rng.choice(mutations) if rng.random() < 0.25 else payload


def generate_fuzzed_file(rng: Random) -> str:
    def generate_item() -> str:
        pool = rng.choices([None, EDGE_CASE_VALUES, INVALID_JSON_VALUES], [10, 6, 1])[0]
        return (
            rng.choice(pool)
            if pool
            else generate_fuzzed_record(rng).replace("\r\n", "")
        )

    items = [generate_item() for _ in range(rng.choice([0, 1, 1, 2, 5]))]
    newline = rng.choice(["\n", "\r\n", "\r", "\n\r"])
    padding = rng.choice(["", "", newline, " \t", "\xa0\x1c", "\N{LINE SEPARATOR}"])
    body = rng.choice(
        [
            f"[{', '.join(items)}]",
            f"[{newline}{f',{newline}'.join(items)}{newline}]",
            f"[{newline}{f',{newline}'.join(items)},{newline}]",
            f"[{newline}{f' ,,{newline}'.join(items)}",
            f"{padding}{newline}".join(items),
        ]
    )
    return padding + body + padding
