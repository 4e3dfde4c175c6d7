"""Synthetic test rows that cover the edge cases of every rule. Many are deliberately malformed."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from aftertaste.sources.catalog import SCHEMAS

NOON = datetime(2025, 3, 31, 12)
THUMB = "\N{THUMBS UP SIGN}"
TONE = "\N{EMOJI MODIFIER FITZPATRICK TYPE-4}"
NO_BREAK = "\N{NO-BREAK SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
ASTRAL_LETTER = "\N{MATHEMATICAL BOLD ITALIC SMALL A}"

TEXTS = [
    None,
    "",
    f" \t\r\n{NO_BREAK}",
    ";;;",
    "NA",
    "null",
    '""',
    "42 ...",
    "the and of",
    ' a "quoted", back\\slash\\" | pipe \r lone\r\nboth\n',
    f"nice{THUMB}{TONE}{THUMB}{ZERO_WIDTH} ²½ ٣ crème bru\N{COMBINING CIRCUMFLEX ACCENT}lée",
    f"{ASTRAL_LETTER}ice tea, nice team, ice tea ice tea; {ASTRAL_LETTER}rate 5",
    "xbralri bralri bralri never set foot, worth every coin",
    "RATED10",
    "score 11, rating: 5, overrated 3 times",
    "NOT very TASTY but so so GOOD!!!!!! ????",
    "hardly not never tasty ?? BUT but good",
    "mango backs soon, go back go back go back",
    "tastty!! psata!psata ca abc " + "x" * 3000,
    "tasty food , not slow servcie ! " * 700,
    "tasty food , not slow servcie ! " * 700,
]


def make_response_body(reply) -> str:
    return json.dumps({"choices": [{"message": {"content": reply}}]})


RESPONSE_BODIES = [
    None,
    "",
    "null",
    "[1]",
    '{"choices": 3}',
    '{"choices": {"message": {"content": "1"}}}',
    "{'choices': [{'message': {'content': '1'}}]}",
    make_response_body("1")[:-1],
    make_response_body("1") + " and more",
    make_response_body("1") + ', "seal": 1',
    make_response_body("1\n").replace("\\n", "\n"),
    make_response_body(1),
    make_response_body(["1"]),
    make_response_body("1234567890"),
    make_response_body("٣"),
    '{"choices": [{"message": {"content": "\\u002d1"}}, 5]} ',
    '{"choices": [{"index": 0, "index": 0, "message": {"content": "0"}}]}',
    make_response_body(f"{NO_BREAK}+01{NO_BREAK}yes"),
]

RAW_LINES = [
    "|input;;",
    "1|edited text;;",
    '2|""',
    '3|"',
    '4|"a ""b"" | c;"',
    '5|"odd " quote"',
    '6|"three"""',
    '7|plain "inner" back\\slash',
    "007|NA",
    "8|line\nbreak",
    "8|return\r",
    "|input\n",
    "\N{ZERO WIDTH NO-BREAK SPACE}9|marked",
    "1234567890123456789|long id",
    " ",
    "900|",
    '901|"' + 'long "" ' * 5000 + '"',
]

EXTRA_ROWS = {
    "reviews": [
        *(
            (i, text, "train", i % 2, i % 3 or None, NOON if i % 4 else None)
            for i, text in enumerate(TEXTS)
        ),
        (100, "tasty odd target", "train", 7, 9, NOON),
        (101, "tasty but labelled", "valid", 1, 8, NOON),
        (102, "awful other split;", "archive", None, 7, NOON),
    ],
    "review_lines": [
        (name, 10 + i, line)
        for name in ("z é=1/%_train.csv", "_odd name")
        for i, line in enumerate(RAW_LINES)
    ],
    "annotator_calls": [
        *((i, i, "alpha", NOON, 200, body) for i, body in enumerate(RESPONSE_BODIES)),
        *(
            (
                100 + i,
                20,
                "alpha",
                NOON + timedelta(hours=i),
                429,
                make_response_body("0"),
            )
            for i in list(range(20)) * 2
        ),
        (130, 20, "alpha", NOON + timedelta(days=2), 200, make_response_body("1")),
        (132, 20, "beta", NOON, 399, make_response_body("1")),
        (131, 20, "beta", NOON, 200, make_response_body("-1")),
        (133, 19, "beta", NOON, 200, make_response_body("1")),
        (134, 19, "Alpha", NOON, 200, make_response_body("1")),
        (135, 18, "beta", NOON, 400, make_response_body("1")),
        (136, 18, "alpha", NOON, 200, make_response_body("10")),
    ],
    "label_overrides": [
        (20, 1, NOON),
        (20, -1, NOON),
        (20, 0, NOON - timedelta(days=1)),
        (20, -(2**31), NOON + timedelta(days=1)),
        (20, None, NOON + timedelta(days=1)),
        (19, 1, NOON),
        (999, 1, NOON),
    ],
    "judge_replies": [
        ("word", "servcie", 19, "10"),
        ("word", "servcie", 20, "yes"),
        ("word", f" servcie{NO_BREAK}", None, "1"),
        ("word", " ", 18, "1"),
        ("word", "tastty!!", 18, None),
        ("phrase", "tasty food", None, "1"),
    ],
    "spelling_terms": [
        ("abc", 5),
        ("abc", 2**40),
        ("two words", 5),
        ("a\nb", 5),
        ('"quo"', 5),
        ("nil", 0),
        (None, 3),
    ],
    "phrase_rules": [
        (0, 1, "", "never"),
        (2, 100, "not slow", "$1\\fast"),
        (5, 1, "so so", None),
    ],
}


def write_with_edge_case_rows(source_dir: str, output_dir: str) -> None:
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extra_rows = [
            dict(zip(table.column_names, row)) for row in EXTRA_ROWS.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            f"{output_dir}/{name}.parquet",
        )
