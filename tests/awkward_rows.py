"""Generate schema-valid input tables full of edge cases and dirty data.

All names, identifiers, files and model responses are synthetic, and the malformed values are intentional.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)

UNITS = [
    None,
    "",
    " ",
    "AREA CITTÀ",
    "area città",
    "area citta\N{COMBINING GRAVE ACCENT}",
    "u.i. 2b_ casa",
    "sport ",
]
MANAGERS = [
    None,
    "",
    "   ",
    "\t",
    "dott.",
    "a.i.",
    "dott.ssa anna verdi",
    "Dr.ssa ANNA VERDI",
    "VERDI ANNA",
    "verdi anna a.i.",
    "verdi  anna",
    "ana verdi",
    " ing. luca neri a.i",
    "dott. ing. luca neri",
    "ddr.r. luca nerì",
    "avv, èva d'amico",
    "èva\N{NO-BREAK SPACE}d'amico avvocato",
    "il direttore del settore dott. ugo gialli",
    "*** responsabile fittizio",
]
CONTRACTORS = [
    None,
    "",
    "  ",
    "d'amico srl",
    "D'AMICO SRL",
    "avv. beta",
    *(f"ditta {n}" for n in range(40)),
]
PLACEHOLDER_IDENTIFIERS = [
    None,
    None,
    "",
    "n.d.",
    "***missing",
    "00000000000",
    "IT12345678903",
    "rßmra85t10a562s",
    "1234567890３",
]
IDENTIFIERS = [
    "12345678903",
    " 12345678903 ",
    "12345678904",
    "RSSMRA85T10A562S",
    "rssmra85t10a562s",
    "1" * 16,
]
CODES = [None, "", "z1", "z2", "Z2", "z2 ", "z3"]
DAYS = [
    None,
    date(1900, 1, 1),
    date(2099, 12, 31),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2023, 3, 2),
]
AMOUNTS = [
    None,
    "0.00",
    "-15.50",
    "0.01",
    "100.00",
    "100.00",
    "100.00",
    "250.75",
    "2000.00",
    "2000.01",
    "987654321.99",
]
DURATION_TEXTS = [
    None,
    "",
    "6 mesi",
    " 2ANNI ",
    "007  gg",
    "1234567 giorni",
    "1 anno\n",
    "1\tmese",
    "un mese",
    "3 mesi circa",
]

ALIASES = [
    ("verdi anna", "anna verdi"),
    ("VERDI ANNA", "annetta verdi"),
    ("Ugo Gialli", " ugo de gialli "),
    ("ugo de gialli", "ugo degialli"),
    ("luca neri", "luca neri"),
    ("uno", "due"),
    ("due", "uno"),
    ("tre", "DUE"),
]

ANSWER = json.dumps(
    {
        "code_explanation": " x ",
        "suggested_exercises": ["a", "b"],
        "recommended_documentation": ["D "],
    }
)
ANSWER_TEXTS = [
    ANSWER,
    f" \n{ANSWER}\t",
    f"see {ANSWER} done",
    f"```json\n{ANSWER}\n```",
    f"{ANSWER}]",
    f"{ANSWER},1]",
    f"{ANSWER} {ANSWER}",
    f"[{ANSWER}]",
    json.dumps(ANSWER),
    ANSWER[:-9],
    ANSWER.replace('"', "'"),
    '{"code_explanation": "old", "code_explanation": "\\u00a0new\\u2003"}',
    '{"code_explanation": null, "suggested_exercises": "a", "recommended_documentation": ["d", null]}',
    '{"code_explanation": 7, "suggested_exercises": ["a", 1], "recommended_documentation": []}',
    '{"code_explanation": "", "suggested_exercises": ["a", "b", "c", "d"], "recommended_documentation": null}',
    '{"suggested_exercises": [["a"]], "recommended_documentation": ["d", "D", " ", "e", "f"], "extra": {}}',
    '{"code_explanation": NaN}',
    "{}",
    "null",
    "",
    "\n",
    "Exercises",
    "Intro\nExercises\n- a\n* b\nDocumentation\n- d",
    "Intro\r\nmore\r\n\N{NO-BREAK SPACE}SUGGESTED EXERCISES:\r1. a\r2. b\r3. c\r",
    "exercises\n- kept\nexercises\n",
    "exercises\n- replaced\nexercises\n\n",
    "3. Read\n\t- tabbed -\n---\n \nx\N{LINE SEPARATOR}Exercises\n2.\n** bold **",
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    '{"choices": []}',
    '{"choices": {"0": {}}}',
    '{"choices": [null]}',
    '{"choices": ["text", {"text": "second"}]}',
    '{"choices": [{"message": "flat", "text": "beside"}], "usage": {"prompt_tokens": "9", "completion_tokens": 1.0}}',
    '{"choices": [{"message": {"content": {"code_explanation": "x"}}}], "usage": {"completion_tokens": true}}',
    '{"choices": [{"function_call": {"arguments": {"code_explanation": "x"}}}], "usage": []}',
    '{"choices": [], "choices": [{"text": "last key counts"}]}',
    '{"choices": [{"text": "trailing"}], "usage": {"prompt_tokens": 5}} x',
]

PATHS = [
    "a.py",
    "__init__.py",
    ".py",
    "q/.b.sql",
    "q/È.sql",
    "venv.py",
    "c.txt",
    "D.PY",
    "a.py/notes",
    "my_venv_2/deep/f.py",
    "x/.github/g.py",
    "explain_code.py",
    "tools/explain_code.py",
]
CONTENTS = [
    None,
    b"",
    b"a\r\nb\rc\r\xff\n",
    b'\xef\xbb\xbf"\\\x00\x1f',
    b"\xef\xbf\xbd~1\xc3~0\xed\xa0\x80\xf0\x9f\x98\x80",
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the rows of all input tables."""
    rng = random.Random(seed)
    collaborazione = [_generate_collaborazione_row(rng) for _ in range(300)]
    conferiti = [
        _generate_conferiti_row(rng, rng.choice(collaborazione)) for _ in range(20)
    ]
    conferiti += [
        _generate_conferiti_row(rng, _generate_collaborazione_row(rng))
        for _ in range(120)
    ]
    hot_key_row = {
        **_generate_collaborazione_row(rng),
        "id": 1,
        "importo": Decimal(100),
        "ragione_sociale": "ditta 1",
    }
    return {
        "collaborazione": collaborazione
        + [hot_key_row] * 150
        + [{}, {"importo": Decimal(1)}],
        "conferiti": conferiti + conferiti[:5] + [{}],
        "aliases": [
            {"rule_no": rule_no, "variant_name": variant, "canonical_name": canonical}
            for rule_no, (variant, canonical) in reversed(list(enumerate(ALIASES, 1)))
        ],
        "updates": _generate_updates(rng),
        "lines": _generate_export_lines(
            rng,
            {
                "collaborazione": collaborazione,
                "conferiti": conferiti,
                "altro": conferiti[:3],
            },
        ),
        "files": _generate_files(rng),
        "responses": _generate_responses(rng),
    }


def _random_date(rng: random.Random) -> date | None:
    return (
        rng.choice(DAYS)
        if rng.random() < 0.4
        else date(2021, 1, 1) + timedelta(rng.randrange(1400))
    )


def _random_identifier(rng: random.Random) -> str | None:
    return rng.choice(
        rng.choices(
            [PLACEHOLDER_IDENTIFIERS, IDENTIFIERS, [f"{n:011d}" for n in range(1, 40)]],
            [30, 1, 3],
        )[0]
    )


def _generate_collaborazione_row(rng: random.Random) -> dict:
    start = _random_date(rng)
    amount = rng.choice(AMOUNTS)
    return {
        "id": rng.choice([None, 1, *rng.sample(range(-5, 200), 8)]),
        "n_pg_atto": rng.choice([None, -1, 2**40, *rng.sample(range(90), 5)]),
        "anno_pg_atto": rng.choice([None, 2022, 2023, 2024]),
        "oggetto": rng.choice(
            [None, "", 'studio; "ponte"', "Èsame del ponte", "corso di lingua " * 300]
        ),
        "classificazione_incarichi": rng.choice(CODES),
        "descrizione_classificazione_incarichi": rng.choice([None, "altro", "Tecnico"]),
        "norma_o_titolo": rng.choice([None, "art. 7", "art. 10"]),
        "importo": amount and Decimal(amount),
        "settore_dipartimento_area": rng.choice(UNITS),
        "servizio": rng.choice([None, "x"]),
        "uo": rng.choice([None, "x"]),
        "dirigente": None,
        "responsabile": rng.choice(MANAGERS),
        "ragione_sociale": rng.choice(CONTRACTORS),
        "partita_iva": _random_identifier(rng),
        "codice_fiscale": _random_identifier(rng),
        "durata_dal": start,
        "durata_al": (
            start + timedelta(rng.randrange(-2, 70))
            if start and rng.random() < 0.7
            else _random_date(rng)
        ),
        "curriculum_link": None,
    }


def _generate_conferiti_row(rng: random.Random, base_row: dict) -> dict:
    return {
        "id": base_row["id"],
        "n_pg_atto": base_row["n_pg_atto"],
        "anno_pg_atto": rng.choice([None, 2024, 2025]),
        "classificazione_incarico": rng.choice([*CODES, "z5", "z9"]),
        "descrizione_incarico": base_row["oggetto"],
        "data_inizio_incarico": base_row["durata_dal"],
        "data_fine_incarico": base_row["durata_al"],
        "durata_incarico": rng.choice(DURATION_TEXTS),
        "compenso_previsto": base_row["importo"],
        "struttura_conferente": rng.choice(
            [base_row["settore_dipartimento_area"]] * 5 + ["solo conferiti"]
        ),
        "responsabile_della_struttura_conferente": rng.choice(
            [*MANAGERS, "avv. sara blu"]
        ),
    }


def _generate_updates(rng: random.Random) -> list[dict]:
    updates = []
    for update_id in range(1, 121):
        changed_at = NEW_YEAR + timedelta(minutes=7 * rng.randrange(30))
        delay = timedelta(
            seconds=rng.choice([-0.5, 0, 59.9, 3600, 3600.000001, 20 * 86400])
        )
        row = _generate_collaborazione_row(rng) | rng.choice(
            [
                {},
                {},
                {"classificazione_incarichi": "z5"},
                {"ragione_sociale": "nuova spa", "responsabile": "neo rossi"},
            ]
        )
        op = rng.choice(["upsert", "upsert", "DELETE", "delete"])
        metadata = {
            "update_id": update_id,
            "op": op,
            "changed_at": changed_at,
            "received_at": changed_at + delay,
        }
        updates.append(metadata | row)
    updates += rng.sample(updates, 30)
    rng.shuffle(updates)
    return updates


def _generate_export_lines(
    rng: random.Random, feeds: dict[str, list[dict]]
) -> list[dict]:
    edge_cases = [
        "",
        '""',
        '"',
        'a"b',
        '"a"b',
        "1,5",
        "+1",
        " 1",
        "1.",
        "-0.005",
        '"12"',
        "9" * 17,
        "9" * 20,
        "١",
        "x;y",
    ]
    edge_cases += [
        "2023-02-29",
        "2024-2-1",
        "0000-01-01",
        "0001-01-01",
        "9999999999999999.995",
        "0" * 30 + "7",
        "1e3",
    ]

    def format_field(value: object) -> str:
        if rng.random() < 0.05:
            return rng.choice(edge_cases)
        if value is None:
            return ""
        text = str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if not text or ";" in text or rng.random() < 0.1
            else text
        )

    lines = []
    for feed, rows in feeds.items():
        header = ";".join(rows[0])
        texts = [
            header,
            "",
            header,
            *(";".join(map(format_field, row.values())) for row in rows),
        ]
        for line_no, text in enumerate(texts + texts[-2:], 1):
            lines.append(
                {
                    "line_id": len(lines),
                    "feed": feed,
                    "file_name": f"{feed}.csv",
                    "line_no": line_no,
                    "line_text": text,
                }
            )
    return lines


def _generate_files(rng: random.Random) -> list[dict]:
    files = [
        {
            "file_id": file_id,
            "repo_name": rng.choice(["large", "large", "org/à b"]),
            "path": rng.choice(PATHS),
            "content": rng.choice(CONTENTS),
            "read_error": rng.choice([None] * 8 + ["", "permission denied"]),
        }
        for file_id in range(100)
    ]
    return [*files, {"file_id": 100, "repo_name": "no-code", "path": "notes.txt"}]


def _generate_responses(rng: random.Random) -> list[dict]:
    choices = [
        choice
        for text in ANSWER_TEXTS
        for choice in (
            {"message": {"content": text}},
            {
                "message": {"content": "", "function_call": {"arguments": text}},
                "function_call": {"arguments": ANSWER},
            },
            {
                "message": {"content": None, "function_call": {}},
                "function_call": {"arguments": text},
                "text": "prose",
            },
        )
    ]
    usage = {"prompt_tokens": 11, "completion_tokens": 2}
    bodies = [
        json.dumps({"choices": [choice], "usage": usage}) for choice in choices
    ] + MALFORMED_BODIES
    outcomes = [{"response": body} for body in bodies]
    outcomes += [{"error": "timeout"}, {"error": "", "response": bodies[0]}] * 6
    responses = [
        {
            "response_id": response_id,
            "file_id": rng.randrange(110),
            "received_at": NEW_YEAR + timedelta(rng.randrange(2)),
        }
        | outcome
        for response_id, outcome in enumerate(outcomes)
    ]
    responses += rng.sample(responses, 20)
    rng.shuffle(responses)
    return responses
