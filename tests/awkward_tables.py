"""Small input tables covering many edge cases. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import random
from datetime import timedelta

from tests.support import utc

# Half an hour before daylight saving time starts in New York.
START = utc(2025, 3, 9, 6, 30)

VALID_TEXTS = [
    *(
        "",
        " ",
        "a",
        "a ",
        " a",
        "A",
        "NULL",
        "None",
        "Пётр",
        "ПЁТР",
        "é",
        "e\u0301",
        "🌿",
        "\uffee",
    ),
    *(
        "<b>&amp;\"'</b>",
        "</tbody>",
        "%s {0} {host} $1 \\",
        "it's -- '';",
        "tab\tand\r\nbreak",
        "я" * 120,
        "🌿" * 120,
    ),
]
TRUNCATABLE_TEXTS = ["я" * 120 + "   ", "b" * 118 + " " * 9, " " * 130]
TOO_LONG_TEXTS = ["я" * 121, "я" * 120 + "\t", "я" * 120 + " \u00a0", "🌿" * 121 + " "]
AGES = [None, 0, 30, 31, -1, 2**31 - 1, -(2**31)]

CSV_LINES = [
    *(
        None,
        "",
        ",,",
        "a,b",
        "a,b,1,",
        "a;b;1",
        'a"b,c,1',
        '"a"b,c,1',
        '"a,c,1',
        ' "a",c,1',
        '"a" ,c,1',
        '"""",d,',
    ),
    *(
        '"",e,',
        'n,"",1',
        ",f,1",
        "n,,1",
        'n,g,""',
        "n,h, 1",
        "n,i,1 ",
        "n,j,+7",
        "n,k,-0",
        "n,l,1.0",
        "n,m,٣",
    ),
    *(
        "n,o,2147483647",
        "n,p,2147483648",
        "n,q,-2147483648",
        "n,r," + "0" * 40 + "5",
        "n,s," + "9" * 40,
        "n,t,+",
    ),
    *(
        "n,u,1\n",
        "line\nbreak,v,1",
        '"x,""y""",w,"4"',
        "full_name,email,age",
        "n,a,1",
        "n,a ,1",
        "other,j,8",
    ),
    *(f"{text},{text},1" for text in (*TRUNCATABLE_TEXTS, *TOO_LONG_TEXTS)),
    '"' + 'ab""' * 20_000 + '",long,1',
]

_TIMES = [
    *(
        "2025-03-09T02:30:00.12Z",
        "2024-02-29T23:59:59.999999-23:59",
        "1969-12-31T23:59:59.5+05:30",
    ),
    *(
        "1582-10-10T00:00:00Z",
        "2025-02-29T00:00:00Z",
        "2025-13-01T00:00:00Z",
        "2025-01-01T24:00:00Z",
    ),
    *(
        "2025-01-01T00:00:60Z",
        "2025-01-01T00:00:00",
        "2025-01-01 00:00:00Z",
        "2025-01-01T00:00:00z",
        "",
    ),
    *(
        "2025-01-01T00:00:00.Z",
        "2025-01-01T00:00:00.1234567Z",
        "2025-01-01T00:00:00+0300",
        "0000-01-01T00:00:00Z",
    ),
    *(
        "2025-01-01T00:00:00+24:00",
        "2025-01-01T00:00:00+03:60",
        "2025-01-01T00:00:00Z\\n",
        "2025-01-01T00:00:00-00:00",
    ),
]
JSON_LINES = [
    *(
        None,
        "",
        " ",
        "null",
        "1",
        '"message"',
        "[]",
        '[{"message":"a"}]',
        "{}",
        "{",
        '{"message":"a"',
        '{"message":"a',
    ),
    *(
        '{"message":"a"} x',
        '{"message":"a"}{}',
        '{"message":"a"},{}',
        '{"message":"a"}]',
        '{"message":"a"},',
    ),
    *(
        '{"message":"a"},{"end":0}]',
        '{"message":"a"},{"\\u0065nd":0}]',
        '{"message":"a",}',
        "{'message':'a'}",
    ),
    *(
        '{message:"a"}',
        '{"message":"a","n":NaN}',
        '{"message":"a","n":01}',
        '{"n":tru,"message":"a"}',
    ),
    *(
        '{"n":[1,,2],"message":"a"}',
        '{"n":{"x":},"message":"a"}',
        '{"n":"\\x","message":"a"}',
        '{"message":"a\tb"}',
    ),
    *(
        '{"message":"a"}/**/',
        '\ufeff{"message":"a"}',
        ' \t{ "message" : "a" }\r\n',
        '{"Message":"a"}',
    ),
    *(
        '{"message":null}',
        '{"message":404}',
        '{"message":"404"}',
        '{"message":true}',
        '{"message":["s"]}',
    ),
    *(
        '{"message":{"a":1,"a":2}}',
        '{"message":""}',
        '{"message":"s"}',
        '{"message":"null"}',
    ),
    *(
        '{"meta":{"message":"a"}}',
        '{"message":1,"message":"last"}',
        '{"message":"first","message":null}',
    ),
    '{"\\u006dessage":"\\ud83c\\udf3f\\"\\\\"}',
    *(
        '{"message":"a","created_at":null}',
        '{"message":"a","created_at":5}',
        '{"message":"a","m":{"created_at":null}}',
    ),
    '{"message":"a","created_at":null,"created_at":"2025-01-01T00:00:00Z"}',
    *(f'{{"message":"t","created_at":"{time}"}}' for time in _TIMES),
    '{"message":"' + 'ab\\"' * 20_000 + '"}',
]


def build(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows keyed by table name. As in real input, IDs are unique and only duplicates share an ``ord``."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_sparse_ids(count: int) -> list[int]:
        id_ranges = [
            range(-300, 2_000),
            range(2**40, 2**40 + 2_000),
            range(2**61, 2**61 + 2_000),
        ]
        return sorted(
            rng.sample([value for id_range in id_ranges for value in id_range], count)
        )

    def random_timestamp(days: float = 3):
        return START + timedelta(
            seconds=rng.randrange(int(days * 86_400)),
            microseconds=choice([0, 0, 120_000, 1]),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        """Add duplicate rows, skewed so that one row makes up about a third of the result."""
        return rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)

    emails = [*VALID_TEXTS, *(f"user{number}@example.test" for number in range(900))]
    stored_emails = [*VALID_TEXTS[::2], "a ", "A", *emails[-210:]]
    users = [
        (id_, choice(VALID_TEXTS), email, choice(AGES), random_timestamp())
        for id_, email in zip(
            rng.sample(range(-20, 400), len(stored_emails)), stored_emails
        )
    ]
    visits = [
        (id_, choice([*VALID_TEXTS, "long " * 20_000]), random_timestamp(9))
        for id_ in sample_sparse_ids(60)
    ]
    visits[5] = (visits[5][0], "before 1970", utc(1969, 12, 31, 23, 59, 59, 500_000))

    def make_offer(ord_: int, batch: int, is_invalid: bool) -> tuple:
        email = choice(
            [
                "hot@example.test",
                choice(emails),
                choice(emails),
                choice([*emails[:60], *TRUNCATABLE_TEXTS]),
            ]
        )
        use_defaults = rng.random() < 0.8
        values = [
            "Анна" if use_defaults else choice([*VALID_TEXTS, *TRUNCATABLE_TEXTS]),
            email,
            None if use_defaults else choice(AGES),
        ]
        for column in rng.sample(range(3), choice([1, 1, 3]) if is_invalid else 0):
            values[column] = choice(
                [2**31, -(2**31) - 1] if column == 2 else [None, choice(TOO_LONG_TEXTS)]
            )
        return (ord_, batch, *values, random_timestamp())

    batches = [
        0,
        *(
            choice([0, rng.randrange(1, 400), rng.randrange(1, 400)])
            for _ in range(899)
        ),
    ]
    offers = [
        make_offer(ord_, batch, batch > 0 and rng.random() < 0.06)
        for ord_, batch in zip(sample_sparse_ids(900), batches)
    ]

    def make_run(ord_: int, host: str | None) -> tuple:
        near_midnight = utc(2025, 3, 10) + timedelta(
            minutes=rng.randrange(-40, 40), microseconds=choice([0, 0, 0, 1])
        )
        started_at = choice([near_midnight, near_midnight, random_timestamp(35)])
        received_at = started_at + choice(
            [
                timedelta(minutes=10),
                timedelta(minutes=10, microseconds=1),
                timedelta(seconds=-5),
            ]
        )
        return (
            ord_,
            host,
            choice([None, "", "v1", "v2"]),
            started_at if rng.random() < 0.9 else None,
            received_at,
        )

    hosts = [
        "busy",
        *(
            choice(["busy", "busy", "Busy", "", None, choice(VALID_TEXTS)])
            for _ in range(399)
        ),
    ]

    def make_backup_row(id_: int, message: str, created_at) -> tuple:
        return (
            id_,
            choice([message, message, None, choice(VALID_TEXTS)]),
            choice([created_at, created_at, None, random_timestamp()]),
        )

    missing_visits = [(id_, "lost", START) for id_ in (-999, 2**39, 2**61 + 5_000)]
    backup = [
        *visits[:20],
        *visits[:3],
        *(make_backup_row(*visit) for visit in visits[20:50] * 2 + missing_visits * 12),
    ]
    backup += [(2**38, "🌿", START), (2**38, "\uffee", START)]

    dumps = [
        (id_, "clone", name, email, choice([age, age, 1]), created_at)
        for id_, name, email, age, created_at in users[:50]
    ]
    for origin in ("", "annex", "Annex", "🌿", "\uffee"):
        for id_ in rng.sample(range(380, 450), 40):
            dumps.append(
                (
                    id_,
                    origin,
                    "n",
                    choice([*emails[:70], "hot@example.test"]),
                    choice(AGES),
                    random_timestamp(),
                )
            )

    def random_contact_value() -> str | None:
        any_text = choice([*VALID_TEXTS, *TRUNCATABLE_TEXTS, *TOO_LONG_TEXTS])
        return choice([None, any_text, choice(emails[:250]), choice(emails[-250:])])

    contacts = [(random_contact_value(), random_contact_value()) for _ in range(200)]
    contacts += [
        *contacts[:30],
        *((f"Link {step // 2} ", f"link{(step + 1) // 2}") for step in range(70)),
    ]
    csv_lines = [
        (file, line)
        for file in ("a.csv", "b.csv")
        for line in ("\ufefffull_name,email,age", *CSV_LINES)
    ]
    csv_lines.append(("only_a_header.csv", None))
    user_ids = [*(user[0] for user in users[:25]), 10**6]

    tables = {
        "stored_users": users,
        "stored_visits": visits,
        "user_offers": add_duplicates(offers),
        "load_batches": [
            (
                batch,
                choice([None, "h"]),
                choice([None, "", "v1"]),
                random_timestamp(),
                choice([None, -1, 0, 1, 2, 3]),
            )
            for batch in rng.sample(range(450), 350)
        ],
        "visit_runs": add_duplicates(
            [make_run(ord_, host) for ord_, host in zip(sample_sparse_ids(400), hosts)]
        ),
        "visit_backup": backup,
        "user_dumps": dumps,
        "contact_entries": [
            (ord_, *pair)
            for ord_, pair in zip(rng.sample(sample_sparse_ids(300), 300), contacts)
        ],
        "note_entries": [
            (ord_, choice([None, *VALID_TEXTS, "'" * 5_000]))
            for ord_ in sample_sparse_ids(201)
        ],
        "user_csv_lines": [
            (ord_, *line)
            for ord_, line in zip(sample_sparse_ids(len(csv_lines)), csv_lines)
        ],
        "visit_json_lines": add_duplicates(
            [
                (*line, random_timestamp())
                for line in zip(sample_sparse_ids(len(JSON_LINES)), JSON_LINES)
            ]
        ),
        "account_reviews": [
            (id_, choice(user_ids), choice(user_ids), choice([None, True, False]))
            for id_ in range(150)
        ],
        "signup_offers": offers[:60] + offers[:5],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
