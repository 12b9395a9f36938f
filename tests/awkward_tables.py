"""Generate small random edge-case tables with nulls, duplicates, ties and hot keys.

All people, addresses and companies are synthetic test data, and the malformed JSON and CSV are
intentional.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tablemates.sources.schemas import BADGE_TOPICS

ADDRESSES = [f"p{number}@mail.example" for number in range(30)]
ODD_ADDRESSES = [
    None,
    "",
    "n/a",
    " p1@mail.example",
    "P2@Mail.Example",
    "ÉLO@mail.example",
    "élo@mail.example",
]
FIRST_NAMES = [
    None,
    "",
    "Ada",
    "ADA",
    "Ada ",
    "Adda",
    "Bo",
    "Bo Li",
    "Zoë",
    "Zoe\N{COMBINING DIAERESIS}",
]
FIRST_NAMES += ["Ян", "🙂", "A"]
LAST_NAMES = [
    None,
    "",
    "Lane",
    "lane",
    "Laine",
    "Li Kim",
    "Kim",
    "Roy",
    "B",
    "Featherstonehaugh",
]
COMPANIES = [
    None,
    "",
    " ",
    ", Inc.",
    "acme",
    "Acme ",
    "Acme, Inc.",
    "Acne",
    "Birch Labs",
    "Birch Lab",
    "Birch Lb",
]
COMPANIES += ["Birch L", "Børch Labs", "Cedar & Co", "Zed", "Ünion", "𝒜lpha", "ﬁrm"]
FLAGS = [None, "", "yes", "yes", "no", "no", "Yes", "yes ", "maybe"]
ROLES = [None, "", "owner", "writer", "commenter", "reader", "reader", "Reader"]
TOKENS = [
    "Online risk",
    "online risk",
    "Fraud",
    "fraud",
    " Fraud",
    "A,B",
    "U.S. rules",
    "`odd` 'one'\\",
    "",
    "🙂",
    "ﬁ",
]
EVENTS = [
    ("2023-12-17", "Winter Summit"),
    ("2017-12-17", "Winter Summit"),
    ("2023-12-17", "Winter Summit"),
    ("2023-12-17", "Winter Summit - Overflow"),
    ("2021-3-2", "Log-in Night"),
    ("2023-07-01", "Log-in Night"),
    ("2022-01-23", ""),
    ("2022-01-23", None),
    ("2021-02-30", "Never"),
    ("2021-03-02 ", "Padded"),
    ("2021-03-02\n", "Log-in Night"),
    (None, "Undated"),
]
TITLES = [
    *[
        "SUN, DEC 17TH - Winter Summit - General",
        "TUE, MAR 2ND - Log-in Night - Early-bird",
    ]
    * 3,
    "SUN, DEC 17TH - Winter Summit - ",
    "SUN, DEC 17TH - Winter Summit - Overflow - General",
    "SUN, DEC 17TH - Winter Summit - - General",
    "SUN, DEC 17TH - Winter Summit - General\n",
    "SUN, DEC 17TH - Winter Summit - Gen\reral",
    "SUN, DEC 17TH - Winter Summit",
    "sun, dec 17th - Winter Summit - General",
    "SAT, JUL 1ST - Log-in Night - 🙂",
    "SUN, JAN 23RD -  - General",
    "SUN, JAN 23RD - - General",
    "SUN, JAN 23RD - Undated - General",
    "SUN, JAN 23RD - Unlisted - General",
    "T-shirt - Large - Blue",
    " -  - ",
    "",
    None,
]
TIMES = [
    datetime(2017, 11, 5, 1, 30),
    datetime(2020, 12, 17, 12),
    datetime(2021, 3, 14, 2, 30),
    datetime(2023, 12, 17),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(seconds=1),
    timedelta(seconds=-0.5),
    timedelta(days=7),
    timedelta(days=7, seconds=1),
]
ODD_SURVEY_TIMES = [
    None,
    "",
    "2/30/2021 1:00:00",
    "3/2/2021 24:00:00",
    "3/2/2021 1:2:03",
    "2021-03-02 01:00:00",
]
ISO_TIMES = [
    "2023-12-17T01:00:00+01:00",
    "2024-03-10T02:15:00Z",
    "2016-01-03T08:15:00.25-07:00",
    "2024-01-03",
    "",
    7,
]
MALFORMED_PAGES = [
    None,
    "",
    "<html></html>",
    "[]",
    "null",
    '{"status": 429}',
    '{"members": {}, "orders": "[1]"}',
]
MALFORMED_PAGES += [
    '{"members": [{"id": "m1"}], "orders": [{"id": 1}]' + suffix
    for suffix in ("", "} x", "}{}", "}]")
]
CELLS = [
    "",
    "",
    "2",
    "-1.50",
    "1e3",
    "two",
    '""',
    '"a,b"',
    '"say ""hi"""',
    '"two\r\nlines"',
    " x ",
    "Ada",
    "Lane",
]
HEADINGS = [
    "Email Address",
    "First Name",
    "Last Name",
    "Company",
    "Seats",
    '"Notes"',
    "E-mail",
    "Email Address",
]


class _RandomDataGenerator(Random):
    def hot_or(self, hot_value, other_values):
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def address(self):
        return self.hot_or("desk@mail.example", ADDRESSES + ODD_ADDRESSES)

    def event_id(self):
        return self.hot_or(1, range(2, len(EVENTS) + 3))

    def time(self, or_null=False):
        return (
            None
            if or_null and self.random() < 0.1
            else self.choice(TIMES) + self.choice(TIME_OFFSETS)
        )

    def person(self):
        return {
            "email_address": self.address(),
            "first_name": self.choice(FIRST_NAMES),
            "last_name": self.choice(LAST_NAMES),
            "company": self.hot_or("Acme", COMPANIES),
        }

    def several(self, factory, max_size):
        return (
            None
            if self.random() < 0.08
            else [factory() for _ in range(self.randint(0, max_size))]
        )

    def thinned(self, record):
        return {key: value for key, value in record.items() if self.random() < 0.9}

    def fields(self):
        fields = self.thinned(
            {
                "FNAME": self.choice(FIRST_NAMES),
                "LNAME": self.choice(LAST_NAMES),
                "EMAIL2": self.choice(ADDRESSES + ODD_ADDRESSES + [""] * 30),
                "COMPANY": self.hot_or("Acme", COMPANIES),
                "TOPICSSURV": self.choice(FLAGS),
                self.choice(["TITLE", "WORK", "stray"]): self.choice(
                    ["Lead", "a|b=c", None]
                ),
            }
        )
        return fields | {
            "CHAPTER": ["North", "north", "North", "", None][len(str(fields)) % 5]
        }

    def line(self):
        return {
            "product_title": self.choice(TITLES),
            "quantity": self.choice([None, 0, 1, 2, -1, 2**31 - 1]),
            "price_cents": self.choice([None, 0, 2500]),
        }

    def survey_time(self):
        time = self.time()
        return self.choice(
            [f"{time.month}/{time.day}/{time.year} {time.hour}:{time:%M:%S}"] * 24
            + ODD_SURVEY_TIMES
        )

    def page(self, resource):
        def make_member():
            return {
                "id": self.choice([f"m{self.randrange(70)}"] * 6 + ["m1", "", 5, None]),
                "email_address": self.choice([self.address(), 3]),
                "status": self.choice(["subscribed", "cleaned", True]),
                "merge_fields": self.choice(
                    [self.fields(), self.fields(), {"COMPANY": 12}, [], "x", None]
                ),
                "last_changed": self.choice(ISO_TIMES),
            }

        def make_order():
            invalid_lines = [
                None,
                4,
                {"product_title": 5, "quantity": "2"},
                {"quantity": 1.5},
            ]
            return {
                "id": self.choice(
                    [self.randrange(170)] * 8 + [1, "2", 3.0, 2**63 - 1, 2**63, True]
                ),
                "processed_at": self.choice(ISO_TIMES),
                "customer": self.choice(
                    [{"email_address": self.address()}, {"email_address": []}, "x"]
                ),
                "lines": self.choice(
                    [
                        self.several(self.line, 3),
                        self.several(self.line, 3),
                        invalid_lines,
                        {},
                    ]
                ),
            }

        def make_element():
            return self.choice(
                [self.thinned(make_member() if resource == "members" else make_order())]
                * 9
                + [None, 3, []]
            )

        body = json.dumps(
            {resource: self.several(make_element, 9), "total": 1},
            indent=self.choice([None, 1]),
        )
        return {"resource": resource, "body": body}

    def sheet(self):
        header = self.sample(HEADINGS, self.randint(1, len(HEADINGS)))

        def make_record():
            field_count = self.choice([len(header)] * 5 + [0, 1, len(header) + 1])
            return [self.choice(CELLS + ADDRESSES[:4]) for _ in range(field_count)]

        text = self.choice(["\n", "\r\n"]).join(
            map(",".join, [header, *(self.several(make_record, 8) or [])])
        )
        bom = self.choice(["", "\N{BYTE ORDER MARK}"])
        return (
            bom + text + self.choice(["", "\n", "\r\n", ""] * 3 + ['\n"cut', '\n"a"b'])
        )

    def with_copies(self, records):
        with_duplicates = (
            records + self.choices(records, k=10) + records[:1] * (len(records) // 2)
        )
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    catalog = {
        "FNAME": "First Name",
        "LNAME": "Last Name",
        "COMPANY": "Company",
        "WORK": "Company",
        "TITLE": "Title",
        "TOPICSSURV": "Topics of interest survey?",
        "DIET": "status",
    }
    pages = [
        rng.page(resource)
        for resource in ("members", "orders", "Members")
        for _ in range(15)
    ]
    pages += [
        {"resource": resource, "body": body}
        for resource in ("members", "orders")
        for body in MALFORMED_PAGES
    ]
    sheets = [
        None,
        "",
        "\N{BYTE ORDER MARK}",
        "\nEmail Address\nx",
        *(rng.sheet() for _ in range(50)),
    ]
    return {
        "field_catalog": [{"tag": tag, "name": name} for tag, name in catalog.items()],
        "list_members": [
            {
                "id": f"m{number}",
                "email_address": (
                    rng.choice(ADDRESSES + ODD_ADDRESSES[1:])
                    if number
                    else "Desk@mail.example"
                ),
                "status": (
                    rng.choice(["subscribed"] * 5 + ["Subscribed", "cleaned"])
                    if number
                    else "subscribed"
                ),
                "merge_fields": rng.choice([rng.fields()] * 10 + [None, {}]),
                "joined_at": rng.time(or_null=True),
                "last_changed": rng.time(),
            }
            for number in range(50)
        ],
        "event_calendar": [
            {
                "event_id": number,
                "event_date": date,
                "event_name": name,
                "chapter": rng.choice([None, "North", "north"]),
                "groups_to_split": rng.several(
                    lambda: rng.choice([None, 0, 1, 2, 3, 5, 9]), 5
                ),
            }
            for number, (date, name) in enumerate(EVENTS, 1)
        ],
        "ticket_orders": rng.with_copies(
            [
                {
                    "order_id": number,
                    "processed_at": rng.time(or_null=True),
                    "customer": rng.choice(
                        [{"email_address": rng.address()}] * 19 + [None]
                    ),
                    "lines": rng.several(rng.line, 4),
                }
                for number in range(150)
            ]
        ),
        "survey_responses": [
            {
                "response_id": number,
                "submitted": rng.survey_time(),
                "topics": rng.choice(
                    [", ".join(rng.choices(TOKENS, k=rng.randint(0, 5)))] * 9 + [None]
                ),
                **rng.person(),
            }
            for number in rng.sample(range(-20, 200), 120)
        ],
        "guest_rows": [
            {
                "guest_id": number,
                "event_id": rng.event_id(),
                "list_kind": rng.choice(["door", "door", "Door", "webcast"]),
                "signed_at": rng.time(or_null=True),
                **rng.person(),
            }
            for number in range(250)
        ],
        "attendees": [
            {
                "attendee_id": number * 2**50,
                "event_id": rng.event_id() if number % 50 else 100 + number,
                "room_id": rng.choice([None, 1, 1, 1, 2, 3]),
                "host_group": rng.choice([None, 1, 1, 1, 2, 5]),
                **{
                    f"topic_{topic}": rng.choice([0] * 9 + [1] * 3 + [None, 2])
                    for topic in BADGE_TOPICS
                },
                **(
                    {f"topic_{topic}": int(len(topic) == 7) for topic in BADGE_TOPICS}
                    if number % 3 == 0
                    else {}
                ),
                **rng.person(),
            }
            for number in rng.sample(range(-50, 200), 200)
        ],
        "status_updates": rng.with_copies(
            [
                {
                    "update_id": number,
                    "member_id": rng.hot_or(
                        "m1", [None, "M1", *(f"m{n}" for n in range(55))]
                    ),
                    "status": rng.choice(FLAGS),
                    "requested_at": rng.time(),
                }
                for number in range(90)
            ]
        ),
        "shared_files": [
            {
                "file_id": f"f{number}",
                "event_id": rng.event_id(),
                "host_group": rng.choice([None, 1, 2, 7]),
                "access_role": rng.choice(ROLES),
                "permissions": rng.several(
                    lambda: {
                        "email_address": rng.address(),
                        "access_role": rng.choice(ROLES),
                    },
                    8,
                ),
            }
            for number in range(30)
        ],
        "api_pages": [
            {"page_id": n, "fetched_at": rng.choice(TIMES), **page}
            for n, page in enumerate(pages)
        ],
        "sheet_files": [
            {"sheet_id": n, "event_id": rng.event_id(), "csv_text": text}
            for n, text in enumerate(sheets)
        ],
        "match_reviews": [
            {
                "review_id": number,
                "guest_id": rng.hot_or(1, range(260)),
                "member_id": f"m{rng.randrange(55)}",
                "same_person": rng.randint(0, 1),
                "reviewed_at": rng.time(),
            }
            for number in range(80)
        ],
    }
