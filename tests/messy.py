"""Generate random input tables with many edge-case values. All names and text corruption are synthetic."""

from random import Random

from tests.builders import (
    TIME_COLUMNS,
    day,
    meeting_table,
    nested_table,
    page,
    row,
    seats_table,
    section_html,
)

TERMS = (
    ["201609"] * 4
    + ["202109"] * 3
    + ["201109", "201409", "201509", "201601", "201605", "201709", "202101"]
)
EDGE_CASE_TERMS = ["2015", "", "20x6/9", "201613", "200709"]
CODES = [
    "CSCI 1060U",
    "CSCI 1030U",
    "CSCI 1200U",
    "CSCI 2010U",
    "CSCI 6010G",
    "CHEM 1020U",
    "PHY 1010U",
    "PHY 1020U",
]
EDGE_CASE_CODES = [
    "CSCI 3030U",
    "CHEM 1010U",
    "PHYS 1010U",
    "csci 1060u",
    "NOSPACE",
    "CSCI ",
    "",
    " 1000U",
    "ÉTÉ 2  0U",
]
ROOMS = [
    "Hall UA1350",
    "Hall UA1220",
    "Hall UB2000",
    "Hall 7",
    "Été 100% B_2",
    "61 Charles St 2",
    "Gym",
    "a\\b (x) 11",
]
EDGE_CASE_ROOMS = [
    "TBA",
    "TBA",
    "TBA",
    "tba",
    "",
    "Virtual Room",
    "VIRTUAL 2",
    "Hall\xa0UC10",
    " Hall UA1350 ",
]
CAMPUSES = ["North Campus"] * 5 + ["NORTH SITE", "Downtown", "", None]
FIRST_NAMES = ["Ann", "Bo", "Cy", "Élo", "Mary Jo", "Dee", "Eve"]
LAST_NAMES = ["Ash", "Birch", "D'Oak", "van Elm", "Rotbart"]
PLACEHOLDERS = ["TBA", "", "X Staff", "x staff"]
EDGE_CASE_NAMES = [
    *PLACEHOLDERS,
    "Xi Ash",
    "ANN ASH",
    "Ann  Ash",
    "Ann B. Ash",
    "Ash Ann",
    "Bo\xa0Birch",
    "Z",
]
TYPES = ["Lecture"] * 6 + ["Laboratory", "Tutorial", "Lecture & Lab", "LECTURE", ""]
TITLES = [
    "Systems",
    "Theory; Practice",
    'The "C++" Lab',
    "Café 100%",
    " padded ",
    "two\nlines",
    "#1\r\n",
    "None",
    "",
]
DATES = [
    "Sep 08, 2016",
    "Dec 05, 2016",
    "Sep 08, 2021",
    "Oct 19, 2021",
    "Oct 21, 2021",
    "Dec 06, 2021",
]
EDGE_CASE_DATES = [
    None,
    "TBA",
    "Feb 30, 2021",
    "Sep 8, 2016",
    "sep 08, 2016",
    "Sep 08, 2016\n",
    "Abc 08, 2016",
]
RULE_TEMPLATES = [
    '("{}")',
    '"{}" AND "{}"',
    '("{}") or ("{}") and ("{}")',
    '(("{}")or("{}")) And ("{}")',
    '"({}")',
    '"{}") or ("{}"',
    '("{}") or',
    "{} {}",
    "Consent",
    "1",
    "()",
    "",
]
KEYWORDS = (
    "csci1060 +lab +Hall +ash ash C++ + ++ a 10 ?! café systems/theory zz".split()
)


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    pick = rng.choice

    def pick_weighted(common: list, edge_cases: list) -> object:
        return pick(edge_cases if rng.random() < 0.2 else common)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def make_rule() -> str | None:
        return pick(
            [
                None,
                pick(RULE_TEMPLATES).format(
                    *rng.choices([*CODES, "GONE 1000U", "CHEM 1010U"], k=3)
                ),
            ]
        )

    def make_timetable_row() -> dict:
        start = pick([420, 480, 490, 540, 610, 670, 760, 850, 1120, 1190, 1200])
        end = start + pick_weighted([30, 50, 80, 170], [0, 1, -10, -60])
        time_fields = dict(zip(TIME_COLUMNS, (*divmod(start, 60), *divmod(end, 60))))
        return row(
            **{
                name: None if rng.random() < 0.03 else value
                for name, value in time_fields.items()
            },
            semester=pick_weighted(TERMS, EDGE_CASE_TERMS),
            title=pick(TITLES),
            crn=str(rng.randrange(95, 125)),
            code=pick_weighted(CODES, EDGE_CASE_CODES),
            levels=pick(["Undergraduate", "", None]),
            credits=pick([3.0, 1.5, 0.0, 0.125, None]),
            campus=pick(CAMPUSES),
            capacity=pick([0, 20, 20, 40, 40, 60, rng.randrange(150)]),
            actual=pick([0, 20, 40, rng.randrange(150)]),
            weekday=pick_weighted(list("MTWR"), ["S", "U", "B", "m", "", "MT"]),
            room=pick_weighted(ROOMS, EDGE_CASE_ROOMS),
            datestart=pick_weighted(DATES, EDGE_CASE_DATES),
            dateend=pick_weighted(DATES, EDGE_CASE_DATES),
            schtype=pick(TYPES),
            instructor=pick_weighted(
                [f"{pick(FIRST_NAMES)} {pick(LAST_NAMES)}", "Ann Ash", "Bo Birch"],
                EDGE_CASE_NAMES,
            ),
            prereq=make_rule() if rng.random() < 0.3 else None,
            coreq=make_rule(),
        )

    def make_section() -> str:
        header = pick_weighted(
            [
                f"{pick(TITLES[:4])} - {rng.randrange(95, 105)} - {pick(CODES)} - 00{pick('123')}"
            ],
            ["?"],
        )
        seats = pick_weighted(
            [seats_table(pick([20, 40]), pick([5, 20]))],
            ["", seats_table("n/a"), seats_table(2**31)],
        )
        time = pick(
            [
                "8:10 am - 9:30 am",
                "12:40 PM-2:00  pm",
                "12:00 am - 12:30 pm",
                "TBA",
                "8:10 am - noon",
            ]
        )
        days = pick(["MW", "F", "TBA", "\xa0"])
        staff = pick(["A B (P), C D", "", ",", "A\nB ( P )\xa0,(x y)"])
        dates = pick(["Sep 08, 2016 - Dec 05, 2016", "TBA", "-", "a\xa0-b - c"])
        meeting = meeting_table(time, days, pick(ROOMS), dates, staff=staff)
        nested = rng.sample(
            [
                seats,
                pick_weighted(
                    [meeting, meeting * 2], ["", nested_table("Scheduled", *range(8))]
                ),
            ],
            2,
        )
        notes = rng.sample(
            [
                "** PRERQ: (CSCI 1030 D)",
                "** PRERQ: or (PHY 1010)",
                "** COREQ: MATH 1020 x",
                "Hi",
            ],
            2,
        )
        return pick_weighted(
            [section_html(header, "".join(nested), notes=notes)] * 4,
            [f"<tr><th>{header}</th></tr>"],
        )

    def make_listing_page(page_id: int) -> dict:
        sections = (make_section() for _ in range(rng.randrange(6)))
        full_page = page(
            page_id,
            *sections,
            semester=pick(["201609", "202109", "202205", ""]),
            crawl=pick([0, 1, 2]),
        )
        truncated = full_page["html"][
            : full_page["html"].rfind(">", 0, len(full_page["html"]) * 2 // 3) + 1
        ]
        return full_page | {
            "html": pick_weighted([full_page["html"]], [None, "", truncated]),
            "landed_at": day(rng.randrange(9)),
        }

    def make_poll(poll_id: int) -> dict:
        offset_days = (
            rng.randrange(-14, 50, 3) + pick([0, 0, 1, 2, 3, 4, 5, 6, 61, 1439]) / 1440
        )
        return {
            "poll_id": poll_id,
            "semester": pick_weighted(["202109"], ["202101", "201613", "", "x"]),
            "crn": pick(["100", "100", "100", "101", "102", "999"]),
            "code": pick_weighted(CODES[:1], ["PHY 1010U", "NOSPACE"]),
            "polled_at": day(offset_days),
            "landed_at": day(offset_days + pick([0.01, 1, 1.001, 9])),
            "capacity": pick_weighted([20], [0, 21, None]),
            "actual": pick_weighted([19, 20], [0, 25, None]),
        }

    def make_room_request(request_id: int) -> dict:
        return {
            "request_id": request_id,
            "received_at": day(request_id),
            "semester": pick_weighted(TERMS, [None, "199909", *EDGE_CASE_TERMS]),
            "avoid": pick(
                [
                    None,
                    None,
                    "",
                    "csci3030g lab, chem 1010,,3030",
                    " phy\t1010,PHY1010U",
                ]
            ),
            "room": pick(
                [
                    None,
                    "",
                    "%",
                    "hall",
                    "ÉTÉ",
                    "ua1_2",
                    "h%3%0",
                    "\\",
                    "(x",
                    "100%",
                    "Hall ",
                    "_",
                    "none",
                ]
            ),
            "campus": pick_weighted([None, ""], ["site", "N_RTH C", "town"]),
            "weekdays": pick([None, "", "mw", "t,r", "F", "x"]),
            "duration": pick_weighted(
                [None, "1.5", " 2 ", ".25", "1.", "0.500", "1.01"],
                ["", ".", "0.0", "-1", "12", "99"],
            ),
            "flex": pick_weighted([None, "0", "5", " 7 "], ["", "1234567890", "6"]),
            "cap": pick_weighted(
                [None, "0", "100", "140"], ["4.5", "999999999", "060"]
            ),
            "after_time": pick_weighted(
                [None, "", "9:5", "10:30"], ["0:00", "99:99", " 9:00"]
            ),
            "before_time": pick_weighted(
                [None, "", "17:15", "24:00"], ["0:00", "8:30", "1700"]
            ),
        }

    def make_search_request(request_id: int) -> dict:
        keywords = " ".join(rng.choices(KEYWORDS, k=rng.randrange(5)))
        semester = pick_weighted(TERMS, [None, "199909", *EDGE_CASE_TERMS])
        query_text = pick_weighted([keywords], [None, " "])
        return {
            "request_id": request_id,
            "received_at": day(0),
            "semester": semester,
            "keywords": query_text,
        }

    def make_upload(upload_id: int) -> dict:
        extra_fields = [
            "",
            "Teaching",
            '"a, b"',
            '"say ""hi"""',
            '"two\r\nlines"',
            'in"side',
            '""',
            " x ",
        ]
        records = (
            ",".join(
                [
                    pick(LAST_NAMES),
                    pick(FIRST_NAMES),
                    *rng.choices(extra_fields, k=pick([3] * 12 + [2, 4])),
                ]
            )
            for _ in range(rng.randrange(5))
        )
        line_sep = pick(["\n", "\r\n"])
        text = line_sep.join(records) + pick(["", "", line_sep, line_sep, line_sep * 2])
        return {
            "upload_id": upload_id,
            "uploaded_at": day(rng.randrange(4)),
            "csv_text": text,
        }

    staff_names = [
        (last, first) for last in LAST_NAMES[:4] for first in FIRST_NAMES[:5]
    ]
    staff_names += [
        ("Jo Ash", "Mary"),
        ("Ann", "Ash"),
        ("Ash ", "Ann"),
        ("Z", "Z"),
        ("", ""),
    ]
    patterns = [
        "%ASH",
        "b_ birch",
        "é%",
        "%",
        "_",
        "",
        "TBA",
        "%d'o%k",
        "ann",
        "%\\%",
        "m%j%  %",
    ]
    return {
        "class_schedule": with_duplicates([make_timetable_row() for _ in range(1200)]),
        "listing_pages": with_duplicates(
            [make_listing_page(page_id) for page_id in range(70)]
        ),
        "seat_polls": with_duplicates([make_poll(poll_id) for poll_id in range(700)]),
        "room_requests": with_duplicates(
            [make_room_request(request_id) for request_id in range(300)]
        ),
        "search_requests": with_duplicates(
            [make_search_request(request_id) for request_id in range(200)]
        ),
        "staff_roster": [
            {
                "lastname": last,
                "firstname": first,
                "category": pick(["Teaching", None]),
                "faculty": pick(["Law", None]),
            }
            for last, first in staff_names
        ],
        "roster_uploads": [make_upload(upload_id) for upload_id in range(60)],
        "staff_patterns": [
            {
                "subject": pick(["CSCI", "PHY", "CHEM", ""]),
                "staff_list": pick(["core", "cohort"]),
                "name_pattern": text,
            }
            for text in patterns * 2
        ],
        "entry_courses": [
            {"subject": "CSCI", "code": "CSCI 1060U"},
            {"subject": "CHEM", "code": "PHY 1010U"},
        ],
        "academic_years": [
            {"semester": term, "academic_year": "2015-2016"}
            for term in ("201509", "201601")
        ],
        "room_inventory": [
            {"room": room, "building": "Hall", "seats": seats, "equipment": []}
            for room, seats in zip(
                [*ROOMS[1:], "HALL UA1350", "TBA", "Attic"], [40, None, 0, 60, 20] * 2
            )
        ],
    }
