"""Generate random raw tables with low-cardinality values to exercise ties and edge cases.

All names and values, including the malformed ones, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta

from gradetrail.columns import EXTRACT_TYPES
from gradetrail.sources.tables import SCHEMAS

URNS = range(1, 161)
HOT_URN = 7

_DATES = [
    date(2008, 8, 31) + timedelta(days)
    for days in (0, 1, 365, 366, 731, 1461, 2922, 3400)
]
_DATES += [date(2012, 2, 29), date(2016, 12, 31), date(2018, 1, 15), date(2019, 3, 31)]
_EDGE_CASE_NUMBERS = [
    "0",
    "9",
    " 3 ",
    "2.0",
    "4.9",
    "-1",
    "2.",
    ".5",
    "+2",
    "1e1",
    "2\n",
    "\t2",
    "٢",
]
_EDGE_CASE_NUMBERS += ["2147483647", "2147483648", "9223372036854775808", "007", "n/a"]
_NULL_LIKE_VALUES = [None, "", " ", "NA", " NULL ", "null"]
_EDGE_CASE_DATES = [
    "2015-02-30",
    "2015-2-3",
    "03/02/2015",
    "0000-01-01",
    " 2014-05-06 x",
    "1499-12-31",
]
_TEXT_VALUES = {
    "inspection_type": [
        "Full",
        'Comma, "quote"\r\nand break\t',
        "Exempt School Inspection following a request from provider for inspection",
        "Exempt School Inspection following a request from provider for inspection.",
        "Non Exempt School Inspection following a request from provider for inspection",
    ],
    "category": ["SM", "SM", "SWK", "sm", "back\\slash"],
    "is_safeguarding_effective": ["Yes", "No"],
}
_NAME_SUFFIXES = [
    "Infant School",
    "JUNIOR School",
    "Primary School",
    "Primaryé",
    "Middle",
    "Academy",
]
_NAME_SUFFIXES += [
    "Middleton",
    "First and Upper",
    "Sunflower",
    'the "Old",\nSchool',
    "(primary)",
]
_LINK_TYPES = ["Successor", "Predecessor"] * 6 + [
    "Successor - merged",
    "Predecessor - SPLIT",
]
_LINK_TYPES += ["Succ and Pred", "successor", "Hosted site", "NA", "", None]


class _DataGenerator(random.Random):
    def mostly(self, default, *alternatives, share=0.85):
        return default if self.random() < share else self.choice(alternatives)

    def urn(self):
        return self.mostly(self.choice(URNS), HOT_URN, HOT_URN, None, 999, share=0.75)

    def moment(self):
        return datetime(2021, 1, 5) + timedelta(hours=12 * self.randrange(20))

    def cell(self, name, urn):
        dtype = EXTRACT_TYPES.get(name, "string")
        if name == "inspection_id":
            number = f"{(urn or 0) // 3}-{self.randrange(8)}"
            return self.mostly(
                self.choice([number, f"ITS{number}"]),
                *_NULL_LIKE_VALUES,
                "1ITS",
                "its1",
            )
        if dtype == "date":
            return self.mostly(
                str(self.choice(_DATES)), *_NULL_LIKE_VALUES, *_EDGE_CASE_DATES
            )
        if dtype == "string":
            return self.mostly(
                self.choice(_TEXT_VALUES.get(name, ["x"])),
                *_NULL_LIKE_VALUES,
                share=0.7,
            )
        default = (
            self.choice("1234")
            if dtype == "int"
            else str((urn or 0) - self.randrange(2))
        )
        return self.mostly(default, *_NULL_LIKE_VALUES, *_EDGE_CASE_NUMBERS, share=0.92)

    def register_date(self, day):
        unpadded = f"{day.day}-{day.month}-{day.year} 00:00"
        edge_cases = [
            "",
            "",
            "NA",
            None,
            "31-02-2015",
            str(day),
            f" {day:%d-%m-%Y}",
            "01-01-0000",
        ]
        return self.mostly(
            self.choice([f"{day:%d-%m-%Y}", unpadded]), *edge_cases, share=0.75
        )

    def entry(self, urn):
        name_prefix = self.choice(["Oak", "Oakley", "St Elm", "Ash"])
        open_date = self.choice(_DATES[4:])
        status = "Open" if urn % 8 == 0 else "Closed"
        other_statuses = [
            "Open",
            "Open, but proposed to close",
            "Proposed to open",
            "",
            "NA",
            None,
        ]
        return {
            "urn": urn,
            "establishment_name": self.mostly(
                f"{name_prefix} {self.choice(_NAME_SUFFIXES)}", "", "NA", "A"
            ),
            "establishment_status_code": self.choice(["1", "02", "3.0", "", None]),
            "establishment_status_name": self.mostly(status, *other_statuses),
            "open_date": self.register_date(open_date),
            "close_date": self.register_date(
                self.mostly(self.choice(_DATES[:6]), *_DATES)
            ),
            "reason_establishment_opened_code": self.mostly(
                "2", "01", "", "NA", None, "11"
            ),
            "reason_establishment_closed_code": self.mostly(
                "7", "1.0", "", "NA", None, "x"
            ),
            "establishment_type_group_name": self.choice(
                ["Academies", "Maintained", "", None]
            ),
            "phase_of_education_name": self.choice(
                ["Primary", "Primary", "Secondary", "", None]
            ),
            "statutory_low_age": self.mostly("4", "6", "7", "12", None),
            "statutory_high_age": self.mostly("11", "9", "10", "", None),
            "la_name": self.mostly(self.choice(["North", "South"]), "", "NA", "north"),
            "region_name": self.choice(["Coast", "", None]),
            "postcode": self.choice(["QX1 1AA", "QX1 2BB", "QX2 1AA", "", None]),
        }


def _generate_workbooks(rng):
    sheet_names = ["School level data", "Latest inspections"] * 4 + [
        "Cover",
        "School level data ",
    ]
    extra_headers = [
        "Previous grade",
        "Notes",
        "Overal grade",
        "",
        None,
        "Grade",
        "category",
        "x1",
    ]
    sheets, rows = [], []
    for sheet_id in range(1, 31):
        names = [name for name in EXTRACT_TYPES if rng.random() < 0.93] + rng.sample(
            extra_headers, 2
        )
        names = rng.sample([*names, "Edition"], len(names) + 1)
        headers = [
            name and rng.choice([name, name.upper().replace("_", " – ")])
            for name in names
        ]
        sheets.append(
            {
                "sheet_id": sheet_id,
                "file_name": f"{rng.choice('aBéZ')}{rng.randrange(5)}.xlsx",
                "sheet_no": rng.randint(1, 2),
                "sheet_name": rng.choice(sheet_names),
                "period_end": rng.choice(_DATES[6:]),
                "landed_at": rng.moment(),
                "headers": headers,
            }
        )
        for row_no in range(3, rng.choice([3, 40, 60, 90])):
            urn = rng.urn()
            cells = [rng.cell(name, urn) for name in names]
            cells = rng.mostly(cells, cells[:9], [*cells, "more"], [], None, share=0.95)
            rows += [(sheet_id, row_no, urn, cells)] * rng.mostly(1, 2, 3)
    rows.append((99, 3, 1, ["on an unknown tab"]))
    rng.shuffle(rows)
    return sheets, rows


def _generate_historical_rows(rng):
    column_mapping = {
        "laestab": "laestab",
        "inspection_number": "inspection_id",
        "inspection_type": "inspection_type",
        "inspection_end_date": "inspection_date",
        "first_published_date": "publication_date",
        "category": "category",
    }
    for row_no in range(300):
        urn = rng.urn()
        cells = {
            name: rng.cell(column_mapping.get(name, "overall_effectiveness"), urn)
            for name in SCHEMAS["historical_rows"]
        }
        yield cells | {"row_no": row_no, "urn": urn}


def _generate_links(rng):
    pairs = [(urn, urn + 1) for urn in URNS[:140] if urn % 8]
    pairs += [(urn, urn + 1) for urn in range(145, 160, 4)]
    pairs += [(urn + 1, urn) for urn in range(145, 160, 4)] + [(147, 147), (155, 155)]
    lines = [(a, b, "Successor") for a, b in pairs if rng.random() < 0.8]
    lines += [(b, a, "Predecessor") for a, b in pairs if rng.random() < 0.8]
    lines += [(rng.choice(URNS), None, rng.choice(_LINK_TYPES)) for _ in range(40)]
    lines += [(rng.urn(), rng.urn(), rng.choice(_LINK_TYPES)) for _ in range(40)]
    lines += rng.sample(lines, 10)
    rng.shuffle(lines)
    dated_lines = ((*line, rng.register_date(rng.choice(_DATES[:6]))) for line in lines)
    return [(line_no, *line) for line_no, line in enumerate(dated_lines)]


def _generate_updates(rng, register):
    for update_id in range(200):
        entry = rng.mostly(rng.choice(register), register[HOT_URN - 1], share=0.7)
        changed_at = rng.moment()
        update = rng.mostly(
            entry, rng.entry(entry["urn"]), rng.entry(500), share=0.5
        ) | {
            "update_id": update_id,
            "change_type": rng.mostly(
                "upsert", "delete", "delete", "DELETE", share=0.7
            ),
            "changed_at": changed_at,
            "received_at": changed_at
            + timedelta(hours=rng.choice([0, 1, 24, 25, 200])),
        }
        yield from [update] * rng.mostly(1, 2)


def generate_edge_case_tables(seed):
    rng = _DataGenerator(seed)
    sheets, rows = _generate_workbooks(rng)
    register = [rng.entry(urn) for urn in URNS]
    rules = [(name, name) for name in EXTRACT_TYPES]
    rules += [
        ("grade", "overall_effectiveness"),
        ("notes", None),
        ("previous_grade", "category"),
    ]
    return {
        "workbook_sheets": sheets,
        "monthly_rows": rows,
        "column_rules": rules,
        "historical_rows": list(_generate_historical_rows(rng)),
        "establishments": register,
        "establishment_links": _generate_links(rng),
        "register_updates": list(_generate_updates(rng, register)),
        "census_returns": [
            (
                i,
                rng.urn(),
                rng.mostly(rng.choice(_DATES), None),
                rng.mostly(i, 0, -1, None),
            )
            for i in range(600)
        ],
        "release_tags": [
            ("Inspections_up_to_march_2019",),
            ("v1", datetime(2015, 1, 1)),
        ],
    }
