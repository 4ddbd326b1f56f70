"""Small edge-case tables covering the data quality issues of an applicant tracking system.

All names, notes and corrupted records are synthetic. Values come from short lists, so ties, duplicates and
near-duplicates are common, and one hot candidate accounts for a third of the events and scorecards.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from hirelens.operators.scorecards import COMPETENCIES
from hirelens.schemas import STORED_TABLES, Table
from hirelens.stages import STAGES

N_CANDIDATES = 240
HOT_CANDIDATE_ID = 1

BLANKS = (None, "", " ", "\t", "\xa0")
PADDING = (" ", "\t", "\n", "\r\n", "\x1c", "\x85", "\xa0", "\u3000")
UNREADABLE_TIMES = (
    None,
    "",
    " ",
    "tbd",
    "14/03/2025",
    "2025",
    "2025-3-1",
    "2025-13-01",
    "2025-02-30",
    "0000-01-01",
    " 2025-03-01",
    "2025-03-01\n",
    "2025-03-01T10:00",
    "2025-03-01T24:00:00",
    "2025-03-01T10:00:60",
    "2025-03-01T10:00:00Z",
    "2025-03-01T10:00:00.5",
    "２０２５-03-01",
)
# Dates around New Year, the model cutoff, a daylight saving transition and the as-of date.
BOUNDARY_DATES = ("2024-12-30", "2025-10-01", "2026-01-01", "2026-03-08", "2026-03-29")
STAY_SECONDS = (
    -3_600,
    0,
    1,
    9_000,
    86_400,
    259_200,
    604_800,
    604_801,
    874_800,
    2_592_000,
)

ROLES = ("Analyst", "Lead, Fleet", "Développeur")
COMPANIES = ("Alder Works", 'The "Kiln"', "Ørsk & Kin")
LOCATIONS = ("Dunmere, SR", "Remote")
OWNERS = ("intake-bot", "Ivo Rell", "Zoë Tann", "#desk")
NAMES = (
    "Ana Lind",
    "Anna Lind",
    "Ana Lund",
    "Anna Lunde",
    "na Lind",
    "Jo",
    "Bo",
    "王芳",
    "王方",
    "𠮷田",
    "Émile Roux",
)
SKILLS = (
    "sql",
    "SQL ",
    " c++",
    "café",
    "r&d",
    "first aid",
    "pricing",
    "coaching",
    "",
    "\u3000",
)
NOTES = (
    "Superb on edge cases.",
    "Could not start; needed many hints.",
    'Said "no", twice',
    '"',
    "Saved under notes\\",
    'Odd \\" mix',
    "Two\nlines",
    "Old\rline end",
    "Windows\r\nline end",
    "Long. " * 3_000,
)
NUMBER_TEXTS = (
    "4.0",
    "3.5",
    " 7 ",
    "95k",
    "5,000",
    "-2",
    "+1e3",
    ".5",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    "1d",
)
ID_TEXTS = ("", "x7", " 7", "7.0", "-7", "007", "٧", "1" * 19, "NULL")


class _EdgeCaseGenerator(random.Random):
    def rarely(self, probability: float = 0.1) -> bool:
        return self.random() < probability

    def text(self, values, required: bool = False) -> str | None:
        value = self.choice(values)
        if self.rarely(0.07):
            return self.choice(BLANKS[1:] if required else BLANKS)
        if self.rarely(0.07):
            return self.choice(
                (self.choice(PADDING) + value, value + self.choice(PADDING))
            )
        return value.upper() if self.rarely(0.04) else value

    def notable_day(self) -> datetime:
        return datetime.fromisoformat(self.choice(BOUNDARY_DATES))

    def moment(self) -> datetime:
        offset = timedelta(
            days=self.randint(-7, 7), seconds=self.choice((0, 0, 1, 9_000, 86_399))
        )
        return self.notable_day() + offset

    def time_text(self, timestamp: datetime) -> str | None:
        if self.rarely():
            return self.choice(UNREADABLE_TIMES)
        return timestamp.isoformat(self.choice("TTT ")).removesuffix(" 00:00:00")

    def candidate_id(self) -> int:
        return (
            HOT_CANDIDATE_ID
            if self.rarely(1 / 3)
            else self.randint(10, N_CANDIDATES + 20)
        )

    def job_roles(self, key: int) -> dict:
        return {
            "role_id": key,
            "role_name": self.text((*ROLES[:2], "Unwanted"), required=True),
            "hiring_manager": self.text(OWNERS),
            "priority": self.text(("High", "Low")),
            "open_date": self.time_text(self.notable_day()),
            "target_close_date": self.time_text(self.moment()),
            "headcount": self.choice((None, -1, 0, 1, 3)),
            "status": self.text(("Open", "Hold", "Closed")),
        }

    def candidates(self, key: int) -> dict:
        return {
            "candidate_id": key,
            "full_name": self.text(NAMES, required=True),
            "target_role": self.text(ROLES),
            "current_company": self.text(COMPANIES),
            "location": self.text(LOCATIONS),
            "years_experience": self.choice((None, -1, 0, 3, 8, 2019)),
            "source_channel": self.text(("Agency", "Staff Tip")),
            "skills_text": self.text(
                (",".join(self.choices(SKILLS, k=self.randint(0, 8))),)
            ),
            "compensation_expectation": self.choice(
                (None, -1, 0, 60_000, 90_000, 131_072, 9_999_999)
            ),
            "current_stage": self.text(STAGES.active[:2]),
            "owner": self.text(OWNERS[:2]),
            "applied_at": self.time_text(self.moment()),
        }

    def stage_events(self, key: int) -> dict:
        entered = self.moment()
        exited = self.time_text(entered + timedelta(seconds=self.choice(STAY_SECONDS)))
        return {
            "event_id": key,
            "candidate_id": self.candidate_id(),
            "stage_name": self.text(
                (*STAGES.valid, *STAGES.valid, STAGES.invalid_mark, "Onsite"),
                required=True,
            ),
            "entered_stage_at": self.time_text(entered),
            "exited_stage_at": self.choice((None, "")) if self.rarely(0.25) else exited,
            "outcome": self.text(STAGES.terminal),
            "owner": self.text(OWNERS),
        }

    def scorecards(self, key: int) -> dict:
        return {
            "scorecard_id": key,
            "candidate_id": self.candidate_id() // 3 * 3 + 1,
            "interviewer_name": self.text(NAMES[:4]),
            "interview_stage": self.text(("Panel", "Hiring Manager")),
            "competency": self.text((*COMPETENCIES, "Humour")),
            "score": self.choice((None, 0, 6)) if self.rarely() else self.randint(1, 5),
            "notes": self.text(NOTES if self.rarely() else NOTES[:-1]),
            "submitted_at": self.time_text(self.moment()),
        }

    def market_map(self, _: int) -> dict:
        return {
            "company": self.text(COMPANIES[:2]),
            "role_family": self.text(("Data", "Operations")),
            "location": self.text((*LOCATIONS, "Nowhere")),
            "est_comp_low": self.choice((None, 0, 60_000, 90_000)),
            "est_comp_high": self.choice((None, 60_000, 90_000, 131_072)),
            "hiring_signal": self.text(("High", "Low")),
            "notes": self.text(NOTES[:-1]),
        }

    def feed(self, make_row, keys: range, nullable: tuple[str, ...]) -> list[dict]:
        messages = []
        for message_id in range(300):
            changed_at = datetime(2026, 4, 1, tzinfo=UTC) + timedelta(
                hours=6 * self.randint(0, 40)
            )
            row = make_row(keys[0] if self.rarely(1 / 3) else self.choice(keys))
            row |= {name: None for name in nullable if self.rarely(0.04)}
            envelope = {
                "message_id": message_id,
                "changed_at": changed_at
                + timedelta(microseconds=self.choice((0, 0, 0, -1))),
                "received_at": changed_at
                + timedelta(seconds=self.choice((1, 3_600, 3_601, 500_000))),
                "is_deleted": self.rarely(0.2),
            }
            messages += [envelope | row] * (2 if self.rarely() else 1)
        return messages

    def csv_records(self, table: Table) -> list[dict]:
        headers = (
            table.columns,
            sorted(table.columns),
            [*table.columns[:-1], "export_tag"],
        )
        records = []
        for _ in range(120):
            header = self.choice(headers)
            row = getattr(self, table.name)(
                HOT_CANDIDATE_ID if self.rarely(0.2) else self.randint(1, N_CANDIDATES)
            )
            for name, value in row.items():
                if isinstance(value, int) and self.rarely(
                    0.1 if name in table.id_columns else 0.5
                ):
                    row[name] = self.choice(
                        ID_TEXTS if name in table.id_columns else NUMBER_TEXTS
                    )
            record = {
                "table_name": "archive" if self.rarely(0.02) else table.name,
                "file_name": f"{table.name}_{headers.index(header)}.csv",
                "header_line": ",".join(header),
                "record_line": self.record_line(
                    [row.get(name, "N/A" if self.rarely() else "x") for name in header]
                ),
            }
            records.append(record)
        return records

    def record_line(self, values: list) -> str:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=csv.QUOTE_ALL if self.rarely() else csv.QUOTE_MINIMAL
        ).writerow(values)
        line = buffer.getvalue().removesuffix("\r\n")
        offset = self.randrange(len(line))
        malformed_lines = (
            line[:offset],
            line + ",",
            line + ",surplus",
            f'{line[:offset]}"{line[offset:]}',
            '"' + line,
            "",
        )
        return self.choice(malformed_lines) if self.rarely(0.2) else line


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    sizes = {
        "job_roles": 30,
        "candidates": N_CANDIDATES,
        "stage_events": 2_000,
        "scorecards": 1_200,
        "market_map": 60,
    }
    tables = {
        name: [getattr(generator, name)(key) for key in range(1, size + 1)]
        for name, size in sizes.items()
    }
    tables["market_map"] += [*tables["market_map"][:5], {}]
    tables["candidate_feed"] = generator.feed(
        generator.candidates, range(200, 250), ("candidate_id", "full_name")
    )
    tables["event_feed"] = generator.feed(
        generator.stage_events,
        range(1_940, 2_060),
        ("event_id", "candidate_id", "stage_name"),
    )
    tables["csv_records"] = [
        record for table in STORED_TABLES for record in generator.csv_records(table)
    ]
    for rows in tables.values():
        generator.shuffle(rows)
    return tables
