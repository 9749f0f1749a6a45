"""Small input tables sampled from short lists of edge-case values so that collisions are common.

All data is synthetic, and much of it is intentionally malformed.
"""

import random
from datetime import date, datetime, timedelta
from xml.sax.saxutils import escape

from slotsync.schema import RECORD_SCHEMA, SOURCE_ELEMENTS, SOURCE_FIELDS, TIME_COLUMNS
from slotsync.settings import RESPONSES_RUN_SETTINGS
from tests.rows import at

BLANKS = [None, "", " ", " \t"]
NOTE = 'pasted "note", with\nline breaks,\r\na \\ and <tags> & more\r'
TEXTS = {
    "confirmation_status": [
        *["Check-Out", "Cancelled", "No-Show"] * 3,
        *[
            "Scheduled",
            "Confirmed",
            "Deleted",
            "deleted",
            " check - OUT\n",
            "Double",
            "Half",
            "Huge",
        ],
    ],
    "location_name": ["North", "North", "north", " North ", "Sü´d", "None"],
    "patient_id": ["100001"] * 5
    + [
        "10",
        "010",
        "10.0",
        " 11 ",
        "0",
        "000",
        "-5",
        "x",
        "1.50",
        "12",
    ],
    "patient_full_name": [
        "o'neil  mcX",
        " josé ßeta",
        "ÉVA élan",
        "Ann Lee",
        "ゾ ab",
        "Иван ПЁТР",
    ],
    "patient_case_id": ["500", "500.00", "501", "502", "9" * 45 + ".0", "None"],
    "patient_case_name": [
        "Acme",
        "acme ",
        "Acmee",
        "Ácme",
        "-",
        " - ",
        "Selfpay",
        "Bo",
        "Zenith Plan",
    ],
    "payer_scenario": [
        "Insurance",
        "Insurance",
        "self pay",
        "Himself",
        "uninsured/self-funded",
    ],
    "appointment_reason": [
        "Intake",
        "Intake",
        "intake",
        "2ND opinion",
        "Follow Up",
        "Gap",
        NOTE,
    ],
    "provider": ["Dr. Who", "Dr. Who", "Dr. Who", "dr. who", "D´Arcy, NP", "None"],
    "service": ["Consult", "Control", "consult"],
    "week_date": ["12/13-12/19/24", "12/06-12/12/24", "12/13-12/19/24\n", "50"],
    "month_date": ["12/24", "11/24", "2024-12-01"],
    "creation_week_date": ["12/06-12/12/24", "11/29-12/05/24"],
    "case_name_id": ["100", "100.0", "999", "None"],
}
NUMBERS = [
    "0",
    "1",
    "1.0",
    " 12 ",
    "2",
    "-1",
    "0.5",
    "-0.9",
    "13",
    "1e1",
    "+1",
    "3000000000",
]
INVALID_NUMBERS = ["yes", "1,5", "NaN", "10d", ".5", "1.", "0x1", "Infinity"]
INVALID_TIMESTAMPS = [
    "TBD",
    "13/5/2024",
    "2/30/2024",
    "2024-12-16 24:00",
    "2024-1-5",
    "12/16/2024 13:00:00 PM",
]
TIMESTAMPS = [
    at(timestamp)
    for timestamp in (
        *(
            "2024-03-10 02:30",
            "2024-05-09 09:00",
            "2024-07-09 09:00",
            "2024-09-16 09:00",
        ),
        *(
            "2024-09-17 09:00",
            "2024-11-03 01:30",
            "2024-11-16",
            "2024-11-24",
            "2024-12-06",
        ),
        *(
            "2024-12-10 12:00",
            "2024-12-13",
            "2024-12-16 06:00",
            "2024-12-17",
            "2024-12-20",
        ),
        *("2024-12-30 09:00", "2025-02-16", "2025-02-28"),
    )
]
RUNS = [
    ("2024-12-16 18:00", "2024-12-16 19:00", "complete", 120),
    ("2024-12-19 00:00", "2024-12-19 01:00", "complete", 120),
    ("2024-12-20 12:00", "2024-12-20 13:00", "failed", 40),
    ("2024-12-22 00:00", "2024-12-27 19:00", "complete", 100),
    ("2024-12-23 06:00", "2024-12-28 09:00", "complete", 120),
    ("2024-12-26 00:00", "2024-12-26 01:00", "complete", 0),
    ("2024-12-31 06:00", "2024-12-27 19:00", "complete", 120),
]
INVALID_BODIES = [
    None,
    "",
    " \n",
    "timed out",
    "<Fault/>",
    "<Response><Appointments>",
    "<Response/>x",
]


def generate_messy_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    base_records = [rng.record(str(i)) for i in range(1, 161)]
    snapshots = rng.snapshots(base_records[20:130])
    return {
        "appt_target": [rng.edited(record) for record in base_records[:140]]
        + [rng.record(edge_case_id) for edge_case_id in ("", " 7", "007", "É")]
        + [rng.rebooking(f"r{i}") for i in range(30)],
        "appt_staging": [
            rng.edited(rng.choice(base_records[90:])) | {"load_seq": 3 * i - 50}
            for i in range(150)
        ],
        "appt_mirror": [
            rng.cells(rng.choice(base_records[:145]), RECORD_SCHEMA)
            | {"row_num": 2 * i, "stray": rng.choice([None, "", NOTE])}
            for i in range(1, 260)
        ]
        + [{"row_num": 1}],
        "appt_extract": [
            rng.cells(rng.choice(base_records[60:]), SOURCE_FIELDS)
            | {"slice_date": rng.choice(RESPONSES_RUN_SETTINGS.slice_dates)}
            for _ in range(220)
        ],
        "appt_snapshots": snapshots + rng.sample(snapshots, 60),
        "sync_runs": [
            (at(run_at), at(landed_at), outcome)
            for run_at, landed_at, outcome, _ in RUNS
        ]
        + [(at("2024-12-21"), at("2024-12-21 01:00"), "complete")],
        "api_responses": rng.responses(base_records[60:]),
        "master_catalog": [
            (2, "Intake", "Old", "Double", "2"),
            (3, "Intake", "Consult", "Half", "0.5"),
            (4, "Intake", "Old", "Double", "2"),
            (5, "follow up ", "Control", "Check-out", None),
            (6, "Gap", "", "Scheduled", "yes"),
            (7, "", "Nothing", "", "1"),
            (8, None, "Nothing", None, "1"),
            (9, "2Nd Opinion", "Control", "Huge", "3e10"),
            (10, "FOLLOW UP", "Control", "Deleted", "1.0"),
            (11, None, None, "Confirmed", "-1"),
        ],
        "patients": [
            (2, "10", "Acme"),
            (3, "010.0", "Zenith plan "),
            (4, "11", "-"),
            (5, "x", "Acme"),
            (6, None, "Acme"),
            (7, "0", "Bo"),
            (8, "100001", "Acme"),
            (9, " 100001", ""),
        ],
        "insurers": [
            (2, "Acme", "1"),
            (3, "Acme", "100.0"),
            (4, "Selfpay", " 999"),
            (5, " zenith plan", "Z 1"),
            (6, "", "5"),
            (7, None, "6"),
            (8, "Bo", ""),
            (9, "Acne", None),
        ],
    }


class _RandomDataGenerator(random.Random):
    def value(self, name: str) -> object:
        dtype = RECORD_SCHEMA[name]
        if self.random() < 0.12:
            return self.choice(BLANKS) if dtype == "string" else None
        if dtype == "timestamp_ntz":
            seconds = self.choice([0, 0, 0, 0, 1, -1, 1800, 3600, 0.25])
            return self.choice(TIMESTAMPS) + timedelta(seconds=seconds)
        choices = {
            "int": [0, 1, 1, 1, 2, 12],
            "double": [0.0, 0.5, 0.5000004, 0.51, 1 / 3, -1.0],
            "date": [date(2024, 12, 16), date(2024, 11, 16)],
        }
        return self.choice(TEXTS.get(name) or choices[dtype])

    def record(self, appt_id: str) -> dict:
        record = {"appt_id": appt_id} | {
            name: self.value(name) for name in list(RECORD_SCHEMA)[1:]
        }
        if record["start_date"] and self.random() < 0.7:
            record["end_date"] = record["start_date"] + timedelta(
                minutes=self.choice([0, 30, 60])
            )
        return record

    def rebooking(self, appt_id: str) -> dict:
        def sample_weekly_timestamp() -> datetime:
            return at("2024-10-01") + timedelta(
                weeks=self.randrange(7), seconds=self.randrange(2)
            )

        slot_fields = {"provider": "Dr. Who", "start_date": at("2024-12-20")}
        patient_fields = {"patient_id": "12", "appointment_reason": "Intake"}
        timestamps = {
            "created_date": sample_weekly_timestamp(),
            "last_modified_date": sample_weekly_timestamp(),
        }
        return self.record(appt_id) | slot_fields | patient_fields | timestamps

    def edited(self, record: dict) -> dict:
        columns = self.sample(list(RECORD_SCHEMA)[1:], self.choice([0, 0, 1, 1, 3]))
        return record | {name: self.value(name) for name in columns}

    def time_text(self, ts: datetime) -> str:
        us_date = f"{ts.month}/{ts.day}/{ts.year}"
        return self.choice(
            [
                f"{ts}",
                f"{ts:%m/%d/%Y %H:%M:%S}",
                f" {ts.isoformat()}Z ",
                f"{ts.isoformat()}-06:00",
                f"{us_date} {ts.hour % 12 or 12}:{ts:%M:%S} {'AP'[ts.hour // 12]}M",
                self.choice(
                    [us_date, f"{ts:%Y-%m-%d %H:%M}", f"´{ts}", *INVALID_TIMESTAMPS]
                ),
            ]
        )

    def cells(self, record: dict, columns) -> dict:
        cells = {
            name: value
            for name, value in self.edited(record).items()
            if name in columns
        }
        for name, value in cells.items():
            if value is not None and name in TIME_COLUMNS:
                cells[name] = self.time_text(value)
            elif value is not None and RECORD_SCHEMA[name] != "string":
                cells[name] = self.choice([str(value)] * 30 + NUMBERS + INVALID_NUMBERS)
        id_formats = ["{}"] * 12 + ["{}.0", " {}.00\t", "0{}", "{}´", "", " "]
        return cells | {"appt_id": self.choice(id_formats).format(record["appt_id"])}

    def snapshots(self, records: list[dict]) -> list[dict]:
        row_counts = {at(run_at): count for run_at, _, _, count in RUNS} | {
            at("2025-01-01"): 15
        }
        rows = [
            self.cells(self.choice(records), SOURCE_FIELDS) | {"run_at": run_at}
            for run_at, count in row_counts.items()
            for _ in range(count)
        ]
        rows.append({"run_at": at("2024-12-21"), "appt_id": " "})
        for i, row in enumerate(rows):
            row["fetch_seq"] = i
            row["fetched_at"] = row["run_at"] + timedelta(
                seconds=self.choice([0, 599.5, 600, 1300])
            )
            row["slice_date"] = self.choice([date(2024, 11, 16), date(2024, 11, 30)])
        return rows

    def responses(self, records: list[dict]) -> list[dict]:
        rows = []
        for request_id, day in enumerate(
            [*RESPONSES_RUN_SETTINGS.slice_dates * 2, date(2024, 11, 17)]
        ):
            bodies = [self.body(records) for _ in range(self.choice([1, 1, 2]))]
            bodies += self.sample(INVALID_BODIES, self.choice([0, 1]))
            rows += [
                {"request_id": request_id, "slice_date": day, "body": body}
                for body in bodies
            ]
        rows.append(
            {"request_id": 99, "slice_date": date(2024, 11, 18), "body": "<Fault/>"}
        )
        self.shuffle(rows)
        return [row | {"received_at": at("2024-12-16 12:05")} for row in rows]

    def body(self, records: list[dict]) -> str:
        def make_appointment_xml() -> str:
            cells = self.cells(self.choice(records), SOURCE_FIELDS)
            elements = (
                f"<{element}>{escape(cells[name])}</{element}>"
                for name, element in SOURCE_ELEMENTS.items()
                if cells[name] is not None
            )
            return f"<AppointmentData>{''.join(elements)}<Extra>1</Extra></AppointmentData>"

        appointments = "".join(
            make_appointment_xml() for _ in range(self.choice([0, 1, 6, 12]))
        )
        return f"<Response><Appointments>{appointments}</Appointments></Response>"
