"""Small source tables with a high proportion of edge cases.

All values are synthetic, and many are deliberately malformed. Keys are drawn from small pools to
force collisions, and the data is skewed: one provider and one service line hold about a third of
the rows.
"""

import random
from datetime import date, datetime, timedelta

NPIS = [str(1_000_000_000 + number) for number in range(90)]
EDGE_CASE_NPIS = [
    *[None] * 8,
    *[
        "",
        " ",
        "n/a",
        "1000000001.0",
        "1000000002.0 ",
        "100 000 0003",
        "100.000.0004",
        "-0",
        "+7",
    ],
    *[
        "001000000005",
        "10000-00006",
        "1000000007\t",
        "1000000008\n",
        "1e9",
        "١٢٣",
        "-1000000001",
    ],
    *["9" * 38, "9" * 39, "0" * 40 + "12", "."],
]
SALARIES = [
    *[
        None,
        "",
        "TBD",
        "$0",
        "-$50,000",
        "$-1.5",
        "($9,000)",
        "1e5",
        " $88,000.50 ",
        "\t5",
        "+.5",
    ],
    *["$1,000,000,000,000", "999999999999.5", "7.", "$ 12", "1 2"],
]
NAMES = [
    None,
    "",
    "  ",
    "ÅS, ØRN",
    "ås, ørn",
    "DOE, JO\t",
    "DOE, JO\xa0",
    "o'neil-ray (locum) x",
]
SERVICE_LINES = [
    None,
    "",
    " Family ",
    "family",
    "Oncology",
    "Émergency",
    "Zoo",
    "Solo",
    "😀",
    "Ａ",
]
TITLES = [
    None,
    "",
    "Physician",
    " physician asst",
    "Admin Manager",
    "manager",
    "Director",
    "RN",
]
WORKER_TYPES = [None, "employee ", "Contingent Worker", "contingent_worker"]
BIRTH_DATES = [
    None,
    "1900-01-01",
    "2004-02-29",
    "1958-07-01",
    "1983-03-01",
    "2015-05-05",
    "2120-01-01",
]
VISIT_TYPES = [
    None,
    "",
    "New Patient",
    " procedure",
    "TELEHEALTH ",
    "Télésanté",
    "Office",
]
STATUSES = [None, "", "Cancelled", "No-Show", " no-show", "Pending", "Completed\t"]
AMOUNTS = [None, "0", "-1.25", "0.01", "0.5", "1", "1.33", "2.25", "8"]
EXPORT_LINES = [
    *[None, "", ",,,,,,,,,", ",,,,,,,,", ",,,,,,,,,,", '"","","","","","","","","",""'],
    'V1,M1,"DOE, ""JO""",1000000001,2023-04-17,Clinic,Follow-up,Completed,1.005,-2.675',
    'V1,M1,"DOE, JO" ,1,2023-04-17,Clinic,Follow-up,Completed,1,2',
    'V1,M1,DOE "JO",1,2023-04-17,Clinic,Follow-up,Completed,1,2',
    'V1,M1,"DOE, JO,1,2023-04-17,Clinic,Follow-up,Completed,1,2',
    '#V1, M1 ,"two\nlines",\\N," 04/17/2023 ","""",",", ," 3 ",  ',
    *[
        f"V2,M2,Å,1,{day},Clinic,Procedure,Completed,{amount},5"
        for day in [
            *[
                "17-apr-2023",
                "29-FEB-2024",
                "29-Feb-2023",
                "17-April-2023",
                "17-Xyz-2023",
                " ",
            ],
            *[
                "2023-4-17",
                "2023-02-30",
                "13/01/2023",
                "0000-01-01",
                "1582-10-10",
                "2023-04-17\t",
            ],
        ]
        for amount in ["+1.", "1e2", "9999999999.994", "9999999999.995", "NaN", ""]
    ],
]


def make_edge_case_tables(seed):
    """Generate the rows of every source table, keyed by table name."""
    rng = random.Random(seed)

    def biased_choice(default, alternatives, probability):
        return default if rng.random() < probability else rng.choice(alternatives)

    def make_date():
        typical_date = date(2022, 1, 1) + timedelta(rng.randrange(1100))
        edge_cases = [
            None,
            date(2021, 12, 30),
            date(2021, 12, 31),
            date(2025, 1, 1),
            date(2012, 2, 29),
        ]
        return biased_choice(typical_date, edge_cases, 0.94)

    def make_employee():
        return {
            "employee_id": biased_choice(
                f"E{rng.randrange(150)}", [None, "", " E1", "É", "E0"], 0.85
            ),
            "full_name": biased_choice(" Jo Doe", NAMES, 0.7),
            "npi": biased_choice(
                rng.choice(NPIS), [*EDGE_CASE_NPIS, *[NPIS[0]] * 9, "7", "0"], 0.7
            ),
            "job_title": rng.choice(TITLES),
            "worker_type": rng.choice(WORKER_TYPES),
            "department": biased_choice("Family", SERVICE_LINES, 0.5),
            "cost_center": rng.choice([None, " CC", "CC"]),
            "fte": biased_choice(
                "1", [None, "0", "-0.5", "0.5", "0.6", "0.8", "2", "2.5"], 0.4
            ),
            "annual_salary": biased_choice(
                f"${rng.randrange(1, 9) * 25_025:,}", SALARIES, 0.75
            ),
            "hire_date": rng.choice(
                [None, "2020-02-29", "2024-09-30", "2024-10-01", "2025-01-01"]
            ),
            "termination_date": biased_choice(
                None, ["2019-01-01", "2020-02-29", "2030-01-01"], 0.8
            ),
            "location": rng.choice([None, "Main ", "Main"]),
            "last_updated": biased_choice(
                make_date(), [None, "2024-12-31", "2024-12-31", "2023-06-15"], 0.5
            ),
        }

    def make_encounter():
        provider = biased_choice(0, range(80), 0.33)
        status = biased_choice("Completed", STATUSES, 0.7)
        return {
            "encounter_id": biased_choice(
                f"V{rng.randrange(4000)}", [None, "", "V0", "V0", " V1"], 0.85
            ),
            "patient_mrn": biased_choice(
                f"M{rng.randrange(400)}", [None, "", "M0", "M0"], 0.85
            ),
            "provider_name": biased_choice(
                f" PROVIDER {provider}", [*NAMES, "PROVIDER 7 X"], 0.9
            ),
            "provider_npi": biased_choice(
                NPIS[provider], EDGE_CASE_NPIS, 0.8 if provider < 70 else 0.2
            ),
            "encounter_date": make_date(),
            "department": biased_choice("Family", SERVICE_LINES, 0.6),
            "visit_type": biased_choice("Follow-up", VISIT_TYPES, 0.7),
            "encounter_status": (
                rng.choice(STATUSES) if provider in (20, 21, 22) else status
            ),
            "wrvu": None if provider in (10, 11) else rng.choice(AMOUNTS),
            "charge_amount": biased_choice(
                rng.choice(AMOUNTS), ["9999999999.99"], 0.99
            ),
        }

    def make_duplicates(rows, make_row, key_cols, count):
        """Return exact duplicates of sampled rows and same-key variants with some new values."""
        variants = [
            {
                c: row[c] if c in key_cols or rng.random() < 0.7 else v
                for c, v in make_row().items()
            }
            for row in rng.choices(rows, k=count)
        ]
        return [*variants, *rng.choices(rows, k=count // 2)]

    def make_loads(rows):
        ids = rng.sample(range(10 * len(rows)), len(rows))
        load_times = [
            datetime(2025, 1, 1, 2) + timedelta(hours=22 * step)
            for step in range(-1, 5)
        ]
        loads = [
            {"load_row_id": row_id, "received_at": rng.choice(load_times)} | row
            for row_id, row in zip(ids, rows)
        ]
        loads += rng.choices(loads, k=len(loads) // 5)
        return rng.sample(loads, len(loads))

    visit_key = ("encounter_id", "patient_mrn", "encounter_date")
    version_key = ("employee_id", "last_updated")
    employees = [make_employee() for _ in range(260)]
    new_hires = [make_employee() for _ in range(60)]
    visits = [make_encounter() for _ in range(2500)]
    new_visits = [make_encounter() for _ in range(150)]
    return {
        "raw_employees": employees
        + make_duplicates(employees, make_employee, version_key, 60),
        "raw_encounters": visits
        + make_duplicates(visits, make_encounter, visit_key, 400),
        "employee_loads": make_loads(
            new_hires + make_duplicates(employees, make_employee, version_key, 30)
        ),
        "encounter_loads": make_loads(
            new_visits
            + make_duplicates(visits[:150] + new_visits, make_encounter, visit_key, 200)
        ),
        "encounter_exports": [
            (number, f"visits_{number % 2}.csv", number // 2 + 1, text)
            for number, text in enumerate(["a header", None, *EXPORT_LINES])
        ],
        "patients": [
            (
                mrn,
                rng.choice(BIRTH_DATES),
                rng.choice([None, "", "F", " m"]),
                rng.choice([None, " ", "Commercial", "SELF-PAY "]),
            )
            for mrn in ["", *[f"M{number}" for number in range(0, 450, 2)]]
        ],
    }
