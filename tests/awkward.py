"""Generators for synthetic edge-case readings and deliberately corrupted dump files that still fit the schemas.

The data has skewed keys, names that differ only in case or whitespace, timestamps on day and quarter boundaries,
ids out of arrival order, exact duplicate rows, and frequent nulls in nullable columns.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta

from tests.building import (
    BANNER,
    QUOTA_HEADER,
    make_account_report,
    make_job_entry,
    make_quota_table,
    make_scan_entry,
    make_snapshot,
)

PROJECTS = ["hub01", "Hub01", "ocean", "p 1", "", "ｐ", "𝓅"]
USERS = ["svc", "svc_flow", "Svc", "ann", "ann ", "7", "", "ｚ", "𝓏"]
FULL_NAMES = [None, "", "Vel Osk", " Vel Osk", "Åsa"]
QUEUES = ["standard", "Standard", ""]
SYSTEMS = ["hpc1", "global"]
STORAGE_POINTS = ["scratch", "gdata1", "tape"]
FLOAT_VALUES = [None, 0.0, 0.0, 1.5, 8.0, -4.0, 4096.0]
INTEGER_VALUES = [0, 0, 600, 1024, 1025, 2049, 10**15, 10**15 + 10**5]

BOUNDARY_TIMES = map(
    datetime.fromisoformat,
    ["2023-10-01", "2024-01-01", "2024-02-15", "2024-04-01", "2024-05-16"],
)
BOUNDARY_OFFSETS = [
    timedelta(days=days, seconds=seconds)
    for days in (-30, -1, 0, 2)
    for seconds in (-1, 0, 9000)
]
TIMES = [
    boundary + offset for boundary in BOUNDARY_TIMES for offset in BOUNDARY_OFFSETS
] + [datetime(2001, 1, 1)]
DATES = sorted({time.date() for time in TIMES})


def generate_edge_case_readings(seed: int, n_rows: int = 600) -> dict[str, list[dict]]:
    """Generate rows for the reading, job record, user and group tables, keyed by table name."""
    rng = random.Random(seed)

    def skewed_choice(values: list) -> object:
        """Pick a random value, favouring the first entries of short lists to create key skew."""
        weights = (
            [1 / (n + 1) for n in range(len(values))] if len(values) < 10 else None
        )
        return rng.choices(values, weights)[0]

    def generate_rows(
        id_column: str = "reading_id", **column_values: list
    ) -> list[dict]:
        column_values = {"project": PROJECTS, "received_at": TIMES, **column_values}
        unique_rows = [
            {
                id_column: row_id,
                **{
                    name: skewed_choice(values)
                    for name, values in column_values.items()
                },
            }
            for row_id in rng.sample(range(-n_rows, n_rows), n_rows)
        ]
        return unique_rows + rng.choices(unique_rows, k=n_rows // 5)

    compute_columns = dict.fromkeys(
        ("usage_cpu", "usage_wall", "usage_su"), FLOAT_VALUES
    )
    storage_columns = {
        "system": SYSTEMS,
        "storagepoint": STORAGE_POINTS,
        "size": INTEGER_VALUES,
        "inodes": INTEGER_VALUES,
    }
    aliases = [
        ["weather", "weather", None],
        ["ocean", "genomics"],
        None,
        [],
        ["Ocean", ""],
    ]
    # A storage point where one user's folders rarely change size, but are occasionally missing from a scan.
    idle_rows = [
        {
            "storagepoint": "idle",
            "folder": str(folder),
            "scandate": day,
            "size": skewed_choice([5] * 40 + [0, 6]),
        }
        for folder in range(8)
        for day in DATES
        if rng.random() > 0.02
    ]
    return {
        "usage_readings": generate_rows(
            username=USERS,
            fullname=FULL_NAMES,
            usage_date=DATES,
            efficiency=FLOAT_VALUES,
            **compute_columns,
        ),
        "scheme_readings": generate_rows(
            system=SYSTEMS,
            scheme=["Merit", "merit"],
            usage_date=DATES,
            allocation=FLOAT_VALUES,
            balance=FLOAT_VALUES,
            reserved=[None, "2.86KSU", " 1 msu ", "3SU", "1KB", "", "-1"],
        ),
        "queue_readings": generate_rows(
            system=SYSTEMS,
            queue=QUEUES,
            weight=[None] * 150 + [0.0, -1.0, 2.0],
            usage_date=DATES,
            **compute_columns,
        ),
        "quota_readings": generate_rows(
            ts=TIMES,
            size_quota=INTEGER_VALUES,
            inodes_quota=INTEGER_VALUES,
            size_limit=[None, "1.28TiB", "5ib", "2 E", "1e3", "1Ki"],
            inodes_limit=[None, "932K", "1Y", "1KB"],
            **storage_columns,
        ),
        "storage_readings": generate_rows(
            username=USERS, folder=["a", "A", "1"], scandate=DATES, **storage_columns
        )
        + idle_rows,
        "job_records": generate_rows(
            "record_id",
            jobid=["", "1", "01", "1.a"] * 20 + [str(number) for number in range(150)],
            queue=QUEUES,
            username=USERS,
            status=["F", "Q", "R", "X", "M", "f", ""],
            exe=[None, "", "/bin/a", "/bin/A"],
            stime=TIMES + [None] * 15,
            maxwalltime=[0, 60],
            ncpus=[2, 3, None, 0, -1, 128, 1025, 2**31 - 1],
            exitstatus=[0, None, -29],
            **dict.fromkeys(("ctime", "qtime", "mtime"), TIMES),
            **dict.fromkeys(
                ("maxmem", "walltime", "mem", "cputime"), [7, None, 0, 3600, 2**62]
            ),
        ),
        "host_users": [
            {"username": name, "uid": 7, "fullname": rng.choice(FULL_NAMES)}
            for name in USERS[::2]
        ],
        "host_groups": [
            {"group_name": name, "aliases": names}
            for name, names in zip(PROJECTS, aliases, strict=False)
        ],
    }


def generate_edge_case_dumps(seed: int, n_files: int = 80) -> dict[str, list[dict]]:
    """Generate rows for the four dump tables, with truncated files, dropped or duplicated lines and missing fields."""
    rng = random.Random(seed)
    choice = rng.choice

    def corrupt_fields(value: object) -> object:
        if rng.random() < 0.02:
            return None
        if isinstance(value, dict):
            return {
                name: corrupt_fields(field_value)
                for name, field_value in value.items()
                if rng.random() > 0.02
            }
        return value

    def generate_log(generate_block: Callable[[], str]) -> str:
        lines = "".join(
            make_snapshot(choice(TIMES), generate_block()) for _ in range(4)
        ).split("\n")
        corrupted_lines = [
            out
            for line in lines
            for out in choice(
                [[line]] * 40 + [[], [line, line], [BANNER], [QUOTA_HEADER], [" "]]
            )
        ]
        return choice(["\n", "\r\n"]).join(corrupted_lines)

    def generate_report() -> str:
        users = {name: choice(FLOAT_VALUES) for name in rng.sample(USERS, 2)}
        report_json = make_account_report(
            choice(PROJECTS[:3]),
            choice(FLOAT_VALUES[1:]),
            choice(FLOAT_VALUES),
            **users,
        )
        return json.dumps(
            corrupt_fields(json.loads(report_json)), ensure_ascii=choice([True, False])
        )

    def generate_quota_row() -> str:
        values = [
            str(choice(INTEGER_VALUES * 5 + ["?", "1.5", 2**63])) for _ in range(6)
        ]
        return choice([" ", "\t"]).join(
            [
                choice(["fs0", " p1"]),
                choice(STORAGE_POINTS),
                *values,
                choice(["", "over quota"]),
            ]
        )

    def generate_scan() -> str:
        times = [
            time.isoformat() + offset
            for time in TIMES[:20]
            for offset in ("", ".5+10:00")
        ] + ["soon"]
        entries = [
            make_scan_entry(
                project=choice(PROJECTS),
                uid=choice([7, 8]),
                gid=choice([1, 2]),
                scan_time=choice(times),
            )
        ]
        return json.dumps(
            [corrupt_fields(entry) for entry in entries * choice([0, 1, 3])],
            indent=choice([None, 1]),
        )

    def generate_job() -> dict:
        times = {name: choice(TIMES).ctime() for name in ("ctime", "mtime", "stime")}
        used = {
            "walltime": choice(["0:0:0", "100:00:61", "--"]),
            "mem": choice(["1.5gb", " 7 ", "9eb"]),
            "cput": "1:2:3",
        }
        requested = {"walltime": "1:00:00", "jobprio": "0", "ncpus": choice([0, 4])}
        return make_job_entry(
            **times,
            resources_used=used,
            Resource_List=requested,
            executable="<a>é<</a>",
            argument_list="<b",
        )

    def generate_job_dump() -> str:
        jobs = {
            key: corrupt_fields(generate_job())
            for key in rng.sample(["1", "1.a", "1.b", "2[1].a", "", "_default"], 3)
        }
        return json.dumps(choice([jobs, {"timestamp": 1, "Jobs": jobs}]))

    def generate_files(
        generate_content: Callable[[], str], suffixes: list[str]
    ) -> list[dict]:
        texts = [generate_content() for _ in range(n_files)]
        corrupted_texts = [
            choice(
                [text] * 6 + [text[: rng.randrange(len(text))], text[:-1], "", texts[0]]
            )
            for text in texts
        ]
        return [
            {
                "file_name": f"{choice(['t:'] * 20 + ['_', 'é'])}{n}{choice(suffixes)}",
                "content": text,
                "received_at": received_at,
            }
            for n, (text, received_at) in enumerate(
                zip(corrupted_texts, rng.choices(TIMES, k=n_files), strict=True)
            )
        ]

    return {
        "account_logs": generate_files(
            lambda: generate_log(lambda: f"{generate_report()}\n{generate_report()}"),
            [".log"],
        ),
        "quota_logs": generate_files(
            lambda: generate_log(
                lambda: make_quota_table(
                    generate_quota_row(), generate_quota_row(), generate_quota_row()
                )
            ),
            [".log"],
        ),
        "scan_files": generate_files(
            generate_scan,
            [".p.scratch.json", ".p.gdata1.json"] * 3 + [".p.home.json", ".json"],
        ),
        "job_dumps": generate_files(generate_job_dump, [".json"]),
    }
