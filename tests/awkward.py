"""Generate a complete landing area of synthetic edge-case rows, some deliberately malformed.

Every column is sampled from a short list, so duplicate keys, tied timestamps and boundary values
occur far more often than in real feeds.
"""

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

from optledger.sources import feeds, tables
from tests.samples import parse_datetime, land

TIMESTAMPS = [
    "2025-06-01",
    "2025-12-31 23:59:59.999999",
    "2026-01-01",
    "2026-01-01 00:00:01",
    "2026-03-08 02:30:00",  # Falls in the DST gap in some time zones
    "2026-03-30",
    "2026-03-31",
    "2026-04-01",
    "2026-05-15 12:00:00.250000",
    "2026-06-29",
    "2026-06-30",
    "2026-06-30 23:00:00",
    "2026-06-30 23:30:00",
]
END_DATES = [
    None,
    None,
    None,
    "2025-01-01",
    "2026-04-01",
    "2026-07-01",
    "2026-09-29",
    "2026-09-29 00:00:01",
    "2036-07-01",
]
TIMESTAMP_STRINGS = [
    *TIMESTAMPS,
    *[
        None,
        None,
        "",
        " ",
        "n/a",
        "2025",
        "2025-02-30",
        "31/12/2025",
        "0000-01-01",
        "2026-1-5",
        "\t2026-01-05",
    ],
    *[
        "2026-01-05\n",
        "2026-01-05 24:00:00",
        "2026-01-05 10:00",
        "2026-01-05T10:00:00Z",
        "2026-01-05 10:00:00.1234567",
    ],
    *[
        " 2026-05-05 ",
        "02/29/2024",
        "05/20/2026",
        "2026-02-03T04:05:06.7",
        "0001-01-01",
        "1582-10-10",
    ],
]
PHONES = [
    *[
        "2905550100",
        "(290) 555-0100",
        "290.555.0100",
        "1-290-555-0100",
        "2905550101",
        "2905550102",
        "2905550103",
    ],
    *[
        None,
        "",
        " ",
        "none",
        "555-0100",
        "2905550100 x12",
        "２９０５５５０１００",
        "000-000-0000",
    ],
]
EMAILS = [
    *[
        "ann@mail.example",
        "ANN@mail.example",
        " ann@mail.example",
        "bo@mail.example",
        "ÉVA@mail.example",
    ],
    *[
        "éva@mail.example",
        "😀😀@x.y",
        "😀@x.y",
        None,
        "",
        "  ",
        "\t",
        "@mail.example",
        "ann.mail@",
        "a@b@mail.example",
    ],
]
FLAGS = ["Y", " y ", "N", "n", "TRUE", "false", None, "", " ", "U", "1", "\tY"]
IDS = [None, "", "A", "a", "B", "C", "D", "E", "é", "😀", "Ａ"]
GROUPS = [None, "", " ", "\t", "WEB", "web", "a|b", "😀", "Ａ"]
OFFERS = [None, "Q1", "q1", "Q2", "Q3", "Q4", "Q5", "Q6", "Q7", "Q8"]
ETL_TAGS = [
    *(
        int(f"{parse_datetime(timestamp):%Y%m%d%H%M%S}{serial}")
        for timestamp in TIMESTAMPS
        for serial in ("", "123", "9999")
    ),
    *[
        None,
        0,
        -1,
        20260101,
        -20260101000000123,
        20262101000000123,
        20260230000000123,
        20260101000060123,
    ],
    2026050100000099999,
]
SOURCE_IDS = [1, 2, 3, 3, 3, 7, 10, 42, -1, None]
STATUSES = ["success"] * 4 + ["pass", "warn", "fail", "skipped", "OK"]

COLUMN_VALUES = {
    feeds.PRIVACY_REQUESTS: {
        "misc1": IDS,
        "email_address": EMAILS,
        "area_code": [None, None, "", "290", "(1)"],
        "phone_number": PHONES,
        "misc2": ["OPT-OUT", "opt-out", "DELETE", "Delete", " DELETE", "ACCESS", None],
        "misc3": TIMESTAMP_STRINGS,
        "load_date": TIMESTAMP_STRINGS,
        "etl_tag_upd": ETL_TAGS,
    },
    feeds.DNC_PHONES: {
        "dnc_phone_id": IDS,
        "phone_number": PHONES,
        "dnc_list": GROUPS,
        "start_date": [*TIMESTAMP_STRINGS, "2026-07-01", "2026-07-01 00:00:01"],
        "expired_date": [*END_DATES, "never", "9999-12-31"],
        "dnc_etl_tag_upd": ETL_TAGS,
    },
    feeds.EXTERNAL_LEADS: {
        "external_lead_id": IDS,
        "email": EMAILS,
        **dict.fromkeys(
            ["home_phone", "work_phone", "cell_phone"], [*PHONES, None, None, None]
        ),
        **dict.fromkeys(["phone_opt_in", "email_opt_in", "sms_opt_in"], FLAGS),
        "source": GROUPS,
        "source_timestamp": TIMESTAMP_STRINGS,
        "etl_insert_date": [*TIMESTAMPS, None, "1969-12-31", "1970-01-01"],
    },
    feeds.TEXTING_PERMISSIONS: {
        "id": IDS,
        "tmphone_number__c": PHONES,
        "tmopt_in_for__c": [
            "FULL TCPA",
            " full tcpa",
            "TOUR",
            "OFFER TRANSACTION",
            "Offer Transaction ",
            "",
            None,
        ],
        "tm_opt_in_text_message__c": ["true", " TRUE ", "false", "Y", None],
        "tmsource__c": [
            "JOURNEY OFFERS",
            " journey offers",
            "Agent Opt Out",
            "opt\nout",
            "OUT OPT",
            "WEB",
            "",
            None,
        ],
        "tmsource_id__c": OFFERS,
        "tmopt_out_date__c": TIMESTAMP_STRINGS,
        "tmreceived_date__c": TIMESTAMP_STRINGS,
        "lastmodifieddate": [*TIMESTAMPS, None],
    },
    feeds.BRAND_PROFILES: {
        "profile_id": IDS,
        "feed": ["MAIN", "TAP"],
        "e_mail": EMAILS,
        **dict.fromkeys(["h_phone", "a_phone"], PHONES),
        **dict.fromkeys(["phone_opt_in", "email_opt_in", "marketing_opt_in"], FLAGS),
        "load_date": TIMESTAMP_STRINGS,
        "ssk": ["111", "12", "1", "", "99", None],
    },
    feeds.LOAN_CONTACTS: {
        "record_id": IDS,
        "feed": ["ADDRESS", "TELECOMS"],
        "phone": [
            None,
            *map(
                Decimal,
                [
                    "2905550100",
                    "-2905550101",
                    "0",
                    "-7.25",
                    "12.5",
                    "0.00000001",
                    "100",
                ],
            ),
        ],
        **dict.fromkeys(["permission_to_call_ind", "permission_to_text_ind"], FLAGS),
        "last_update_date": [*TIMESTAMPS, None],
    },
    feeds.SMS_MESSAGES: {
        "subscriberid": IDS[:4],
        "mobile": PHONES,
        "sharedkeyword": [
            "STOP",
            " stop ",
            "START",
            "SPRING",
            "spring",
            "SUMMER",
            "STOP IT",
            "",
            None,
        ],
        "shortcode": ["59595", "59595", "59637", "12345", "", None],
        "outbound": [True, True, False, None],
        "actiondatetime": [*TIMESTAMPS, None],
        "modifieddatetime": [*TIMESTAMPS, None],
    },
    tables.LEGACY_CONSENTS: {
        "object_key": [
            *PHONES[:5],
            "2905550100",
            "2905550100\n",
            "290-555-01",
            "２９０５５５０１００",
            *EMAILS[:10],
        ],
        "channel": [
            "SMS",
            "SMS",
            "SMS",
            "PHONE",
            "EMAIL",
            "EMAIL",
            "MEDIA",
            "sms",
            "",
            None,
        ],
        "communication_type": ["MARKETING"] * 6
        + ["TRANSACTIONAL", "ALL", "OTHER", None],
        "decision": ["OPT-IN"] * 5 + ["OPT-OUT", "OPT-OUT", "opt-in", "", " ", None],
        "consent_start_date": [*TIMESTAMPS[:7], None, "2026-07-01", "2026-08-01"],
        "consent_end_date": END_DATES,
        "consumer_group": [*GROUPS, *["WEB"] * 9],
        "source_identifier": IDS,
        "source_system_id": SOURCE_IDS,
        "etl_timestamp": [*TIMESTAMPS, None],
        "active": [True, True, False, None],
    },
    tables.OFFER_DATES: {
        "offer_number": OFFERS,
        "feed": ["QUOTE", "TOUR"],
        "end_time": [*TIMESTAMPS[:4], None, None, "n/a"],
    },
    tables.PROFILE_SEGMENTS: {
        "source_id": ["1", "11", "", None],
        "segment_id": ["11", "1", "2", "", None],
        "segment_description": GROUPS,
    },
}
ROW_COUNTS = {
    tables.LEGACY_CONSENTS: 1200,
    feeds.SMS_MESSAGES: 500,
    tables.OFFER_DATES: 24,
    tables.PROFILE_SEGMENTS: 16,
}

ALL_TABLES = (*COLUMN_VALUES, tables.SOURCE_REGISTRY, tables.RUN_LOG)


def write_edge_case_landing(landing_dir: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    for table, columns in COLUMN_VALUES.items():
        row_count = ROW_COUNTS.get(table, 200)
        rows = [
            {name: rng.choice(options) for name, options in columns.items()}
            for _ in range(row_count)
        ]
        if isinstance(table, feeds.Feed):
            rows = [
                {
                    **row,
                    "landed_at": _random_landing_time(str(row[table.load_column]), rng),
                }
                for row in rows
            ]
        land(landing_dir, table, *rows)
        land(landing_dir, table, *rng.choices(rows, k=len(rows) // 8))
    land(landing_dir, tables.SOURCE_REGISTRY, *_registry(rng))
    land(landing_dir, tables.RUN_LOG, *_generate_run_log(rng))


def write_empty_landing(landing_dir: Path) -> None:
    for table in ALL_TABLES:
        land(landing_dir, table)


def _random_landing_time(load_time: str, rng: random.Random) -> str:
    """Pick a time at or after the row's load time, so that watermarks yield both new and late-arriving rows."""
    load_digits = "".join(
        filter(
            str.isdigit,
            load_time[-4:] + load_time[:5] if "/" in load_time else load_time,
        )
    )[:14]
    return rng.choice(
        [ts for ts in TIMESTAMPS if f"{parse_datetime(ts):%Y%m%d%H%M%S}" >= load_digits]
        or TIMESTAMPS
    )


def _registry(rng: random.Random) -> list[dict]:
    texts = [
        "SAME",
        "SAME",
        None,
        "",
        " padded ",
        'CAFÉ, "PILOT"',
        "two\nlines",
        "two\r\nlines",
        "#1",
        "back\\slash",
    ]
    return [
        {
            "source_system_id": source_id,
            **{
                name: rng.choice(texts)
                for name in tables.SOURCE_REGISTRY.schema.names[1:6]
            },
            "is_active": source_id == 8 or rng.choice([True, False, None]),
            "last_etl_update": rng.choice([None, *TIMESTAMPS[:5]]),
        }
        for source_id in range(1, 11)
    ]


def _generate_run_log(rng: random.Random) -> list[dict]:
    week_start = parse_datetime("2026-06-24")
    run_times = {
        f"run-{i}": week_start + timedelta(hours=rng.randint(-12, 14) * 12.5)
        for i in range(40)
    }
    return [
        {
            "invocation_id": run_id,
            "node_id": f"{resource_type}.consent.{name}",
            "resource_type": resource_type,
            "node_name": name,
            "status": "error" if name == "broken" else rng.choice(STATUSES),
            "execution_seconds": rng.choice(
                [0.0, 0.05, 0.25, 1234.45, 12345678.95, rng.random()]
            ),
            "rows_affected": (
                10 if name == "registry" else rng.choice([None, 0, 5, 70_000])
            ),
            "message": rng.choice(["", 'a "quoted"\nline']),
            "logged_at": logged_at,
        }
        for run_id, logged_at in run_times.items()
        for resource_type, name in [
            ("seed", "registry"),
            ("model", "É<b>%s"),
            ("test", "É<b>%s"),
            ("model", "broken"),
        ]
    ]
