"""Generate random source tables from small pools of synthetic edge-case values.

The low cardinality makes ties, duplicates, nulls and boundary cases common.
"""

import json
import random
from pathlib import Path

from sluiceway.schemas import CAMPAIGN_COLUMNS, SOURCE_TABLES
from tests.tables import CATALOG, write_tables

BLANKS = [None, "", "  "]
TEXTS = [
    *BLANKS,
    "a",
    "A",
    "a ",
    "\t",
    'x"y',
    "x\x1fy",
    "x\r\ny",
    "x\n",
    "\\N",
    "é",
    "😀",
    "￮",
]
KEYS = [
    *BLANKS,
    "k1 ",
    "K1",
    "k:1",
    "\t",
    "😀",
    "￮",
    "1k2",
    *[f"k{n}" for n in range(40)],
]
TIMES = [
    None,
    "2023-03-12 02:30:00",
    "2024-01-31 23:59:59.999999",
    "2024-02-01 00:00:00",
    "2024-02-14 23:59:59",
    "2024-02-15 00:00:00",
    "2024-02-15 11:59:59.5",
    "2024-02-15 12:00:00",
    "2024-02-15 23:59:59.25",
    "2024-02-16 00:00:00",
]
DATES = [
    None,
    "2023-02-15",
    "2023-02-16",
    "2023-10-31",
    "2023-11-15",
    "2023-11-30",
    "2023-12-31",
    "2024-01-01",
    "2024-01-15",
    "2024-01-31",
    "2024-02-01",
    "2024-02-15",
    "2024-02-29",
    "2024-03-01",
    "9999-12-31",
]
TERMS = [
    *BLANKS,
    *(
        "0",
        "1",
        "1",
        "3",
        "12",
        "12 months",
        "3.9",
        " 6",
        "\t2",
        "+2",
        "-2",
        "--2",
        "1e2",
        "12\n",
    ),
    *("monthly", "٣", "95710", "95711", "-24277", "99999999999", "9223372036854775807"),
    *("-9223372036854775808", "9223372036854775808", "0" * 30 + "2"),
]
VALUES_BY_COLUMN = {
    "fi_id": [None, 0, 1, 2, 3, 4, 5, 6, 500000001],
    "prospect_key": KEYS,
    "customer_key": KEYS,
    "master_person_id": [*BLANKS * 100, *KEYS],
    "vendor_person_id": KEYS,
    "subscriber_id": KEYS[:12],
    "payment_id": [*KEYS, *[f"p{n}" for n in range(300)]],
    "subscription_id": [None, *range(420)],
    "provider_id": [None, *range(8)],
    "list_id": [None, "", "l1", "L1"],
    "list_name": [
        *TEXTS,
        "[Entity]",
        "[Entity]a",
        "a[Entity]",
        "[entity]a",
        "[En[Entity]tity]",
    ],
    "email": [*BLANKS, "none", "a@x.test", " A@X.test ", "b@x.test", "\tb@x.test"],
    "drop_flag": [None, "Y", "y", "Y ", "N"],
    "move_date": [
        *BLANKS,
        "0000-00-00",
        "2018-05-00",
        "2019-03-15",
        "2019-03-15\n",
        "201903",
    ],
    "individual_age_ccyymm": [
        *BLANKS,
        "000000",
        "198000",
        "190301",
        "190201",
        "202301",
        "1980",
    ],
    "product_type": [
        *BLANKS,
        "Basic",
        "BASIC",
        "Basic ",
        "Sécurité",
        "SÉCURITÉ",
        "Securite",
    ],
    "term": TERMS,
    "payment_date": [*DATES, "0001-01-01"],
    **{campaign: [*BLANKS, "0", "1", "Y", "y", "1 "] for campaign in CAMPAIGN_COLUMNS},
}
VALUES_BY_TYPE = {
    "string": TEXTS,
    "timestamp_ntz": TIMES,
    "date": DATES,
    "integer": [None, -1, 0, 1, 35, 120, 121, 999],
    "decimal": [None, "0.00", "0.05", "-1.50", "12.30", "99999999.99"],
}
PROVIDERS = [
    (0, "R1", "Experian", "1.5"),
    (1, "r1 ", "EXPERIAN", "1.5"),
    (2, "R1", "experian ", "1.5"),
    (3, None, "Other", None),
    (4, "R4", None, "0"),
    (5, "R5", " Experian", "999999.9999"),
    (6, "R1", "Experian", "0.0001"),
]
NON_NULL_TENANT_TABLES = (
    "prospects",
    "sparse_prospects",
    "vendor_customers",
    "prospect_customer_mapping",
)


def make_scheduled_event(tenant, export_key, source="aws.events") -> str:
    return json.dumps({"source": source, "FIID": tenant, "Table": export_key})


def make_notification_event(*messages) -> str:
    bodies = [
        message if isinstance(message, str) else json.dumps(message)
        for message in messages
    ]
    return json.dumps({"Records": [{"Sns": {"Message": body}} for body in bodies]})


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)

    def generate_rows(table: str, count: int) -> list[dict]:
        value_pools = {
            field.name: VALUES_BY_COLUMN.get(field.name)
            or VALUES_BY_TYPE[field.dataType.typeName()]
            for field in SOURCE_TABLES[table]
        }
        rows = [
            {name: rng.choice(pool) for name, pool in value_pools.items()}
            for _ in range(count)
        ]
        rows += rng.sample(rows, count // 10)
        return [
            row
            for row in rows
            if table not in NON_NULL_TENANT_TABLES or row["fi_id"] is not None
        ]

    def generate_snapshots(table: str) -> list[dict]:
        """Generate a few loads per tenant, with most rows unchanged between loads."""
        load_times = {
            tenant: rng.sample(TIMES, 4) for tenant in VALUES_BY_COLUMN["fi_id"]
        }
        rows, base_rows = [], generate_rows(table, 200)
        for row in base_rows:
            for load_time in rng.choices(load_times[row["fi_id"]], k=6):
                column = rng.choice([name for name in row if name != "fi_id"])
                change = (
                    {column: rng.choice(base_rows)[column]}
                    if rng.random() < 0.3
                    else {}
                )
                rows.append({**row, **change, "load_date_time": load_time})
        return rows

    def generate_request(request_id: int) -> dict:
        tenant = rng.choice(
            [None, 1, "2", "003", "4", "5", 6, 77, "1 ", "../1", "1 OR 1=1"]
        )
        export_key = rng.choice(
            [None, "LISTS", *[step["export_key"] for step in CATALOG]]
        )
        well_formed = [
            make_scheduled_event(tenant, export_key),
            make_notification_event({"FIID": tenant, "Table": export_key}),
        ]
        malformed = [
            None,
            "",
            "[]",
            "{}",
            '{"Records": []}',
            make_notification_event("done"),
            well_formed[1][:30],
        ]
        payload = rng.choice(well_formed * 15 + malformed)
        return {
            "request_id": request_id,
            "received_at": rng.choice(TIMES[2:]),
            "payload": payload,
        }

    requests = [generate_request(request_id) for request_id in range(150)]
    return write_tables(
        data_dir,
        prospects=generate_rows("prospects", 400),
        sparse_prospects=generate_rows("sparse_prospects", 200),
        vendor_customers=generate_rows("vendor_customers", 300),
        prospect_customer_mapping=generate_rows("prospect_customer_mapping", 300),
        feature_signup=generate_rows("feature_signup", 1500),
        campaign_customers=generate_snapshots("campaign_customers"),
        mailing_list=generate_snapshots("mailing_list"),
        subscriptions=[
            {**row, "subscription_id": subscription_id}
            for subscription_id, row in enumerate(generate_rows("subscriptions", 360))
        ],
        payments=generate_rows("payments", 600),
        providers=[
            dict(zip(SOURCE_TABLES["providers"].names, row)) for row in PROVIDERS
        ],
        export_requests=requests + requests[:20],
        export_catalog=CATALOG,
    )
