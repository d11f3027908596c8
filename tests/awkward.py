"""Small synthetic input tables covering edge cases. All firms, products and bad values are fake."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "recall_reports",
    "report_feed",
    "nested_reports",
    "api_pages",
    "landing_files",
    "hazard_reviews",
    "firm_pair_reviews",
    "state_population",
)

FIRMS = [
    None,
    "",
    "Inc.",
    "Unknown",
    "Dale Co-op",
    "dale op",
    "A&B Corporation",
    "A and B, L.L.C.",
    "Entrées Ltd",
    "Caféco Foods",
    "co co l.p. Oak",
    "oak",
    "Oak Mill",
    "Oak Mills Inc",
    "Oak Hills",
    "Oat Hill",
    "Oak Mill Bakery dba Elm",
    "Elm",
    "elm_inc",
    "Fir dba Oak dba Elm",
    "ab",
    "b",
    ' "Quoted", Foods\r\nLLC ',
    "Back\\slash Inc",
    "İnc Farms",
    "\U0001d400inc Deli",
]
REASONS = [
    None,
    "",
    "Salmonella and LISTERIA",
    "E.\N{NO-BREAK SPACE}coli",
    "possible coliform",
    "O157:H7",
    "botulinum",
    "botulism and metal",
    "Undeclared milk",
    "undeclared  milk",
    "peanut allergen",
    "Undeclared eggs",
    "undeclared soy; plastic",
    "undeclared sesame",
    "heavy metals",
    "mold.",
    "moldy smell",
    "émold",
    "mould, wrong net weight",
    "L. monocytogenes",
    "Escherichia found",
    "glass splinters",
    "glass, glass splinters",
    "x " * 3000 + "expiration",
]
DISTRIBUTIONS = [
    None,
    "",
    "Nationwide",
    "not NATION-wide",
    "throughout the US and Canada",
    "throughout the USA",
    "NY, NJ and CT",
    "NY NJ CT TX",
    "tx; ok; TX.",
    "sold in wa or ID",
    "DC/PR",
    "éCA CAé _NY TX1",
    "West Virginia",
    "virginia and West Virginia",
    "Arkansas",
    "kansas,TEXAS and TX",
    "Guam",
    "Midwest Virginia",
    "\U0001d400CA",
]
BAD_DATES = [
    None,
    "",
    "02121207",
    "20230229",
    "20240115.0",
    "01/15/2024",
    "19891231",
    "20310101",
    "2024-01-15",
    "19900101",
    " 2020 02 29 ",
]
QUANTITIES = [
    None,
    "",
    "1,200.5 lbs",
    "24/12 oz, 500 cases",
    "about 007",
    "unknown",
    "3,,4,",
]
PRODUCTS = [
    None,
    "",
    "--",
    "Oat Bar, 2 oz",
    "OAT-BAR 2 OZ",
    'say "hi"\n\\n\t',
    '{"state": "XX"}',
]

# Landing files with duplicate base names, nested paths or names that Spark treats as hidden.
EDGE_CASE_FILE_NAMES = (
    "day=1/a.json",
    "day=2/a.json",
    "2025/c.json",
    "_b.json",
    ".d.json",
    "_late/~/e.json",
    "_day=3/a.json",
)


def tables(seed=7):
    rng = random.Random(seed)
    start = datetime(2025, 9, 1)

    def random_timestamp(days):
        return start + timedelta(days=rng.randrange(days), hours=rng.choice([0, 23]))

    ingest_seqs = rng.sample(range(-500, 2**40, 2**28), 900)
    reports = [
        {
            "ingest_seq": seq,
            "landed_at": random_timestamp(60),
            "_loader": "note",
            **make_report(rng),
        }
        for seq in ingest_seqs
    ]
    reports.append({"ingest_seq": 2**62 + 1, "landed_at": start})

    feed = [
        {
            "feed_seq": 3 * i - 20,
            "published_at": rng.choice(
                [
                    None,
                    random_timestamp(80),
                    random_timestamp(80) + timedelta(microseconds=5),
                ]
            ),
            "landed_at": random_timestamp(90),
            **make_report(rng, numbers=600),
        }
        for i in range(300)
    ]
    feed += rng.choices(feed, k=40)
    rng.shuffle(feed)

    review_defaults = {"reviewed_at": start}
    return {
        "recall_reports": reports,
        "report_feed": feed,
        "nested_reports": [make_nested_report(i, rng) for i in range(30)],
        "api_pages": [make_api_page(i, random_timestamp(90), rng) for i in range(60)],
        "landing_files": [
            {
                "file_name": "a.json",
                "landed_at": start,
                "content": json.dumps([make_report(rng)]),
            },
            {"file_name": "b.json", "landed_at": start, "content": "[{"},
        ],
        "hazard_reviews": [
            {
                "review_id": 1,
                "recall_number": "F-1-20",
                "hazard_family": "label",
                **review_defaults,
            },
            {"review_id": 2, **review_defaults},
        ],
        "firm_pair_reviews": [
            {
                "pair_id": 1,
                "name_a": "Oak",
                "name_b": "Oak",
                "same_firm": True,
                **review_defaults,
            },
            {"pair_id": 2, "name_a": "Oak", "reviewed_at": datetime(2026, 9, 1)},
        ],
        "state_population": populations(),
    }


def make_report(rng, numbers=500):
    """Build a random report with skewed keys.

    The recall number, firm and event ID each take one hot value about a third of the time.
    """

    def random_date():
        if rng.random() < 0.15:
            return rng.choice(BAD_DATES)
        year = rng.choice([2019, 2022, 2023, 2024, 2025])
        month = rng.choice([1, 2, 6, 12])
        return f"{year}{month:02d}{rng.randint(1, 3):02d}"

    def choose_skewed(hot_value, other_value):
        return hot_value if rng.random() < 1 / 3 else other_value

    serial = rng.randrange(numbers)
    reason = rng.choice(REASONS)
    if reason is not None and rng.random() < 0.7:
        cited_serials = [
            serial - rng.choice([-1, 0, 1, 1, 2, 3]) for _ in range(rng.randint(1, 3))
        ]
        reason += "".join(f" F-{cited_serial}-20" for cited_serial in cited_serials)
    recall_number = (
        rng.choice([None, "", "f-1-20", "F-1-20 "])
        if serial % 40 == 0
        else f"F-{serial}-20"
    )
    return {
        "recall_number": choose_skewed("F-1-20", recall_number),
        "event_id": choose_skewed("007", rng.choice([None, "", *map(str, range(200))])),
        "classification": rng.choice(
            [None, "Class I", "Class I", "Class II", "Class III", "class i"]
        ),
        "status": rng.choice([None, "Ongoing", "Ongoing", "Ongoing ", "Terminated"]),
        "recalling_firm": choose_skewed("Big Foods, Inc.", rng.choice(FIRMS)),
        "city": rng.choice([None, "", " Lyme "]),
        "state": rng.choice([None, "", "N/A", "TX", "CA", "CA", "CA"]),
        "country": "United States",
        "product_description": rng.choice(PRODUCTS),
        "product_quantity": rng.choice(QUANTITIES),
        "reason_for_recall": reason,
        "distribution_pattern": rng.choice(DISTRIBUTIONS),
        "voluntary_mandated": rng.choice([None, "N/A"]),
        "recall_initiation_date": random_date(),
        "report_date": random_date(),
        "center_classification_date": random_date(),
        "termination_date": rng.choice([None, random_date()]),
        "code_info": rng.choice(["\U0001f95c", "￮"]),
        "product_type": None,
    }


def make_nested_report(record_id, rng):
    report = make_report(rng)
    structs = {
        "firm": {
            **report,
            "address": rng.choice([None, {**report, "postal_code": "01234"}]),
        },
        "product": {
            **report,
            "brands": rng.choice([None, [], ["a", None]]),
            "_shelf": "note",
        },
        "dates": report,
    }
    structs = {
        name: rng.choice([None, fields, fields]) for name, fields in structs.items()
    }
    return {"record_id": record_id, "_etag": "note", **report, **structs}


def make_api_page(page_id, fetched_at, rng):
    def make_record():
        report = make_report(rng)
        if rng.random() < 0.5:
            report["a"] = {"b": {"c": {"d.state": report.pop("state")}}, "none": {}}
            report |= {
                "event_id": 12,
                "_score": 0.5,
                "lots": [{"city": "x"}],
                "checked": True,
            }
        return report

    body = json.dumps(
        {
            "meta": {"results": {"total": 1}},
            "results": [make_record() for _ in range(20)],
        }
    )
    if rng.random() < 0.2:
        body = rng.choice(
            [None, body[:-1], body + "}", "<html>", "[]", "{}", '{"results": []}']
        )
    return {
        "page_id": page_id,
        "pull_id": page_id % 12,
        "page_skip": rng.randrange(3),
        "page_limit": 20,
        "fetched_at": fetched_at,
        "body": body,
    }


def populations():
    states = [
        ("CA", 3200, "California"),
        ("TX", 0, "Texas"),
        ("NY", 1600, "New York"),
        ("VA", 1600, "Virginia"),
        ("WV", 800, "West Virginia"),
        ("KS", 800, "Kansas"),
        ("AR", 7, "Arkansas"),
        ("IN", 6400, "Indiana"),
        ("GU", 170, "Guam"),
    ]
    return [dict(zip(("state", "pop_k", "state_name"), state)) for state in states]


def write_tables(output_dir, reference_dir, rows_by_table):
    """Write rows as Parquet tables, reusing the schemas of the tables in ``reference_dir``."""
    for name, rows in rows_by_table.items():
        schema = pq.ParquetDataset(Path(reference_dir) / f"{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(output_dir) / f"{name}.parquet"
        )
    return str(output_dir)
