"""Builders for raw test records. All values, including the malformed ones, are synthetic."""

import csv
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.feeds import (
    AMENDMENT_SCHEMA,
    AUDITS,
    DELIVERY_SCHEMA,
    SESSIONS,
    SHOPS,
    TRANSACTIONS,
)
from tillwatch.sources.landing import get_landing_schema

DEFAULT_RECEIVED_AT = datetime(2025, 7, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_shop(store="001", name="Quayside", region="North", kind="Corner") -> dict:
    return {"store_number": store, "shop_name": name, "region": region, "format": kind}


def make_sale(
    user="ann",
    *,
    ref=None,
    store="001",
    day="2025-06-30",
    time="12:00",
    category="wine",
    checked="n",
    passed=None,
    received=DEFAULT_RECEIVED_AT,
) -> dict:
    values = (ref, store, day, time, user, category, checked, passed)
    return dict(zip(TRANSACTIONS.fields, values, strict=True), received_at=received)


def make_sales(user, num_checks: int, num_sales: int, **overrides) -> list[dict]:
    """Build ``num_sales`` sales for one user, the first ``num_checks`` with a passed ID check."""
    checked_sale = make_sale(user, **{"checked": "y", "passed": "y", **overrides})
    return [checked_sale] * num_checks + [make_sale(user, **overrides)] * (
        num_sales - num_checks
    )


def make_audit(
    user="ann",
    *,
    ref=None,
    store="001",
    day="2025-06-30",
    time="12:00",
    category="wine",
    passed="n",
    received=DEFAULT_RECEIVED_AT,
) -> dict:
    values = (ref, store, day, time, user, category, passed)
    return dict(zip(AUDITS.fields, values, strict=True), received_at=received)


def session(user="ann", *, store="001", day="2025-06-30", course="Refresher") -> dict:
    return dict(zip(SESSIONS.fields, (store, user, day, course), strict=True))


def make_amendment(
    amendment_id: int, action, ref, made=DEFAULT_RECEIVED_AT, **overrides
) -> dict:
    header = {"amendment_id": amendment_id, "action": action, "amended_at": made}
    return {**header, **make_sale(ref=ref, **overrides)}


def make_delivery(delivery_id: int, content, feed=TRANSACTIONS.name) -> dict:
    return {
        "delivery_id": delivery_id,
        "feed": feed,
        "file_name": f"upload-{delivery_id}.csv",
        "received_at": DEFAULT_RECEIVED_AT,
        "content": content,
    }


def to_arrow_table(records: Iterable[dict], schema: str) -> pa.Table:
    fields = (field.split() for field in schema.split(", "))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    return pa.Table.from_pylist(list(records), arrow_schema)


def write_landing_folder(
    folder: Path,
    transactions: Sequence[dict] = (),
    audits: Sequence[dict] = (),
    shops: Sequence[dict] = (),
    amendments: Sequence[dict] = (),
    deliveries: Sequence[dict] = (),
    sessions: Sequence[dict] = (),
) -> str:
    """Write the records to a landing folder as Parquet files and return its path."""
    tables = {
        SHOPS.name: to_arrow_table(shops, get_landing_schema(SHOPS)),
        TRANSACTIONS.name: to_arrow_table(
            transactions, get_landing_schema(TRANSACTIONS)
        ),
        AUDITS.name: to_arrow_table(audits, get_landing_schema(AUDITS)),
        "transaction_amendments": to_arrow_table(amendments, AMENDMENT_SCHEMA),
        SESSIONS.name: to_arrow_table(sessions, get_landing_schema(SESSIONS)),
        "csv_deliveries": to_arrow_table(deliveries, DELIVERY_SCHEMA),
    }
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=200)
    return str(folder)


def write_csv_inputs(
    folder: Path,
    transactions: Sequence[dict] = (),
    audits: Sequence[dict] = (),
    shops: Sequence[dict] = (),
) -> str:
    """Write the refresh job's CSV inputs in reverse column order and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for feed, records in (
        (TRANSACTIONS, transactions),
        (AUDITS, audits),
        (SHOPS, shops),
    ):
        with (folder / f"{feed.table}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            columns = list(reversed(feed.fields))
            writer = csv.DictWriter(
                file, columns, extrasaction="ignore", lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(records)
    return str(folder)


def make_typed_sales(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    raw_df = spark.createDataFrame(list(records), get_landing_schema(TRANSACTIONS))
    return TRANSACTIONS.typed(raw_df, "received_at")


def generate_dirty_records(seed: int) -> dict[str, list[dict]]:
    """Generate dirty records as keyword arguments for ``write_landing_folder``.

    Keys and times have low cardinality, and about 10% of the values in most fields are null,
    empty or malformed. Dates span month ends, a DST transition and the boundaries of the 30-day
    and 90-day windows.
    """
    rng = random.Random(seed)
    latest = datetime(2025, 6, 28)
    days = [
        latest - timedelta(n)
        for n in (0, 1, 27, 28, 30, 31, 58, 59, 88, 89, 90, 91, 364)
    ]
    minutes = [
        0,
        1,
        10,
        11,
        20,
        60,
        90,
        180,
        270,
        479,
        480,
        719,
        720,
        1020,
        1379,
        1380,
        1430,
        1439,
    ]
    check_rates = {
        "shared": 0.3,
        "ann": 0.0,
        "Ann": 0.9,
        "bo ": 0.15,
        "cy": 0.5,
        "di": 0.02,
        "é": 0.25,
    }
    categories = [
        "wine",
        "wine",
        "wine",
        "knives, blades",
        "knives, blades",
        "Wine",
        "清酒",
        "🎉",
    ]
    # Each user sells mostly at one store. The shared login is a skewed key with a third of all rows.
    home_stores = dict(
        zip(check_rates, ["7", "007", "1234", "123", "42", "9", "x"], strict=True)
    )

    def maybe_corrupt(value: str, *invalid_values: str):
        return rng.choice([None, "", *invalid_values]) if rng.random() < 0.1 else value

    def make_raw_flag(value: bool):
        literals = (
            ("true", "T", "Yes", "y", "1") if value else ("FALSE", "f", "no", "N", "0")
        )
        return maybe_corrupt(rng.choice(literals), " true", "maybe")

    def generate_event_fields() -> dict:
        user = rng.choice([*check_rates, "shared", "shared"])
        event_time = rng.choice(days) + timedelta(minutes=rng.choice(minutes))
        return {
            "user": maybe_corrupt(user),
            "ref": maybe_corrupt(f"R{rng.randrange(1500)}"),
            "store": maybe_corrupt(
                home_stores[user] if rng.random() < 0.97 or user < "c" else "55"
            ),
            "day": maybe_corrupt(f"{event_time:%Y-%m-%d}", "2025-02-30", "2025-6-1"),
            "time": maybe_corrupt(
                f"{event_time:%H:%M}" + rng.choice(["", ":00", ":01"]), "24:00", "9:30"
            ),
            "category": maybe_corrupt(rng.choice(categories)),
            "received": event_time
            + timedelta(hours=rng.choice([-1, 0, 1, 48, 48.001, 900])),
        }

    def generate_sale_fields() -> dict:
        fields = generate_event_fields()
        checked = rng.random() < check_rates.get(fields["user"], 0.2) * (
            fields["category"] != "🎉"
        )
        return {
            **fields,
            "checked": make_raw_flag(checked),
            "passed": make_raw_flag(rng.random() < 0.85),
        }

    def generate_amendment(amendment_id: int) -> dict:
        action = rng.choice(
            ["upsert", "upsert", "upsert", "void", "void", "VOID", None]
        )
        return make_amendment(
            amendment_id, action, made=rng.choice(days), **generate_sale_fields()
        )

    def generate_session() -> dict:
        fields = generate_event_fields()
        store_and_day = {name: fields[name] for name in ("store", "day")}
        return session(
            fields["user"], **store_and_day, course=maybe_corrupt("Refresher")
        )

    def add_duplicates(records: list[dict]) -> list[dict]:
        return records + rng.choices(records, k=len(records) // 5)

    return {
        "transactions": add_duplicates(
            [make_sale(**generate_sale_fields()) for _ in range(4000)]
        ),
        "audits": add_duplicates(
            [
                make_audit(
                    **generate_event_fields(), passed=make_raw_flag(rng.random() < 0.6)
                )
                for _ in range(300)
            ]
            + [make_audit("stranger"), make_audit("ann", store="42")]
            + [make_audit("cy", store="42", day="2020-01-01")]
        ),
        "amendments": add_duplicates(
            [generate_amendment(amendment_id) for amendment_id in range(600)]
        ),
        "sessions": add_duplicates(
            [generate_session() for _ in range(9)] + [session(day="2025-03-01")]
        ),
        "shops": [
            make_shop("7"),
            make_shop("007"),
            make_shop("123", 'The "Old" Mill, East\\West ', region=None),
            make_shop("1234", None, kind=""),
            make_shop("42", "Côte", region="South"),
            make_shop("042", "Côte", region="South", kind="Forecourt"),
            make_shop("55", "Annex", region=None),
            make_shop("800", "Not yet open"),
            make_shop(None, "Practice till"),
            make_shop("", "Practice till"),
        ],
    }
