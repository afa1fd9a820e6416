"""Feed schemas, and parsing of raw strings into typed columns."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, raise_error, when

from tillwatch.functions import parsing


@dataclass(frozen=True)
class FieldType:
    """A field's SQL type and parser, and whether its raw values are validated."""

    sql_type: str
    parse: Callable[[Column], Column]
    validated: bool = False

    def unreadable(self, raw_value: Column) -> Column:
        """Return whether a value is present but fails validation for this type."""
        if not self.validated:
            return lit(False)
        return (
            self.parse(raw_value).isNull() & parsing.parse_text(raw_value).isNotNull()
        )


TEXT = FieldType("string", parsing.parse_text)
STORE_NUMBER = FieldType("string", parsing.parse_store_number)
DATE = FieldType("date", parsing.parse_date, validated=True)
TIME = FieldType("string", parsing.parse_time, validated=True)
FLAG = FieldType("boolean", parsing.parse_flag, validated=True)


@dataclass(frozen=True, eq=False)
class Feed:
    """The definition of a source dataset sent by the shops.

    Attributes:
        name: Name of the raw dataset in the landing zone.
        table: Name of the typed table.
        fields: Raw column names and their field types, in order.
        event: For dated feeds, the common prefix of ``<event>_date`` and ``<event>_time``. Parsing
            adds ``<event>_datetime`` after them.
    """

    name: str
    table: str
    fields: Mapping[str, FieldType]
    event: str | None = None

    @property
    def text_schema(self) -> str:
        """The all-string schema of the raw feed."""
        return ", ".join(f"{name} string" for name in self.fields)

    @property
    def schema(self) -> str:
        """The schema of the typed table."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self._types().items()
        )

    @property
    def columns(self) -> list[str]:
        """The column names of the typed table."""
        return list(self._types())

    def typed(
        self, raw_df: DataFrame, *extra_columns: Column | str, strict: bool = False
    ) -> DataFrame:
        """Select the feed's columns parsed to their types, followed by ``extra_columns``.

        An invalid value becomes null or, with ``strict``, fails the job that reads it.
        """
        parsed = {}
        for name, field_type in self.fields.items():
            parsed[name] = field_type.parse(col(name))
            if strict and field_type.validated:
                parsed[name] = coalesce(parsed[name], self._refuse_unless_empty(name))
        if self.event:
            event_date = col(f"{self.event}_date")
            event_time = col(f"{self.event}_time")
            parsed[f"{self.event}_datetime"] = parsing.parse_datetime(
                event_date, event_time
            )
        return raw_df.select(
            *(parsed[name].alias(name) for name in self.columns), *extra_columns
        )

    def first_unreadable(self, values: Column | None = None) -> Column:
        """Return the name of a raw row's first invalid column, or null if the row is valid.

        Checks the DataFrame's columns or, if given, the ``values`` array in the feed's field order.
        """
        errors = [
            when(
                field_type.unreadable(
                    col(name) if values is None else values[position]
                ),
                name,
            )
            for position, (name, field_type) in enumerate(self.fields.items())
            if field_type.validated
        ]
        return coalesce(*errors, lit(None).cast("string"))

    def with_store_width(self, width: int) -> "Feed":
        """Return a copy of this feed whose store numbers have ``width`` characters."""
        store_number_type = FieldType(
            "string", partial(parsing.parse_store_number, width=width)
        )
        return replace(self, fields={**self.fields, "store_number": store_number_type})

    def _refuse_unless_empty(self, name: str) -> Column:
        message = format_string(f"Unreadable {name} in {self.name}: '%s'", name)
        return when(col(name) != "", raise_error(message))

    def _types(self) -> dict[str, str]:
        types = {}
        for name, field_type in self.fields.items():
            types[name] = field_type.sql_type
            if field_type is TIME:
                types[f"{self.event}_datetime"] = "timestamp_ntz"
        return types


SHOPS = Feed(
    name="shop_dimensions",
    table="shop_dimensions",
    fields={
        "store_number": STORE_NUMBER,
        "shop_name": TEXT,
        "region": TEXT,
        "format": TEXT,
    },
)

TRANSACTIONS = Feed(
    name="till_transactions",
    table="transactions",
    event="transaction",
    fields={
        "transaction_id": TEXT,
        "store_number": STORE_NUMBER,
        "transaction_date": DATE,
        "transaction_time": TIME,
        "user_id": TEXT,
        "category": TEXT,
        "id_check_complete": FLAG,
        "id_check_passed": FLAG,
    },
)

AUDITS = Feed(
    name="test_purchases",
    table="test_purchases",
    event="test_purchase",
    fields={
        "test_purchase_id": TEXT,
        "store_number": STORE_NUMBER,
        "test_purchase_date": DATE,
        "test_purchase_time": TIME,
        "user_id": TEXT,
        "category": TEXT,
        "test_purchase_pass": FLAG,
    },
)

SESSIONS = Feed(
    name="training_sessions",
    table="training_sessions",
    fields={
        "store_number": STORE_NUMBER,
        "user_id": TEXT,
        "session_date": DATE,
        "course": TEXT,
    },
)

# The feeds that the shops deliver and the warehouse stores.
FEEDS = (SHOPS, TRANSACTIONS, AUDITS)

RECEIVED_AT_FIELD = "received_at timestamp_ntz"
AMENDMENT_SCHEMA = f"amendment_id bigint, action string, amended_at timestamp_ntz, {TRANSACTIONS.text_schema}"
DELIVERY_SCHEMA = f"delivery_id bigint, feed string, file_name string, {RECEIVED_AT_FIELD}, content string"
