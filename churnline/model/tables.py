"""Table definitions used for validation, type casting, defaults, reads and database DDL."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column definition with its Spark type and constraints.

    `width` is the maximum string length in characters. An omitted column defaults to the load time
    if it is `stamped`, and to `default` otherwise. `generated` marks an auto-increment key.
    """

    name: str
    type: str
    width: int | None = None
    required: bool = False
    unique: bool = False
    indexed: bool = False
    stamped: bool = False
    generated: bool = False
    default: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A nullable foreign key from `column` to `parent`; `cascade` enables cascading deletes."""

    column: str
    parent: Table
    cascade: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    foreign_key: ForeignKey | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


AMOUNT_TYPE = "decimal(10,2)"

# Schemas of the stored tables.
CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("age", "int"),
        Field("gender", "string", width=10),
        Field("location", "string", width=50),
        Field("created_at", "timestamp_ntz", stamped=True),
    ),
)


def _build_child_table(name: str, primary_key: str, *fields: Field) -> Table:
    return Table(
        name,
        (
            Field(primary_key, "bigint", generated=True),
            Field("customer_id", "bigint", indexed=True),
            *fields,
        ),
        ForeignKey("customer_id", CUSTOMERS, cascade=True),
    )


SUBSCRIPTIONS = _build_child_table(
    "subscriptions",
    "subscription_id",
    Field("plan_type", "string", width=50),
    Field("tenure_months", "int"),
    Field("monthly_charges", AMOUNT_TYPE),
    Field("billing_cycle", "string", width=20),
    Field("start_date", "date"),
)
USAGE = _build_child_table(
    "usage_data",
    "usage_id",
    Field("total_call_minutes", "int"),
    Field("data_usage_gb", AMOUNT_TYPE),
    Field("num_sms_sent", "int"),
    Field("streaming_services", "boolean"),
    Field("roaming_usage", AMOUNT_TYPE),
    Field("usage_month", "date", stamped=True),
)
SUPPORT = _build_child_table(
    "customer_support",
    "support_id",
    Field("customer_service_calls", "int"),
    Field("customer_feedback_score", "int"),
    Field("network_quality_score", "decimal(3,1)"),
    Field("interaction_date", "date", stamped=True),
)
PAYMENTS = _build_child_table(
    "payments",
    "payment_id",
    Field("payment_method", "string", width=30),
    Field("payment_failures", "int"),
    Field("discount_applied", "boolean"),
    Field("payment_date", "date", stamped=True),
)
FEATURES = _build_child_table(
    "additional_features",
    "feature_id",
    Field("device_type", "string", width=30),
    Field("multiple_lines", "boolean"),
    Field("family_plan", "boolean"),
    Field("premium_support", "boolean"),
    Field("churn", "boolean", indexed=True),
)
ERRORS = Table(
    "data_quality_errors",
    (
        Field("id", "bigint", generated=True),
        Field("batch_id", "bigint", indexed=True),
        Field("error_reason", "string", width=255, indexed=True),
        Field("error_timestamp", "timestamp_ntz", indexed=True, stamped=True),
        Field("raw_data", "string"),
        Field("created_at", "timestamp_ntz", stamped=True),
    ),
)
USERS = Table(
    "registry_users",
    (
        Field("id", "bigint", generated=True),
        Field("nombre", "string", width=100, required=True),
        Field("email", "string", width=150, required=True, unique=True),
        Field("fecha_creacion", "timestamp_ntz", stamped=True),
    ),
)
PROJECTS = Table(
    "registry_projects",
    (
        Field("id", "bigint", generated=True),
        Field("nombre_proyecto", "string", width=200, required=True),
        Field("descripcion", "string"),
        Field("usuario_id", "bigint"),
        Field("fecha_inicio", "date"),
        Field("fecha_fin", "date"),
        Field("estado", "string", width=50, default="activo"),
    ),
    ForeignKey("usuario_id", USERS),
)

# Track which errors each reprocessing attempt has claimed, and which attempts have completed.
RETRIED_ERRORS = Table(
    "retried_errors", (Field("error_key", "bigint"), Field("attempt", "bigint"))
)
FINISHED_RETRIES = Table("finished_retries", (Field("attempt", "bigint"),))

CHILD_TABLES = (SUBSCRIPTIONS, USAGE, SUPPORT, PAYMENTS, FEATURES)
CUSTOMER_TABLES = (CUSTOMERS, *CHILD_TABLES)
STORED_TABLES = (*CUSTOMER_TABLES, ERRORS, USERS, PROJECTS)

# Apart from customer_id, column names are unique across the six customer tables.
CUSTOMER_FIELDS = {
    field.name: field for table in CUSTOMER_TABLES for field in table.fields
}

# Schemas of the input datasets, as stored in a data folder.
MESSAGES = Table(
    "topic_messages",
    (
        Field("message_id", "bigint"),
        Field("topic_partition", "int"),
        Field("topic_offset", "bigint"),
        Field("sent_at", "timestamp_ntz"),
        Field("value", "binary"),
    ),
)
LANDING_FILES = Table(
    "landing_files",
    (
        Field("file_path", "string"),
        Field("modified_at", "timestamp_ntz"),
        Field("content", "string"),
    ),
)
REQUESTS = Table(
    "change_requests",
    (
        Field("request_id", "bigint"),
        Field("request_type", "string"),
        Field("requested_at", "timestamp_ntz"),
        Field("customer_id", "bigint"),
        Field("usuario_id", "bigint"),
        Field("new_row", "string"),
    ),
)

# Kafka orders messages only within a partition, so a Kafka message id is
# offset * MAX_KAFKA_PARTITIONS + partition.
MAX_KAFKA_PARTITIONS = 2**16

# Messages are ordered by `sent_at`, with arrival order as the tiebreaker.
MESSAGE_ORDER_COLUMNS = ("sent_at", "message_id")
