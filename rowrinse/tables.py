"""Schemas and readers for the cleansing service's tables, at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowrinse import storage

# The columns of a delivered transaction file, in their expected order.
TEXT_COLUMNS = (
    "txn_id",
    "acct_num",
    "ssn",
    "gender",
    "trans_date",
    "trans_time",
    "dob",
    "amt",
    "merchant",
    "category",
    "memo",
)
KEY_COLUMNS = ("acct_num", "ssn")
REQUIRED_COLUMNS = (*KEY_COLUMNS, "gender")
DATE_COLUMNS = ("trans_date", "dob")

USE_COLUMNS = tuple(f"uses_{month:02d}" for month in range(1, 13))
BALANCE_COLUMNS = tuple(f"balance_{month:02d}" for month in range(1, 13))


def build_string_schema(columns: Iterable[str]) -> str:
    return ", ".join("`{}` string".format(name.replace("`", "``")) for name in columns)


SCHEMAS = {
    "raw_transactions": f"{build_string_schema(TEXT_COLUMNS)}, tenant_id bigint, landed_at timestamp_ntz",
    "landing_files": "rel_path string, tenant_id bigint, landed_at timestamp_ntz, body string",
    "account_records": """
        record_id bigint, acct_num string, ssn string, gender string, dob date, full_name string,
        email string, phones array<string>,
        address struct<street: string, city: string, postcode: string>, prefs string,
        credit_limit decimal(12, 2), risk_score double, is_active boolean, card_token binary,
        updated_at timestamp_ntz
    """,
    "account_reissues": """
        reissue_id bigint, old_acct_num string, new_acct_num string, reissued_at timestamp_ntz
    """,
    "statement_uploads": build_string_schema(
        [
            "acct_num",
            "stmt_year",
            "opened_on",
            "paperless",
            *USE_COLUMNS,
            *BALANCE_COLUMNS,
        ]
    ),
    "fraud_reviews": "review_id bigint, txn_id string, is_fraud int, reviewed_at timestamp_ntz",
    "merchants": "merchant_id bigint, merchant_name string, city string",
    "tenant_specs": "tenant_id bigint, user_prefix string, spec_yaml string",
}


def table_path(data_dir: str, name: str) -> str:
    return storage.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw transactions without the ``tenant_id`` and ``landed_at`` metadata columns."""
    return read_table(spark, data_dir, "raw_transactions").select(*TEXT_COLUMNS)


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow so that it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
