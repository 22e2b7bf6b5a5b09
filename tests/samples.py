"""Helpers for building small test datasets. All phone numbers, addresses and names in the tests are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from optledger.model import TIME
from optledger.sources.tables import InputTable

parse_datetime = datetime.fromisoformat


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dicts. Omitted columns are null, and timestamps may be ISO strings."""
    timestamp_columns = {field.name for field in schema if field.dataType == TIME}
    typed_rows = [
        {
            name: (
                parse_datetime(value)
                if name in timestamp_columns and isinstance(value, str)
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def land(landing_dir: Path, table: InputTable, *rows: dict) -> None:
    """Append one Parquet file to a table in `landing_dir`, atomically so that streams never read a partial file."""
    table_dir = landing_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / "_unfinished"
    pq.write_table(make_arrow_table(table.schema, rows), temp_path)
    temp_path.rename(table_dir / file_name)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [value for (value,) in rows] if len(columns) == 1 else rows


def make_consent_row(**overrides: object) -> dict:
    """Return a staging or target row whose defaults pass every data quality check."""
    return {
        "object_key": "2905550100",
        "channel": "PHONE",
        "communication_type": "MARKETING",
        "decision": "OPT-IN",
        "consent_start_date": "2026-01-01",
        "consumer_group": "WEB",
        "source_identifier": "R1",
        "source_system_id": 3,
        "etl_timestamp": "2026-01-02",
        "active": True,
        **overrides,
    }


def make_registry_rows(*source_ids: int) -> list[dict]:
    """Return an active registry row for each source ID."""
    return [
        {
            "source_system_id": source_id,
            "source_description": f"SOURCE {source_id}",
            "is_active": True,
        }
        for source_id in source_ids
    ]


def make_dnc_entry(
    record_id: str | None, phone: str, loaded_at: str, **overrides: object
) -> dict:
    return {
        "dnc_phone_id": record_id,
        "phone_number": phone,
        "dnc_list": "STATE",
        "start_date": "2025-01-01",
        "dnc_etl_tag_upd": int(f"{parse_datetime(loaded_at):%Y%m%d%H%M%S}0001"),
        "landed_at": loaded_at,
        **overrides,
    }


def lead(
    record_id: str, email: str | None, loaded_at: str, **overrides: object
) -> dict:
    return {
        "external_lead_id": record_id,
        "email": email,
        "source": "KIOSK",
        "etl_insert_date": loaded_at,
        "landed_at": loaded_at,
        **overrides,
    }


def message(keyword: str | None, timestamp: str, **overrides: object) -> dict:
    return {
        "subscriberid": "S1",
        "mobile": "290-555-0100",
        "sharedkeyword": keyword,
        "shortcode": "59595",
        "outbound": True,
        "actiondatetime": timestamp,
        "modifieddatetime": timestamp,
        "landed_at": timestamp,
        **overrides,
    }


def make_log_entry(
    step_name: str, status: str, timestamp: str, **overrides: object
) -> dict:
    return {
        "invocation_id": timestamp,
        "node_id": f"model.consent.{step_name}",
        "resource_type": "model",
        "node_name": step_name,
        "status": status,
        "execution_seconds": 1.0,
        "message": "",
        "logged_at": timestamp,
        **overrides,
    }
