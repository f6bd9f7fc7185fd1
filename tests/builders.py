"""Builders for input tables. All records, addresses and corrupted payloads in the tests are synthetic."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aliquot.consumers import Consumer
from aliquot.schemas import INPUT_TABLES

NOON = datetime(2024, 10, 1, 12, tzinfo=UTC)


def write_rows(path, table_name, rows):
    """Write tuples to a single Parquet file using the input table's schema."""
    schema = to_arrow_schema(INPUT_TABLES[table_name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_dataset(data_dir, **tables):
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_rows(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def quote_payload(text):
    return json.dumps(text, ensure_ascii=False).encode()


def encode_wire_field(field_number, content):
    """Encode a length-delimited protobuf field. The content must be under 128 bytes."""
    return bytes([field_number * 8 + 2, len(content)]) + content


def encode_clinical_batch(*samples):
    """Encode (primary ID, name) pairs as a protobuf payload."""
    return b"".join(
        encode_wire_field(
            1,
            encode_wire_field(1, primary_id.encode())
            + encode_wire_field(2, name.encode()),
        )
        for primary_id, name in samples
    )


def message(seq, kind, payload, ts=NOON):
    """Build a bus message row. Non-bytes payloads are encoded as quoted JSON."""
    data = payload if isinstance(payload, bytes) else quote_payload(json.dumps(payload))
    return seq, ts, getattr(Consumer(), kind), data


def sample(primary_id, request_id="R1", **fields):
    return {
        "primaryId": primary_id,
        "additionalProperties": {"igoRequestId": request_id},
        **fields,
    }
