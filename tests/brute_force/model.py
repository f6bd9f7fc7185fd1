"""In-memory model of a data directory, with shared views for computing expected results."""

import json
from collections import defaultdict
from datetime import timedelta
from functools import cache, cached_property
from types import SimpleNamespace as Row

import pyarrow.parquet as pq

from tests.brute_force import records
from tests.brute_force.records import RejectedRecordError, is_safe_key, record_id


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def normalize_text(text):
    return text.strip(" ").lower()


def size(text):
    return len(text.encode())


def drop_nulls(items):
    return [item for item in items or [] if item is not None]


def distinct_filled(values):
    return len({value for value in values if value})


def stamp(timestamp):
    return (timestamp - timedelta(hours=5)).strftime("%Y-%m-%d %H:%M:%S")


def seconds_between(start, end):
    return None if end is None else (end - start) // timedelta(seconds=1)


def entity_from_key(key):
    return next(
        (name for name in ("request", "sample") if key.endswith(f"{name}.json")), None
    )


def split_request(request, embed=False):
    header = request if embed else request | {"samples": None}
    return [
        ("request", header),
        *(("sample", sample) for sample in request["samples"] or []),
    ]


def decode(row, json_text):
    """Decode a bus row and its JSON text into a message with rejection reason, history and writes."""
    message = Row(
        seq=row.seq, ts=row.ts, subject=row.subject, data=row.data, text=json_text
    )
    message.kind = records.KIND_BY_SUBJECT.get(row.subject, "ignored")
    message.reason = message.history = None
    entity_records = []
    try:
        if message.kind.startswith("clinical"):
            entity_records = [
                ("clinical", sample)
                for sample in records.decode_clinical_batch(row.data)
            ]
        elif message.kind != "ignored":
            if json_text is None:
                raise RejectedRecordError("bad_quoting")
            payload = records.normalize(records.load(json_text), message.kind)
            if message.kind == "new_request":
                entity_records = split_request(payload)
            elif not payload:
                raise RejectedRecordError("empty_history")
            else:
                message.history = payload
                entity_records = [(message.kind.removesuffix("_update"), payload[-1])]
    except RejectedRecordError as error:
        message.reason = error.args[0]
    message.writes = [
        Row(
            message=message,
            seq=row.seq,
            pos=pos,
            ts=row.ts,
            kind=message.kind,
            entity=entity,
            record=record,
            id=record_id(record),
            request=records.request_id(record),
            destination="clinical" if entity == "clinical" else "lab",
            key=f"{record_id(record)}_{entity}.json",
        )
        for pos, (entity, record) in enumerate(entity_records)
    ]
    return message


def identifying_fields(entity, body):
    """Extract the six bronze identifier columns from a JSON body."""

    def get_field(parent, name):
        value = parent.get(name) if isinstance(parent, dict) else None
        if isinstance(value, str | None):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    try:
        document = records.load(body)
    except RejectedRecordError:
        document = None
    if entity == "request":
        return (get_field(document, "igoRequestId"), *[None] * 5)
    properties = (
        document.get("additionalProperties") if isinstance(document, dict) else None
    )
    names = (
        "primaryId",
        "sampleName",
        "cmoSampleName",
        "cfDNA2dBarcode",
        "cmoPatientId",
    )
    return (
        get_field(properties, "igoRequestId"),
        *(get_field(document, name) for name in names),
    )


class Model:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        return [
            Row(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def messages(self):
        """Decoded messages, deduplicated and sorted by seq."""
        rows_by_seq = {row.seq: row for row in self.table("bus_messages")}
        return [
            decode(rows_by_seq[seq], records.unquote(rows_by_seq[seq].data))
            for seq in sorted(rows_by_seq)
        ]

    def accepted(self, *kinds):
        return [m for m in self.messages if m.kind in kinds and not m.reason]

    @cached_property
    def writes(self):
        """Writes from all messages, sorted by (seq, pos)."""
        return [write for message in self.messages for write in message.writes]

    @cached_property
    def versions(self):
        """Landed file versions, sorted by (modified_at, version_id)."""
        rows = sorted(
            self.table("landed_files"), key=lambda v: (v.modified_at, v.version_id)
        )
        for row in rows:
            row.file = (row.destination, row.object_key)
            row.stamp = stamp(row.scanned_at)
            row.date = (row.scanned_at - timedelta(hours=5)).date()
            row.entity = entity_from_key(row.object_key)
        return rows

    @cached_property
    def newest(self):
        return {version.file: version for version in self.versions}

    @cached_property
    def raw(self):
        """Non-empty lab file versions with safe keys, in load order."""
        lab_versions = (
            version for version in self.versions if version.destination == "lab"
        )
        ingested = [
            version
            for version in lab_versions
            if is_safe_key(version.object_key) and version.body
        ]
        return sorted(ingested, key=lambda version: version.stamp)

    @cached_property
    def bronze(self):
        rows = [row for row in self.raw if row.entity]
        for row in rows:
            row.ids = identifying_fields(row.entity, row.body)
            row.key = (row.entity, *row.ids[:2])
        return rows

    @cached_property
    def bronze_samples(self):
        return [row for row in self.bronze if row.entity == "sample"]

    @cached_property
    def silver(self):
        """The most recently loaded bronze row for each key, in load order."""
        latest_by_key = {row.key: row for row in self.bronze}
        return [row for row in self.bronze if latest_by_key[row.key] is row]

    def _current(self, entity):
        records_by_id = {}
        for (destination, key), version in self.newest.items():
            record = destination == "lab" and records.judge(version.body, entity)[0]
            if (
                record
                and record_id(record)
                and key == f"{record_id(record)}_{entity}.json"
            ):
                records_by_id[record_id(record)] = record
        return records_by_id

    @cached_property
    def samples(self):
        return self._current("sample")

    @cached_property
    def requests(self):
        return self._current("request")


get_model = cache(Model)
