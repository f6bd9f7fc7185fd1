"""Expected rows for the jobs that read the message bus. JSON documents are represented as dicts."""

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql.types import ArrayType, AtomicType, StructType

from aliquot.plans.receipts import NOTIFICATION_PREFIXES
from aliquot.schemas import REQUEST, SAMPLE
from tests.brute_force import records
from tests.brute_force.model import (
    decode,
    normalize_text,
    group_by,
    identifying_fields,
    seconds_between,
    stamp,
)
from tests.brute_force.records import is_safe_key, record_uuid, request_id

_KINDS = list(records.KIND_BY_SUBJECT.values())
_JSON, _CLINICAL = _KINDS[:3], _KINDS[3:]


def _length(value):
    return None if value is None else len(value)


def _filter_writes(model, *kinds, entity=None):
    return [w for w in model.writes if w.kind in kinds and entity in (None, w.entity)]


def _count_written_samples(message):
    if message.reason or message.history:
        return None
    return sum(write.entity != "request" for write in message.writes)


def _join_sample_names(message):
    return ", ".join(write.record["cmoSampleName"] for write in message.writes)


def _matches_filter(subject, subject_filter):
    tokens, pattern = subject.split("."), subject_filter.split(".")
    if pattern[-1] == ">":
        pattern = pattern[:-1] + ["*"] * max(1, len(tokens) - len(pattern) + 1)
    return len(tokens) == len(pattern) and all(
        p in ("*", t) for t, p in zip(tokens, pattern)
    )


def bus_to_landing(model):
    for file, w in {
        (w.destination, w.key): w for w in model.writes if is_safe_key(w.key)
    }.items():
        yield *file, w.seq, w.pos, w.record, record_uuid(w.record), w.record.get(
            "cmoSampleName"
        )


def new_request_ingest(model):
    for w in _filter_writes(model, "new_request"):
        sample_count = _count_written_samples(w.message)
        yield w.seq, w.pos, w.key, record_uuid(
            w.record
        ), w.request, sample_count, w.record


def request_update_ingest(model):
    for w in _filter_writes(model, "request_update"):
        values = (
            w.record[name] for name in ("requestUuid", "genePanel", "isCmoRequest")
        )
        yield w.seq, w.key, *values, _length(w.record["samples"]), len(
            w.message.history
        ), w.record


def sample_update_ingest(model):
    for w in _filter_writes(model, "sample_update"):
        field_names = ("sampleUuid", "patientUuid", "cmoSampleName", "igoComplete")
        values = (w.record[name] for name in field_names)
        yield w.seq, w.key, w.request, *values, len(w.message.history), w.record


def clinical_ingest(model):
    for w in _filter_writes(model, *_CLINICAL):
        yield w.seq, w.pos, w.kind, w.id, w.record["cmoSampleName"], w.key, w.record


def resumable_ingest(model):
    for w in model.writes:
        yield w.seq, w.pos, w.kind, w.ts, w.destination, w.key, w.record


def bus_to_silver(model):
    silver = {}
    for w in sorted(_filter_writes(model, *_JSON), key=lambda write: stamp(write.ts)):
        ids = identifying_fields(w.entity, json.dumps(w.record))
        silver[w.entity, ids[:2]] = (w.entity, *ids, stamp(w.ts), w.seq, w.record)
    return silver.values()


def bus_to_silver_via_files(model):
    writes = [
        w for w in _filter_writes(model, *_JSON, entity="sample") if is_safe_key(w.key)
    ]
    initial = {w.key: w for w in writes if w.ts < datetime(2024, 11, 1, tzinfo=UTC)}
    changed = {
        key: w
        for key, w in {w.key: w for w in writes}.items()
        if initial.get(key) is not w
    }
    silver = {}
    for load_number, files in enumerate((initial, changed), start=1):
        for w in files.values():
            ids = identifying_fields("sample", json.dumps(w.record))
            silver[ids[:2]] = (*ids, w.record, load_number)
    return silver.values()


def message_log_scan(model):
    for consumer in model.table("bus_consumers"):
        for m in model.messages:
            if _matches_filter(m.subject, consumer.subject_filter):
                yield consumer.consumer, m.seq, m.ts, m.subject, _length(m.data)


def route_by_subject(model):
    for consumer in model.table("bus_consumers"):
        routes = {getattr(consumer, kind): kind for kind in reversed(_KINDS)}
        by_kind = defaultdict(list)
        for m in model.messages:
            by_kind[routes.get(m.subject, "ignored")].append(m)
        for kind, routed in by_kind.items():
            delivered = sum(
                _matches_filter(m.subject, consumer.subject_filter) for m in routed
            )
            yield consumer.consumer, kind, len(routed), delivered, routed[
                0
            ].seq, routed[-1].seq


def reject_undecodable(model):
    return [
        (m.seq, m.ts, m.kind, m.reason, _length(m.data))
        for m in model.messages
        if m.reason
    ]


def message_outcomes(model):
    for m in model.messages:
        if m.reason:
            yield m.seq, m.kind, "error", m.reason, None, None, None, None
        elif m.kind in _CLINICAL:
            yield m.seq, m.kind, "ok", None, None, None, None, len(m.writes)
        elif m.kind in _JSON:
            first_record = m.history[0] if m.history else m.writes[0].record
            ids = (
                request_id(first_record),
                first_record.get("sampleName"),
                m.writes[0].id,
            )
            yield m.seq, m.kind, "ok", None, *ids, _count_written_samples(m)


def notification_outbox(model):
    for m in model.accepted(*_KINDS):
        topic = "clinical" if m.kind in _CLINICAL else m.kind
        record_label = _join_sample_names(m) if m.kind in _CLINICAL else m.writes[0].id
        yield m.seq, topic, record_label, {
            "text": NOTIFICATION_PREFIXES[topic] + record_label
        }


def clinical_name_list(model):
    return [
        (m.seq, m.kind, len(m.writes), _join_sample_names(m))
        for m in model.accepted(*_CLINICAL)
    ]


def sample_field_changes(model):
    def to_string(value):
        if isinstance(value, bool):
            return json.dumps(value)
        return value if isinstance(value, str) else None

    for m in model.accepted("sample_update"):
        for old, new in pairwise(m.history[-2:]):
            for name in new:
                if old[name] != new[name]:
                    yield m.seq, name, new["primaryId"], to_string(
                        old[name]
                    ), to_string(new[name])


def backlog_impact(model):
    pending = group_by(
        (w for w in _filter_writes(model, *_JSON) if is_safe_key(w.key)),
        lambda w: w.key,
    )
    for key, writes in pending.items():
        last_write = writes[-1]
        version = model.newest.get(("lab", key))
        if version is None:
            yield key, len(writes), last_write.seq, None, "create"
            continue
        record, error = records.judge(version.body, last_write.entity)
        effect = (
            "repair" if error else "same" if record == last_write.record else "change"
        )
        yield key, len(writes), last_write.seq, version.version_id, effect


def rejects_replay(model):
    misquoted = [m for m in model.messages if m.reason == "bad_quoting"]
    replayed = [decode(m, records.decode_utf8(m.data) or "") for m in misquoted]
    recovered = [w for m in replayed for w in m.writes]
    writes = sorted(model.writes + recovered, key=lambda w: (w.seq, w.pos))
    n_latest = Counter(w.seq for w in {w.key: w for w in writes}.values())
    return [
        (m.seq, m.kind, m.reason or "recovered", len(m.writes), n_latest[m.seq])
        for m in replayed
    ]


def parent_id_mismatch(model):
    for w in _filter_writes(model, "new_request", entity="sample"):
        parent_id = w.message.writes[0].id
        declared_id = w.request
        if declared_id != parent_id:
            if not declared_id:
                reason = "absent" if declared_id is None else "empty"
            else:
                reason = (
                    "spelling"
                    if normalize_text(declared_id) == normalize_text(parent_id)
                    else "other_request"
                )
            yield w.seq, w.pos, w.id, parent_id, declared_id, reason


def stale_history_overwrites(model):
    for key, writes in group_by(
        _filter_writes(model, *_JSON[1:]), lambda w: w.key
    ).items():
        max_length, max_length_seq = 0, None
        for w in writes:
            length = len(w.message.history)
            if length < max_length:
                yield w.seq, key, length, max_length, max_length_seq, w is writes[-1]
            elif length > max_length:
                max_length, max_length_seq = length, w.seq


def unknown_field_census(model):
    def iter_unknown_fields(value, schema, parent):
        if isinstance(schema, ArrayType):
            for item in value or []:
                yield from iter_unknown_fields(item, schema.elementType, parent)
        elif isinstance(schema, StructType):
            parent = (
                "request"
                if schema == REQUEST
                else "sample" if schema == SAMPLE else parent
            )
            for name, child in (value or {}).items():
                if name in schema.names:
                    yield from iter_unknown_fields(
                        child, schema[name].dataType, f"{parent}.{name}"
                    )
                else:
                    yield parent, name

    messages_by_field = defaultdict(list)
    for m in model.accepted(*_JSON):
        for field in iter_unknown_fields(
            json.loads(m.text), records.SCHEMAS[m.kind], ""
        ):
            messages_by_field[field].append(m)
    for field, messages in messages_by_field.items():
        times = [m.ts for m in messages]
        yield *field, len(messages), len({m.seq for m in messages}), min(times), max(
            times
        )


def duplicate_messages(model):
    groups = group_by(model.table("bus_messages"), lambda row: (row.subject, row.data))
    for (subject, data), rows in groups.items():
        seqs = {row.seq for row in rows}
        if len(rows) > 1:
            duplicate_bytes = (len(rows) - 1) * len(data or b"")
            yield min(seqs), max(seqs), subject, len(seqs), len(rows) - len(
                seqs
            ), duplicate_bytes


def defaulted_field_profile(model):
    counts = defaultdict(lambda: [0, 0, 0, 0])
    for m in model.accepted("new_request", "sample_update"):
        payload = json.loads(m.text)
        for sample in (
            payload[-1:] if m.history else (payload or {}).get("samples") or []
        ):
            for name in SAMPLE.names:
                if name not in (sample or {}):
                    state = 0
                else:
                    state = (
                        1
                        if sample[name] is None
                        else 2 if sample[name] in ("", [], {}) else 3
                    )
                counts[m.kind, name][state] += 1
    return [(*key, *state_counts) for key, state_counts in counts.items()]


def clinical_sample_match(model):
    for primary_id, writes in group_by(
        _filter_writes(model, *_CLINICAL), lambda w: w.id
    ).items():
        if primary_id:
            release_times = [w.ts for w in writes if w.kind == "clinical_release"]
            name = writes[-1].record["cmoSampleName"]
            lab_name = model.samples.get(primary_id, {}).get("cmoSampleName")
            status = (
                "unknown_sample"
                if lab_name is None
                else "match" if lab_name == name else "name_differs"
            )
            counts = len(release_times), len(writes) - len(release_times)
            yield primary_id, *counts, min(
                release_times, default=None
            ), name, lab_name, status


def stream_hourly_health(model):
    hour_start = {"minute": 0, "second": 0, "microsecond": 0}
    groups = group_by(model.messages, lambda m: (m.ts.replace(**hour_start), m.kind))
    for key, messages in groups.items():
        metrics = [
            (1, int(bool(m.reason)), len(m.writes), len(m.data or b""))
            for m in messages
        ]
        yield *key, *map(sum, zip(*metrics))


def stream_release_latency(model):
    releases_by_sample = group_by(
        _filter_writes(model, "clinical_release"), lambda w: w.id
    )
    orders_by_sample = group_by(
        _filter_writes(model, "new_request", entity="sample"), lambda w: w.id
    )
    for primary_id, orders in orders_by_sample.items():
        if primary_id:
            ordered_at = min(w.ts for w in orders)
            window_end = ordered_at + timedelta(days=30)
            times = [
                w.ts
                for w in releases_by_sample[primary_id]
                if ordered_at <= w.ts <= window_end
            ]
            released_at = min(times, default=None)
            yield primary_id, ordered_at, released_at, seconds_between(
                ordered_at, released_at
            )


def stream_request_progress(model):
    states = {w.id: w for w in _filter_writes(model, *_JSON, entity="sample") if w.id}
    for request, samples in group_by(states.values(), lambda w: w.request).items():
        complete = sum(w.record["igoComplete"] for w in samples)
        yield request, len(samples), complete, complete == len(samples), max(
            w.seq for w in samples
        )


def stream_update_recipients(model):
    contacts = {}
    for row in model.table("stored_requests"):
        if record := records.judge(row.request_json, "request")[0]:
            contacts[row.igo_request_id] = ("stored", None, record["investigatorEmail"])
    for w in model.writes:
        if w.entity == "request":
            contacts[w.id] = ("bus", w.seq, w.record["investigatorEmail"])
        elif w.kind == "sample_update":
            contact = w.request and contacts.get(w.request)
            yield w.seq, w.id, w.request, *(contact or ("none", None, None))


def sample_rename_chains(model):
    renames = {}
    for m in model.accepted("sample_update"):
        for old, new in pairwise(record["primaryId"] for record in m.history):
            if old and new and old != new:
                renames[old] = new
    for old, new in renames.items():
        final, hops = new, 1
        while final in renames and hops <= len(renames):
            final, hops = renames[final], hops + 1
        yield (
            (old, new, None, None, True)
            if final in renames
            else (old, new, final, hops, False)
        )


def unquote_payload(model):
    return [(m.seq, m.kind, m.text) for m in model.messages if m.kind in _JSON]


def decode_json(model):
    for m in model.messages:
        if m.kind in _JSON:
            yield m.seq, m.kind, m.reason, _length(m.history), len(m.writes)


def decode_protobuf(model):
    for m in model.messages:
        if m.kind in _CLINICAL:
            yield m.seq, m.kind, m.reason, _length(m.data), len(m.writes)


def _scalar_values(write):
    schema = records.SCHEMAS[write.entity]
    return [
        write.record[field.name]
        for field in schema
        if isinstance(field.dataType, AtomicType)
    ]


def request_header(model):
    return [
        (w.seq, *_scalar_values(w))
        for w in _filter_writes(model, "new_request", entity="request")
    ]


def request_samples(model):
    writes = _filter_writes(model, "new_request", entity="sample")
    return [(w.seq, w.pos, w.request, *_scalar_values(w)) for w in writes]


def request_last_version(model):
    return [
        (w.seq, *_scalar_values(w)) for w in _filter_writes(model, "request_update")
    ]


def sample_last_version(model):
    return [
        (w.seq, w.request, *_scalar_values(w))
        for w in _filter_writes(model, "sample_update")
    ]


def clinical_samples(model):
    return [
        (w.seq, w.pos, w.kind, w.ts, *w.record.values())
        for w in _filter_writes(model, *_CLINICAL)
    ]


def samples_written(model):
    for m in model.accepted("new_request", *_CLINICAL):
        files = {w.key for w in m.writes if w.entity != "request"}
        yield m.seq, m.kind, _count_written_samples(m), len(files)


def document_keys(model):
    return [
        (w.seq, w.pos, w.destination, w.key, is_safe_key(w.key)) for w in model.writes
    ]


_JSON_TYPES = {dict: "object", list: "array", str: "text", bool: "boolean"}
_EXPECTED_TYPES = {
    "struct": "object",
    "string": "text",
    "double": "number",
    "long": "integer",
}


def _iter_validation_errors(value, schema, path, reason):
    expected = (
        "uuid"
        if path.endswith("Uuid")
        else _EXPECTED_TYPES.get(schema.typeName(), schema.typeName())
    )
    actual = _JSON_TYPES.get(type(value), "number")
    if actual == expected == "object":
        for field in schema:
            field_path = f"{path}.{field.name}"
            yield from _iter_validation_errors(
                value.get(field.name), field.dataType, field_path, reason
            )
    elif actual == expected == "array":
        for index, element in enumerate(value):
            yield from _iter_validation_errors(
                element, schema.elementType, f"{path}[{index}]", reason
            )
    elif (expected, actual) == ("uuid", "text"):
        if reason == "bad_uuid" and records.canonicalize_uuid(value) is None:
            yield path, expected, actual, value
    elif (
        value is not None
        and actual != expected
        and (expected, type(value)) != ("integer", int)
    ):
        yield path, expected, actual, value if actual == "text" else None


def reject_causes(model):
    for m in (message for message in model.messages if message.reason):
        try:
            value = records.load(m.text) if m.kind in _JSON else None
        except records.RejectedRecordError:
            value = None
        errors = list(
            _iter_validation_errors(
                value, records.SCHEMAS.get(m.kind, REQUEST), "$", m.reason
            )
        )
        for path, *details in errors or [("", None, None, None)]:
            yield m.seq, path, m.kind, m.reason, *details
