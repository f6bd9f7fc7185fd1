"""Expected rows for the document and table jobs. JSON documents are represented as dicts."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise

from tests.brute_force import records
from tests.brute_force.model import (
    distinct_filled,
    group_by,
    drop_nulls,
    seconds_between,
    size,
    split_request,
)
from tests.brute_force.records import is_safe_key, record_uuid, record_id


def _valid_records(model):
    for row in sorted(model.table("request_records"), key=lambda row: row.record_id):
        try:
            yield row.record_id, records.normalize(row.request, "request")
        except records.RejectedRecordError:
            continue


def _candidates_by_key(model, embed):
    by_key = defaultdict(list)
    for source_record_id, request in _valid_records(model):
        for pos, (entity, record) in enumerate(split_request(request, embed)):
            by_key[f"{record_id(record)}_{entity}.json"].append(
                (source_record_id, pos, record)
            )
    return by_key


def _delete_calls_by_file(model):
    calls = (call for call in model.table("object_calls") if call.verb == "delete")
    return group_by(calls, lambda call: (call.destination, call.object_key))


def _read_calls(model):
    return [
        c
        for c in model.table("object_calls")
        if c.verb in ("get_request", "get_sample")
    ]


def _table_values(row):
    return (*(row.ids if row.entity == "sample" else row.ids[:1]), row.body, row.stamp)


def document_export(model):
    for key, candidates in _candidates_by_key(model, embed=False).items():
        source_record_id, pos, record = candidates[-1]
        status = "written" if is_safe_key(key) else "unsafe_key"
        metadata = record_uuid(record), record["genePanel"]
        yield key, source_record_id, pos, len(candidates), status, *metadata, record


def document_round_trip(model):
    for key, candidates in _candidates_by_key(model, embed=True).items():
        if is_safe_key(key):
            record = candidates[-1][2]
            samples = record.get("samples", [record]) or []
            libraries = [
                library
                for sample in samples
                for library in drop_nulls(sample["libraries"])
            ]
            runs = [run for library in libraries for run in drop_nulls(library["runs"])]
            fastq_count = sum(len(run["fastqs"] or []) for run in runs)
            yield key, record_uuid(record), len(samples), len(
                libraries
            ), fastq_count, True, True


def encode_json(model):
    for source_record_id, request in _valid_records(model):
        yield source_record_id, f"{record_id(request)}_request.json", request


def normalize_uuid(model):
    for row in model.table("request_records"):
        request = row.request or {}
        fields = [(0, "requestUuid", request.get("requestUuid"))]
        for pos, sample in enumerate(request.get("samples") or [], start=1):
            for name in ("sampleUuid", "patientUuid"):
                fields.append((pos, name, (sample or {}).get(name)))
        for pos, name, text in fields:
            yield row.record_id, pos, name, text, records.classify_uuid_format(
                text
            ), records.canonicalize_uuid(text)


def fill_defaults(model):
    for row in model.table("stored_requests"):
        record, reason = records.judge(row.request_json, "request")
        yield "request", row.igo_request_id, None, reason, record
    for row in model.table("stored_samples"):
        record, reason = records.judge(row.sample_json, "sample")
        yield "sample", row.igo_request_id, row.igo_primary_id, reason, record


def document_lookup(model):
    for call in _read_calls(model):
        version = model.newest.get((call.destination, call.object_key))
        record = (
            version and records.judge(version.body, call.verb.removeprefix("get_"))[0]
        )
        if record:
            metadata = record_id(record), record_uuid(record), record["genePanel"]
            yield call.call_id, "ok", *metadata, record
        else:
            yield call.call_id, (
                "malformed" if version else "not_found"
            ), None, None, None, None


def document_purge(model):
    deletions = _delete_calls_by_file(model)
    for file, version in model.newest.items():
        if file[0] in ("lab", "clinical") and is_safe_key(file[1]):
            yield *file, len(deletions[file]), (
                None if deletions[file] else size(version.body)
            )


def purge_manifest(model):
    for destination, key, delete_count, _ in document_purge(model):
        if delete_count:
            version = model.newest[destination, key]
            yield destination, key, version.version_id, size(version.body), delete_count


def document_version_at_call(model):
    versions_by_file = group_by(model.versions, lambda version: version.file)
    deletions = _delete_calls_by_file(model)
    for call in _read_calls(model):
        file = (call.destination, call.object_key)
        earlier = [v for v in versions_by_file[file] if v.modified_at <= call.called_at]
        later = versions_by_file[file][len(earlier) :]
        if not earlier:
            yield call.call_id, "absent", None, None
        elif any(
            earlier[-1].modified_at < d.called_at <= call.called_at
            for d in deletions[file]
        ):
            yield call.call_id, "deleted", None, None
        else:
            replaced_at = later[0].modified_at if later else None
            yield call.call_id, "served", earlier[-1].version_id, replaced_at


def purge_leftovers(model):
    deletions = _delete_calls_by_file(model)
    silver_counts = Counter(row.file for row in model.silver)
    for file, rows in group_by(model.raw, lambda row: row.file).items():
        last_modified_at = model.newest[file].modified_at
        delete_times = [
            call.called_at
            for call in deletions[file]
            if call.called_at > last_modified_at
        ]
        if delete_times:
            yield file[1], min(delete_times), len(rows), sum(
                size(row.body) for row in rows
            ), silver_counts[file]


def bronze_raw(model):
    for r in model.raw:
        lineage = f"/landing/lab/{r.object_key}", "/landing/lab", r.object_key
        yield r.version_id, *lineage, r.stamp, r.date, r.body, size(
            r.body
        ), r.modified_at


def file_lineage(model):
    return [(row[0], row[2], row[1], row[3], *row[7:]) for row in bronze_raw(model)]


def split_by_suffix(model):
    return [(row.version_id, row.object_key, row.entity) for row in model.raw]


def ingest_stamp(model):
    versions_per_load = Counter((v.scanned_at, v.stamp, v.date) for v in model.versions)
    return [(*load, version_count) for load, version_count in versions_per_load.items()]


def bronze_requests(model):
    return [
        (row.version_id, *_table_values(row))
        for row in model.bronze
        if row.entity == "request"
    ]


def bronze_samples(model):
    return [(row.version_id, *_table_values(row)) for row in model.bronze_samples]


def bronze_append(model):
    return [(row.version_id, *row.key, row.stamp) for row in model.bronze]


def silver_requests(model):
    return [_table_values(row) for row in model.silver if row.entity == "request"]


def silver_samples(model):
    return [_table_values(row) for row in model.silver if row.entity == "sample"]


def _merged(stored_rows, updates, num_key_columns):
    stored = [tuple(vars(row).values()) for row in stored_rows]
    table = {row[:num_key_columns]: (*row, "untouched") for row in stored}
    for update in updates:
        existing = table.get(update[:num_key_columns])
        if existing and update[-1] < existing[-2]:
            table[update[:num_key_columns]] = (*existing[:-1], "stale")
        else:
            table[update[:num_key_columns]] = (
                *update,
                "updated" if existing else "inserted",
            )
    return table.values()


def silver_requests_merge(model):
    return _merged(model.table("stored_requests"), silver_requests(model), 1)


def silver_samples_merge(model):
    return _merged(model.table("stored_samples"), silver_samples(model), 2)


def table_load_restart(model):
    rows = [("bronze_raw", row) for row in model.raw]
    rows += [(f"bronze_{row.entity}s", row) for row in model.bronze]
    rows += [(f"silver_{row.entity}s", row) for row in model.silver]
    for key, daily_rows in group_by(rows, lambda pair: (pair[0], pair[1].date)).items():
        sizes, timestamps = zip(*((size(row.body), row.stamp) for _, row in daily_rows))
        yield *key, len(daily_rows), sum(sizes), max(timestamps)


def sample_history_scd2(model):
    for key, rows in group_by(model.bronze_samples, lambda row: row.ids[:2]).items():
        periods = [list(group) for _, group in groupby(rows, lambda row: row.body)]
        for period_number, (period, next_period) in enumerate(
            pairwise([*periods, None]), start=1
        ):
            first = period[0]
            valid_to = next_period and next_period[0].stamp
            yield *key, period_number, first.version_id, first.ids[
                3
            ], first.stamp, valid_to, len(period)


def samples_as_of(model):
    for snapshot_date in (date(2024, 3, 31), date(2024, 6, 30), date(2024, 9, 30)):
        for row in {
            row.key: row for row in model.bronze_samples if row.date <= snapshot_date
        }.values():
            yield snapshot_date, *row.ids[:2], row.version_id, row.ids[3], row.ids[
                5
            ], row.stamp


def silver_daily_changes(model):
    latest_bodies, row_counts = {}, Counter()
    for (entity, day), rows in group_by(
        model.bronze, lambda row: (row.entity, row.date)
    ).items():
        counts = [0, 0, 0]
        for row in rows:
            counts[
                (
                    0
                    if row.key not in latest_bodies
                    else 1 if latest_bodies[row.key] != row.body else 2
                )
            ] += 1
            latest_bodies[row.key] = row.body
        row_counts[entity] += counts[0]
        yield entity, day, *counts, len({row.key for row in rows}), row_counts[entity]


def raw_retention(model):
    silver_version_ids = {row.version_id for row in model.silver}
    for day, rows in group_by(model.raw, lambda row: row.date).items():
        is_recent = model.raw[-1].date - day <= timedelta(days=90)
        retained_sizes = [
            size(row.body)
            for row in rows
            if is_recent or row.version_id in silver_version_ids
        ]
        yield day, len(rows), sum(size(row.body) for row in rows), len(
            retained_sizes
        ), sum(retained_sizes)


def moved_samples(model):
    for primary_id, rows in group_by(model.silver, lambda row: row.ids[1]).items():
        if primary_id and len(rows) > 1:
            for row in rows:
                yield primary_id, row.ids[0], row.stamp, row is rows[-1], rows[-1].ids[
                    0
                ]


def silver_order_audit(model):
    for key, rows in group_by(model.bronze, lambda row: row.key).items():
        last_loaded, last_modified = rows[-1], max(
            rows, key=lambda row: (row.modified_at, row.version_id)
        )
        tie_count = len({row.body for row in rows if row.stamp == last_loaded.stamp})
        if tie_count > 1 or last_loaded.body != last_modified.body:
            yield *key, tie_count, last_loaded.version_id, last_modified.version_id, last_loaded.body != last_modified.body


def _find_landing_problem(version):
    if not is_safe_key(version.object_key):
        return "unsafe_key", None
    if not version.body:
        return "empty", None
    if not version.entity:
        return "unclaimed", None
    record, reason = records.judge(version.body, version.entity)
    if reason or not record_id(record):
        return reason or "no_id", None
    expected_key = f"{record_id(record)}_{version.entity}.json"
    return None if expected_key == version.object_key else ("misnamed", expected_key)


def landing_audit(model):
    for (destination, key), version in model.newest.items():
        if destination == "lab" and (problem := _find_landing_problem(version)):
            yield key, version.version_id, *problem


def request_sample_rollup(model):
    for request_id, rows in group_by(model.silver, lambda row: row.ids[0]).items():
        samples = [row.ids for row in rows if row.entity == "sample"]
        has_request = len(rows) > len(samples)
        status = (
            "no_request" if not has_request else "matched" if samples else "no_samples"
        )
        patient_count = distinct_filled(ids[5] for ids in samples)
        barcoded_count = sum(bool(ids[4]) for ids in samples)
        yield request_id, status, len(samples), patient_count, barcoded_count, rows[
            -1
        ].stamp


def sample_turnaround(model):
    sorted_samples = sorted(
        model.bronze_samples, key=lambda row: (row.modified_at, row.version_id)
    )
    for primary_id, rows in group_by(sorted_samples, lambda row: row.ids[1]).items():
        if primary_id:
            complete_flags = [
                records.load(row.body).get("igoComplete") is True for row in rows
            ]
            first_seen_at = rows[0].modified_at
            completed_at = (
                rows[complete_flags.index(True)].modified_at
                if any(complete_flags)
                else None
            )
            reopen_count = sum(
                before and not after for before, after in pairwise(complete_flags)
            )
            yield primary_id, len(rows), first_seen_at, completed_at, seconds_between(
                first_seen_at, completed_at
            ), reopen_count


def stream_write_bursts(model):
    for file, versions in group_by(
        model.versions, lambda version: version.file
    ).items():
        bursts = [versions[:1]]
        for previous, version in pairwise(versions):
            if version.modified_at - previous.modified_at > timedelta(seconds=600):
                bursts.append([])
            bursts[-1].append(version)
        for burst in bursts:
            if len(burst) >= 3:
                time_range = burst[0].modified_at, burst[-1].modified_at
                yield *file, *time_range, len(burst), sum(
                    size(version.body) for version in burst
                )


def request_reassembly(model):
    sample_ids_by_request = group_by(
        sorted(model.samples),
        lambda primary_id: records.request_id(model.samples[primary_id]),
    )
    for request_id, request in model.requests.items():
        sample_ids = sample_ids_by_request[request_id]
        keys = [
            f"{request_id}_request.json",
            *(f"{primary_id}_sample.json" for primary_id in sample_ids),
        ]
        last_modified_at = max(model.newest["lab", key].modified_at for key in keys)
        body = request | {
            "samples": [model.samples[primary_id] for primary_id in sample_ids]
        }
        yield request_id, len(sample_ids), ",".join(sample_ids), last_modified_at, body
