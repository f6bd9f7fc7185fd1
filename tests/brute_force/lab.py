"""Expected rows for the reports on current samples and requests."""

import re
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product

from tests.brute_force.model import (
    distinct_filled,
    normalize_text,
    group_by,
    drop_nulls,
)
from tests.brute_force.records import NIL_UUID, request_id


def _runs(sample):
    for library_pos, library in enumerate(sample["libraries"] or []):
        for run_pos, run in enumerate(library and library["runs"] or []):
            if run:
                yield library_pos, library, run_pos, run


def _count_patients_and_requests(samples):
    patient_count = distinct_filled(sample["cmoPatientId"] for sample in samples)
    return patient_count, distinct_filled(map(request_id, samples))


def _parse_date(text):
    try:
        parsed = date.fromisoformat(text)
        return parsed if parsed.isoformat() == text else None
    except ValueError:
        return None


def _mean(numbers):
    return statistics.fmean(numbers) if numbers else None


def _bfs_levels(sources, groups_by_node):
    """Yield BFS levels, each mapping a node to the smallest source node at that distance."""
    nodes_by_group = defaultdict(list)
    for node, groups in groups_by_node.items():
        for group in groups:
            nodes_by_group[group].append(node)
    frontier = {source: source for source in sources}
    visited = set(sources)
    while frontier:
        yield frontier
        next_frontier = {}
        for node, source in frontier.items():
            for neighbour in {
                n for group in groups_by_node[node] for n in nodes_by_group[group]
            } - visited:
                next_frontier[neighbour] = min(
                    source, next_frontier.get(neighbour, source)
                )
        visited.update(next_frontier)
        frontier = next_frontier


def embedded_sample_drift(model):
    for igo_request_id, record in model.requests.items():
        for pos, embedded in enumerate(record["samples"] or []):
            standalone = model.samples.get(embedded["primaryId"])
            differing_fields = standalone and ",".join(
                name for name in standalone if standalone[name] != embedded[name]
            )
            status = (
                "missing"
                if not standalone
                else "differs" if differing_fields else "same"
            )
            yield igo_request_id, pos, embedded[
                "primaryId"
            ], status, differing_fields or None


def patient_conflicts(model):
    for patient_id, samples in group_by(
        model.samples.values(), lambda s: s["cmoPatientId"]
    ).items():
        for field, default in (("sex", ""), ("species", ""), ("patientUuid", NIL_UUID)):
            value_counts = Counter(normalize_text(sample[field]) for sample in samples)
            del value_counts[default]
            if patient_id and len(value_counts) > 1:
                most_common = max(sorted(value_counts), key=value_counts.get)
                conflict_count = value_counts.total() - value_counts[most_common]
                yield patient_id, field, len(
                    value_counts
                ), value_counts.total(), most_common, conflict_count


def identifier_collisions(model):
    samples_by_identifier = defaultdict(list)
    for sample in model.samples.values():
        for field in ("cfDNA2dBarcode", "tubeId", "cmoSampleName", "sampleUuid"):
            if sample[field] != (NIL_UUID if field == "sampleUuid" else ""):
                samples_by_identifier[field, sample[field]].append(sample)
    for key, samples in samples_by_identifier.items():
        ids = [sample["primaryId"] for sample in samples]
        if len(ids) > 1:
            yield *key, len(ids), *_count_patients_and_requests(samples), min(ids), max(
                ids
            )


def sample_catalog(model):
    for primary_id, sample in model.samples.items():
        request = model.requests.get(request_id(sample), {})
        year = sample["collectionYear"]
        run_dates = [_parse_date(run["runDate"]) for *_, run in _runs(sample)]
        yield (
            primary_id,
            request_id(sample),
            sample["cmoPatientId"],
            sample["igoComplete"],
            request.get("igoProjectId"),
            request.get("labHeadName"),
            int(year) if re.fullmatch("[0-9]{4}", year) else None,
            len(drop_nulls(sample["libraries"])),
            len(run_dates),
            max(drop_nulls(run_dates), default=None),
        )


def fastq_manifest(model):
    rows = []
    for primary_id, sample in model.samples.items():
        for library_pos, library, run_pos, run in _runs(sample):
            lanes = ",".join(map(str, sorted(set(run["flowCellLanes"] or []))))
            metadata = (
                request_id(sample),
                library["libraryIgoId"],
                run["runId"],
                run["flowCellId"],
            )
            for pos, path in enumerate(run["fastqs"] or []):
                if path:
                    rows.append(
                        (primary_id, library_pos, run_pos, pos, *metadata, lanes, path)
                    )
    path_counts = Counter(row[-1] for row in rows)
    return [(*row, path_counts[row[-1]]) for row in rows]


def flow_cell_lane_load(model):
    entries_by_lane = defaultdict(list)
    for primary_id, sample in model.samples.items():
        for _, library, _, run in _runs(sample):
            for lane in set(run["flowCellId"] and run["flowCellLanes"] or []):
                entry = (
                    (primary_id, library["libraryIgoId"]),
                    primary_id,
                    request_id(sample),
                )
                entries_by_lane[run["flowCellId"], lane].append(entry)
    for key, entries in entries_by_lane.items():
        yield *key, len(entries), *map(distinct_filled, zip(*entries))


def qc_decision_summary(model):
    groups = defaultdict(list)
    for primary_id, sample in model.samples.items():
        for report in drop_nulls(sample["qcReports"]):
            entry = primary_id, normalize_text(report["investigatorDecision"])
            groups[sample["genePanel"], report["qcReportType"]].append(entry)
    for key, entries in groups.items():
        ids, decisions = zip(*entries)
        counts = [decisions.count(decision) for decision in ("pass", "retry", "fail")]
        failure_rate = counts[2] / sum(counts) if any(counts) else None
        yield *key, len(ids), len(set(ids)), *counts, len(ids) - sum(
            counts
        ), failure_rate


def library_yield_stats(model):
    groups = defaultdict(list)
    for sample in model.samples.values():
        for library in drop_nulls(sample["libraries"]):
            groups[sample["baitSet"], sample["preservation"]].append(library)
    for key, libraries in groups.items():
        concentrations = (library["libraryConcentrationNgul"] for library in libraries)
        measured = [float(value) for value in concentrations if value > 0]
        raw_inputs = [library["captureInputNg"].strip(" ") for library in libraries]
        capture_inputs = [
            float(text)
            for text in raw_inputs
            if re.fullmatch(r"[0-9]+(\.[0-9]+)?", text)
        ]
        median = statistics.median(measured) if measured else None
        stddev = statistics.stdev(measured) if len(measured) > 1 else None
        concentration_stats = len(measured), _mean(measured), median, stddev
        yield *key, len(libraries), *concentration_stats, len(capture_inputs), _mean(
            capture_inputs
        )


def tumor_normal_pairs(model):
    by_status = group_by(
        model.samples.values(), lambda sample: normalize_text(sample["tumorOrNormal"])
    )
    normals = group_by(by_status["normal"], lambda s: (s["cmoPatientId"], s["baitSet"]))
    for tumor in by_status["tumor"]:
        join_key, tumor_request_id = (
            tumor["cmoPatientId"],
            tumor["baitSet"],
        ), request_id(tumor)
        candidates = normals[join_key] if all(join_key) else []
        ranked = sorted(
            (
                not tumor_request_id or request_id(normal) != tumor_request_id,
                normal["primaryId"],
            )
            for normal in candidates
        )
        best_match = (ranked[0][1], not ranked[0][0]) if ranked else (None, None)
        yield tumor["primaryId"], join_key[0], len(candidates), *best_match


def request_access_list(model):
    for igo_request_id, record in model.requests.items():
        fields_by_email = defaultdict(list)
        for field in (name for name in record if "Email" in name):
            for email in {
                normalize_text(token)
                for token in re.split("[,;]", record[field])
                if "@" in token
            }:
                fields_by_email[email].append(field)
        for email, fields in fields_by_email.items():
            access_flags = "dataAccessEmails" in fields, "qcAccessEmails" in fields
            yield igo_request_id, email, ",".join(fields), *access_flags


def alias_crosswalk(model):
    targets_by_alias = defaultdict(dict)
    for primary_id, sample in model.samples.items():
        for entity, target in (
            ("sample", primary_id),
            ("patient", sample["cmoPatientId"]),
        ):
            for alias in drop_nulls(sample[f"{entity}Aliases"]):
                if alias["value"] and target:
                    targets_by_alias[entity, alias["namespace"], alias["value"]][
                        primary_id
                    ] = target
    for key, by_sample in targets_by_alias.items():
        targets = set(by_sample.values())
        yield *key, len(targets), len(by_sample), (
            min(targets) if len(targets) == 1 else None
        )


def cohort_cube(model):
    cells = defaultdict(list)
    for sample in model.samples.values():
        dimensions = (
            sample["oncotreeCode"],
            sample["genePanel"],
            normalize_text(sample["tumorOrNormal"]),
        )
        for cell in product(*((value, None) for value in dimensions)):
            cells[cell].append(sample)
    for cell, samples in cells.items():
        complete_count = sum(sample["igoComplete"] for sample in samples)
        yield *cell, len(samples), complete_count, *_count_patients_and_requests(
            samples
        )


def patient_identity_clusters(model):
    match_keys = defaultdict(set)
    sample_counts = Counter()
    for sample in model.samples.values():
        if patient_id := sample["cmoPatientId"]:
            sample_counts[patient_id] += 1
            match_keys[patient_id] |= {sample["patientUuid"]} - {NIL_UUID}
            aliases = drop_nulls(sample["patientAliases"])
            match_keys[patient_id] |= {
                tuple(alias.values()) for alias in aliases if alias["value"]
            }
    patients_per_key = Counter(key for keys in match_keys.values() for key in keys)
    linked = {
        p: keys
        for p, keys in match_keys.items()
        if any(patients_per_key[key] > 1 for key in keys)
    }
    visited = set()
    for patient_id in sorted(match_keys):
        if patient_id not in visited:
            levels = (
                _bfs_levels([patient_id], linked)
                if patient_id in linked
                else [[patient_id]]
            )
            cluster = [member for level in levels for member in level]
            visited.update(cluster)
            for member in cluster:
                yield member, patient_id, len(cluster), sum(
                    sample_counts[other] for other in cluster
                )


def pool_exposure_hops(model):
    pools_by_sample, sources = {}, []
    for primary_id, sample in model.samples.items():
        libraries = drop_nulls(sample["libraries"])
        pools_by_sample[primary_id] = {
            library["captureName"] for library in libraries
        } - {""}
        for report in drop_nulls(sample["qcReports"]):
            qc_result = normalize_text(report["qcReportType"]), normalize_text(
                report["investigatorDecision"]
            )
            if qc_result == ("pool", "fail"):
                sources.append(primary_id)
    for hops, level in enumerate(_bfs_levels(sources, pools_by_sample)):
        for primary_id, source in level.items():
            yield primary_id, hops, source


def similar_requests(model):
    patients = defaultdict(set)
    for row in model.silver:
        if row.ids[0] and row.ids[5]:
            patients[row.ids[0]].add(row.ids[5])
    for a, b in combinations(sorted(r for r in patients if len(patients[r]) >= 3), 2):
        intersection_size = len(patients[a] & patients[b])
        union_size = len(patients[a] | patients[b])
        if 2 * intersection_size >= union_size:
            yield a, b, intersection_size, intersection_size / union_size
