"""Generate a small dataset consisting mostly of edge cases.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from small pools
to force duplicate keys, tied timestamps and identifier collisions.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.types import ArrayType, StructType

from aliquot.schemas import REQUEST, SAMPLE
from tests.brute_force.model import stamp
from tests.builders import encode_clinical_batch, quote_payload, encode_wire_field

_UUID = "0f8fad5b-d9cb-469f-a165-7086772895{:02x}"
_REQUEST_IDS = [*(f"R{n}" for n in range(9)), "r1", " R1", "", "R/9", "Ré"]
_ODD_SAMPLE_IDS = [
    "",
    "s1",
    "S 1",
    "S%41",
    "S+1",
    "Sé",
    "Sé",
    "😀",
    "￮",
    "S[1]",
    "S*",
    "S{1,2}",
]
_UNSAFE_SAMPLE_IDS = ["../S1", ".S1", "_S1", "S:1", "S\\1", 'S"\n1', "é" * 95]
_SAMPLE_IDS = [*(f"S{n}" for n in range(130)), *_ODD_SAMPLE_IDS, *_UNSAFE_SAMPLE_IDS]
_EMAILS = [
    "",
    "a@x.example",
    " A@X.example ;b@x.example,,a@x.example",
    "nobody; É@x.example\t",
]
_TEXTS = ["", " ", "a", "A ", "b", "[]", "{}", "null", "12", 'q"\\\n<&>', "größe"]
_REAL_DATES = ["2024-02-29", "2022-12-31", "1500-03-01"]
_POOLS = {
    "igoRequestId": _REQUEST_IDS,
    "primaryId": [*_SAMPLE_IDS, *["S0"] * 30],
    "cmoPatientId": ["", *(f"P{n}" for n in range(14)), *["P0", "P1", "P2", "P3"] * 6],
    "tumorOrNormal": ["Tumor", " tumor", "Normal", "NORMAL ", "", "other"],
    "baitSet": ["", "B1", "B1", "B2"],
    "preservation": ["", "frozen", "paraffin"],
    "qcReportType": ["Pool ", "prep", "prep", ""],
    "investigatorDecision": ["pass", " Pass", "retry", "FAIL", "", "hold", "pass\t"],
    "captureName": ["", *(f"pool{n}" for n in range(70))],
    "captureInputNg": ["", "10", " 2.50 ", "-1", "1e3", "1,5", "3.", ".5", "٣", "7\n"],
    "collectionYear": ["2020", "0999", "20", " 2020", "２０２０", "2020\n", ""],
    "runDate": [*_REAL_DATES, "2023-02-29", "2024-1-05", "0000-01-01", ""],
    "namespace": ["", "n1", "n2"],
    "value": ["", *(f"v{n}" for n in range(400))],
    "boolean": [True, False],
    "bigint": [1, 2, 10, -1, 0, 2**40],
    "double": [0, 0.0, -0.0, -2.5, 1, 1.5, 1.5, 2e-7, 40.25, 1e12],
}
_MISTYPED_FIELDS = [
    {"tubeId": 12, "genePanel": 12},
    {"genePanel": ["a"]},
    {"genePanel": True},
    {"igoComplete": "true", "isCmoRequest": "true"},
    {"libraries": [{"libraryConcentrationNgul": "NaN"}], "pooledNormals": [1]},
    {"libraries": [{"runs": [{"flowCellLanes": [1.0]}]}], "samples": {}},
    {"libraries": [{"runs": [{"fastqs": [{}]}]}], "samples": [{"sex": 1}]},
    {"additionalProperties": "", "pooledNormals": ""},
    {"additionalProperties": '{"igoRequestId":"R1"}', "samples": [[]]},
    {"additionalProperties": [{"igoRequestId": "R1"}], "bicAnalysis": 0},
    {"additionalProperties": {"igoRequestId": 7}, "igoRequestId": {"a": [1, "b"]}},
    {"primaryId": 5, "igoRequestId": False},
    {"sampleUuid": "", "requestUuid": ""},
    {
        "patientUuid": _UUID.format(1) + "\n",
        "samples": [{"sampleUuid": "{" + "0" * 32 + "}"}],
    },
]
_CONSUMERS = [
    ("all", ">", "lab.request.new", "lab.request.new", "lab.sample.update", "", "lab"),
    (
        "lab",
        "lab.>",
        "lab.request.*",
        "",
        "",
        "lab.clinical.release",
        "lab.clinical.update",
    ),
    ("middle", "*.*.update", "", "", "", "", ""),
    ("literal", "lab.>.new", "lab.>.new", "x", "y", "z", "lab."),
    ("blank", "", "", "", "", "", ""),
]


class _MessyDataGenerator(random.Random):
    def time(self):
        day = datetime(2024, self.choice([1, 4, 4, 6, 7, 9, 10, 11]), 1, 5, tzinfo=UTC)
        seconds = self.choice([-1, 0, 0, 0, 1, 300, 600, 1200, 1801, 86400, 30 * 86400])
        return day + timedelta(seconds=seconds)

    def instant(self):
        return self.time() + timedelta(microseconds=self.choice([0, 0, 1, 999_999]))

    def uuid(self):
        text = _UUID.format(self.randrange(256))
        hex_digits = text.replace("-", "")
        variants = [
            text,
            text.upper(),
            "{" + text + "}",
            "URN:uuid:" + text,
            hex_digits,
        ]
        return self.choice([*variants, *["0" * 32] * 8])

    def value(self, data_type, name=""):
        if self.random() < 0.07:
            return None
        if isinstance(data_type, StructType):
            fields = [field for field in data_type if self.random() < 0.93]
            self.shuffle(fields)
            record = {
                field.name: self.value(field.dataType, field.name) for field in fields
            }
            if self.random() < 0.1:
                unknown_field = self.choice(["extra", "a.b", "", "_unparsed"])
                record[unknown_field] = self.choice([None, 1, {"x": []}])
            return record
        if isinstance(data_type, ArrayType):
            return [
                self.value(data_type.elementType)
                for _ in range(self.choice([0, 1, 1, 2, 2, 3]))
            ]
        if name.endswith("Uuid"):
            return self.uuid()
        default_pool = (
            _EMAILS if "Email" in name else _POOLS.get(data_type.simpleString(), _TEXTS)
        )
        return self.choice(_POOLS.get(name, default_pool))

    def record(self, schema):
        record = self.value(schema)
        return (
            (record or {}) | self.choice(_MISTYPED_FIELDS)
            if self.random() < 0.06
            else record
        )

    def history(self, schema):
        records = [self.record(schema)]
        while self.random() < 0.55:
            changed_fields = self.sample(schema.fields, self.randrange(6))
            updates = {
                field.name: self.value(field.dataType, field.name)
                for field in changed_fields
            }
            if schema is SAMPLE and self.random() < 0.4:
                updates["primaryId"] = self.choice(_SAMPLE_IDS[:25])
            records.append((records[-1] or {}) | updates)
        return records

    def text(self, value):
        indent = self.choice([None, None, 1])
        text = json.dumps(value, ensure_ascii=self.random() < 0.5, indent=indent)
        malformed = [text[: len(text) // 2], text[:-1], f"[{text}]"]
        malformed += ["", " ", "null", "[]", "{}", "7", "oops"]
        return self.choice(malformed) if self.random() < 0.1 else text

    def json_payload(self, value):
        text = self.text(value)
        quoted = quote_payload(text)
        malformed = [
            None,
            b"",
            b'"',
            b"\xff" + quoted,
            b'"\xff"',
            *[text.encode()] * 12,
        ]
        malformed += [quoted + suffix for suffix in (b" ", b',"a":"b"')]
        malformed += [
            quote_payload(text + suffix) for suffix in (" x", "}", ',"a":1', " {}")
        ]
        return self.choice(malformed) if self.random() < 0.15 else quoted

    def clinical_payload(self):
        ids = self.choices(_SAMPLE_IDS[:-1], k=self.randrange(5))
        samples = [(primary_id, self.choice(_TEXTS)) for primary_id in ids]
        data = encode_clinical_batch(*samples)
        edge_cases = [None, data[:-1]]
        edge_cases += [
            data + suffix
            for suffix in (b"\x08\x01", encode_wire_field(1, b""), b"\x00\x00")
        ]
        edge_cases += [
            data + encode_wire_field(1, encode_wire_field(2, b"\xff")),
            encode_wire_field(2, b"\xff") + data,
        ]
        return self.choice(edge_cases) if self.random() < 0.3 else data

    def messages(self):
        payload_factories = {
            "lab.request.new": lambda: self.json_payload(self.record(REQUEST)),
            "lab.request.update": lambda: self.json_payload(self.history(REQUEST)),
            "lab.sample.update": lambda: self.json_payload(self.history(SAMPLE)),
            "lab.clinical.release": self.clinical_payload,
            "lab.clinical.update": self.clinical_payload,
        }
        unknown_subjects = ["", "lab", "lab.", "lab..update", "lab.>.new"]
        unknown_subjects += ["LAB.request.new", "lab.request.new "]
        subjects = (
            [*payload_factories] * 8 + ["lab.sample.update"] * 8 + unknown_subjects
        )
        rows = []
        for seq in range(-9, 1200, 3):
            subject = self.choice(subjects)
            message = subject, payload_factories.get(subject, self.clinical_payload)()
            is_duplicate = rows and self.random() < 0.05
            rows.append(
                (
                    seq,
                    self.instant(),
                    *(self.choice(rows)[2:] if is_duplicate else message),
                )
            )
        return rows + self.choices(rows, k=40)

    def landed_files(self):
        files, samples = [], []
        for _ in range(500):
            entity, schema, id_field = self.choices(
                [("sample", SAMPLE, "primaryId"), ("request", REQUEST, "igoRequestId")],
                [7, 1],
            )[0]
            record = self.record(schema) or {}
            if entity == "sample":
                samples.append(record)
            elif self.random() < 0.7:
                record["samples"] = samples[-4:]
            key = f"{record.get(id_field) or ''}_{entity}.json"
            if self.random() < 0.06:
                misnamed_keys = [
                    f"sub{entity}.json",
                    key.upper(),
                    f"{key}.gz",
                    "",
                    "x_clinical.json",
                ]
                key = self.choice(misnamed_keys)
            file = (
                self.choices(["lab", "clinical", "Lab"], [30, 1, 1])[0],
                key,
                self.text(record),
            )
            files += [file] * self.choice([1, 1, 1, 2])
        version_ids = self.sample(range(-5, 5000), len(files))
        return [
            (version, destination, key, self.time(), self.instant(), body)
            for version, (destination, key, body) in zip(version_ids, files)
        ]

    def object_calls(self, landed_rows):
        null_keys = [(None, None), ("lab", None), (None, "S0_sample.json")]
        files = [row[1:3] for row in landed_rows] + null_keys * 9
        operations = [
            "get_request",
            "get_sample",
            "get_sample",
            "delete",
            "delete",
            "DELETE",
        ]
        return [
            (n, self.instant(), self.choice(operations), *self.choice(files))
            for n in range(300)
        ]

    def stored(self, keys, schema, num_labels):
        return [
            (
                *key,
                *self.choices([None, "", "x"], k=num_labels),
                self.text(self.record(schema)),
                stamp(self.time()),
            )
            for key in keys
        ]

    def request_records(self):
        rows = [(record_id, self.value(REQUEST)) for record_id in range(-2, 60)]
        invalid_uuid_records = [
            {"requestUuid": ""},
            {"samples": [None, {"patientUuid": "x"}]},
        ]
        return rows + list(enumerate(invalid_uuid_records, start=100))


def generate_messy_tables(seed=7):
    """Return shuffled rows for every input table, keyed by table name."""
    generator = _MessyDataGenerator(seed)
    landed_rows = generator.landed_files()
    request_ids = [None, *_REQUEST_IDS[3:], "gone"]
    sample_keys = [
        (request_id, primary_id)
        for request_id in request_ids
        for primary_id in (None, "", "S0", "S1")
    ]
    tables = {
        "bus_messages": generator.messages(),
        "bus_consumers": list(_CONSUMERS),
        "landed_files": landed_rows,
        "object_calls": generator.object_calls(landed_rows),
        "stored_requests": generator.stored(
            [(request_id,) for request_id in request_ids], REQUEST, 0
        ),
        "stored_samples": generator.stored(sample_keys, SAMPLE, 4),
        "request_records": generator.request_records(),
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables
