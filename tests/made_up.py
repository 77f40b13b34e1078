"""Builders for test tables. All patients, providers and malformed strings are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimrisk import schema
from claimrisk.vocabulary import TOP_DIAGNOSES


def claim(
    claimid, beneid="B1", provider="P1", diagnoses=(), procedures=(), **columns
) -> dict:
    return {
        "claimid": claimid,
        "beneid": beneid,
        "provider": provider,
        **dict(zip(schema.DIAGNOSIS_CODE_COLUMNS, diagnoses)),
        **dict(zip(schema.PROCEDURE_CODE_COLUMNS, procedures)),
        **columns,
    }


def patient(beneid, conditions=(), **columns) -> dict:
    """Build a patient row, flagging only the conditions that match a suffix in ``conditions``."""
    flags = {
        name: 1 if name.endswith(tuple(conditions)) else 2 for name in schema.CONDITIONS
    }
    return {"beneid": beneid, **flags, **columns}


def make_message(feed_id, day_offset, payload: dict, inpatient=False) -> dict:
    """Build a claim feed message received ``day_offset`` days after 2009-01-01."""
    received_at = dt.datetime(2009, 1, 1, tzinfo=dt.UTC) + dt.timedelta(days=day_offset)
    return {
        "feed_id": feed_id,
        "received_at": received_at,
        "is_inpatient": inpatient,
        **payload,
    }


def listed(**fraud_labels) -> list[dict]:
    return [
        {"provider": name, "potentialfraud": label}
        for name, label in fraud_labels.items()
    ]


def make_file_lines(
    folder: str, file_name: str, lines: Iterable[str], start=1, step=1
) -> list[dict]:
    return [
        {
            "folder": folder,
            "file_name": file_name,
            "line_no": start + step * index,
            "line_text": text,
        }
        for index, text in enumerate(lines)
    ]


def make_csv_lines(
    columns: Sequence[str], rows: Iterable[dict], null_value="", **dialect
) -> list[str]:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n", **dialect)
    writer.writerow(name.title() for name in columns)
    for row in rows:
        writer.writerow(
            null_value if row.get(name) is None else row[name] for name in columns
        )
    return buffer.getvalue().split("\n")[:-1]


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema.TABLE_SCHEMAS[table])),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every warehouse table as Parquet; omitted tables are written empty."""
    for table in schema.TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


# Synthetic, deliberately malformed codes that exercise quoting, trimming, ordering and null handling.
EDGE_CASE_STRINGS = (
    *(
        "",
        " ",
        "None",
        "NA",
        "4019 ",
        " 25000",
        "v5869",
        "0401",
        "４０１９",
        "\U0001f600",
        "～",
    ),
    *(
        'see "note", page 2',
        '"',
        "a,b",
        "4:4019",
        "back\\slash",
        "it's",
        "${x}",
        "long " * 900,
    ),
)
_PATIENT_IDS = [f"B{number}" for number in range(40)]
_PROVIDER_IDS = [f"P{number}" for number in range(30)] + ["p1", "P1 ", "", "Pö"]


class _RandomDataGenerator(random.Random):
    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def hot(self, values: Sequence):
        """Simulate key skew: return the first value with probability 1/3, else sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def day(self):
        boundary_date = self.choice(
            [dt.date(2009, 2, 28), dt.date(2008, 2, 28), dt.date(2008, 2, 29)]
        )
        random_date = dt.date(2008, 12, 1) + dt.timedelta(self.randrange(395))
        return self.maybe(self.choice([boundary_date, random_date, random_date]))

    def code(self):
        return self.choice(
            self.choice([TOP_DIAGNOSES, TOP_DIAGNOSES, EDGE_CASE_STRINGS])
        )

    def claim(self, claimid: str, inpatient: bool) -> dict:
        provider = self.hot(_PROVIDER_IDS)
        physicians = [
            f"D{_PROVIDER_IDS.index(provider) * 4 // 3 + offset}"
            for offset in (0, 0, 0, 1)
        ]
        physicians += ["None", ""] if provider == "P0" else []
        diagnoses = [
            self.maybe(self.code()) for _ in range(self.choice([0, 1, 1, 2, 3, 6]))
        ]
        row = claim(
            claimid,
            self.hot([*_PATIENT_IDS[:35], "stranger"]),
            provider,
            diagnoses if self.random() < 0.9 else [None] * 4 + diagnoses,
            [
                self.maybe(self.choice([0, 66, 4019, -1]))
                for _ in range(self.choice([0, 0, 1, 6]))
            ],
            claimstartdt=self.day(),
            claimenddt=self.day(),
            inscclaimamtreimbursed=self.maybe(
                self.choice([0.0, -70.5, 1e7, self.random() * 900])
            ),
            deductibleamtpaid=self.maybe(
                self.choice([0.0, 1068.0, -5.0, self.random() * 90])
            ),
            clmadmitdiagnosiscode=self.maybe(self.code(), 0.3),
            **{
                role: self.maybe(self.choice(physicians), 0.6)
                for role in schema.PHYSICIAN_ROLES
            },
        )
        stay_dates = {"admissiondt": self.day(), "dischargedt": self.day()}
        diagnosis_group = {"diagnosisgroupcode": self.choice(["000", "0", "", None])}
        return row | stay_dates | diagnosis_group if inpatient else row

    def patient(self, beneid: str) -> dict:
        birth_dates = [
            dt.date(1940, 2, 29),
            dt.date(1941, 2, 28),
            dt.date(2012, 7, 1),
            self.day(),
        ]
        return {
            "beneid": beneid,
            "dob": self.choice(birth_dates),
            "dod": self.maybe(self.day(), 0.2),
            "gender": self.choice([0, 1, 2, None]),
            "renaldiseaseindicator": self.choice(["Y", "0", "y", "N", None]),
            **{
                name: self.choice([5, 10, 7, None])
                for name in ("race", "state", "county")
            },
            **dict(
                zip(schema.COVERAGE_MONTH_COLUMNS, (12, self.maybe(self.randrange(13))))
            ),
            **{
                name: self.choice([1, 1, 1, 1, 2, 2, 3, None])
                for name in schema.CONDITIONS
            },
            **{
                name: self.maybe(self.uniform(-50, 5000))
                for name in schema.ANNUAL_AMOUNT_COLUMNS
            },
        }


def _make_edge_case_delivery(rng: _RandomDataGenerator) -> list[dict]:
    # Synthetic values that are invalid for their column type, plus some borderline valid ones.
    overrides = [
        {
            "claimstartdt": "2009-02-30",
            "claimenddt": "2009-1-05",
            "clmprocedurecode_1": "66.0",
        },
        {
            "claimstartdt": " 2009-01-05",
            "deductibleamtpaid": "1e3",
            "clmprocedurecode_1": "0066",
        },
        {
            "inscclaimamtreimbursed": "NaN",
            "deductibleamtpaid": "5.",
            "clmprocedurecode_1": "66.5",
        },
        {"inscclaimamtreimbursed": "9" * 400, "clmprocedurecode_1": "2147483648"},
        {
            "inscclaimamtreimbursed": "+5",
            "deductibleamtpaid": "５",
            "clmprocedurecode_1": "-0",
        },
        {"claimid": None},
        {"beneid": "NA"},
        {"provider": "None"},
    ]

    def make_claims(count: int, inpatient: bool) -> list[dict]:
        rows = [rng.claim(f"C{rng.randrange(150)}", inpatient) for _ in range(count)]
        return [row | override for row, override in zip(rows, overrides)] + rows[
            len(overrides) :
        ]

    inpatient_cols = schema.INPATIENT_SCHEMA.names
    outpatient_cols = schema.OUTPATIENT_SCHEMA.names
    patients = [rng.patient(beneid) for beneid in _PATIENT_IDS + _PATIENT_IDS[:5]]
    base_lines = make_csv_lines(outpatient_cols, make_claims(60, False))
    files = {
        ("inpatient", "in.csv"): make_csv_lines(
            inpatient_cols[::-1], make_claims(40, True), "NA"
        ),
        ("outpatient", "b 1+%41é.csv"): base_lines
        + ["", "short,line", base_lines[9] + ",", *base_lines[:3]],
        ("outpatient", "_a/b=c.csv.gz"): make_csv_lines(
            [*outpatient_cols[:-8], "remarks"],
            make_claims(60, False),
            "None",
            quoting=csv.QUOTE_ALL,
        ),
        ("outpatient", "header_only.csv"): base_lines[:1],
        ("beneficiaries", "people.csv"): make_csv_lines(
            schema.BENEFICIARIES_SCHEMA.names, patients
        )
        + [""],
        ("providers", "list.csv"): [
            '"PROVIDER"',
            *_PROVIDER_IDS[:25],
            "P1",
            "",
            "P26,extra",
        ],
        ("notes", "x.csv"): [
            "A,b,C,d,E",
            "1,1.5,2009-01-01,007,",
            "-2,3,NA,1,None",
            "1",
        ],
    }
    lines = [
        row
        for key, text in files.items()
        for row in make_file_lines(*key, text, 10, step=3)
    ]
    rng.shuffle(lines)
    return lines


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build small tables with nulls, ties, duplicates, skewed keys and malformed strings."""
    rng = _RandomDataGenerator(7)
    feed = [
        make_message(
            feed_id,
            rng.choice([0, 0.5, 0.99, 40, 400]),
            rng.claim(f"C{rng.hot(range(60, 160))}", inpatient=True),
            inpatient=rng.random() < 0.4,
        )
        for feed_id in range(200)
    ]
    feed += feed[:30]
    rng.shuffle(feed)
    fraud_labels = ["Yes", "No", "No", "Yes", "No", None, "yes", "No ", "No"] * 4
    label_by_provider = dict(
        zip([*_PROVIDER_IDS[:28], *_PROVIDER_IDS[30:], "idle"], fraud_labels)
    )
    scores = [
        {
            "provider": provider,
            "model_name": model,
            "fold": rng.maybe(rng.randrange(3)),
            "score": rng.maybe(rng.choice([0.0, 0.5, 1.0, rng.random()])),
        }
        for model in ("baseline", "Baseline", "one class")
        for provider in _PROVIDER_IDS
        if model != "one class" or label_by_provider.get(provider) == "No"
    ]
    return {
        "inpatient_claims": [rng.claim(f"C{number}", True) for number in range(80)],
        "outpatient_claims": [rng.claim(f"C{number}", False) for number in range(300)],
        "beneficiaries": [rng.patient(beneid) for beneid in _PATIENT_IDS],
        "providers": listed(**label_by_provider),
        "delivery_lines": _make_edge_case_delivery(rng),
        "claim_feed": feed,
        "screening_scores": scores + scores[:20],
    }
