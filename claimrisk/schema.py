"""Column groups and the fixed schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DIAGNOSIS_CODE_COLUMNS = tuple(f"clmdiagnosiscode_{slot}" for slot in range(1, 11))
PROCEDURE_CODE_COLUMNS = tuple(f"clmprocedurecode_{slot}" for slot in range(1, 7))
PHYSICIAN_ROLES = ("attendingphysician", "operatingphysician", "otherphysician")
ADMIT_CODE = "clmadmitdiagnosiscode"
GROUP_CODE = "diagnosisgroupcode"
REIMBURSED = "inscclaimamtreimbursed"
DEDUCTIBLE = "deductibleamtpaid"

# Composite key: inpatient and outpatient claims with the same ID are distinct claims.
CLAIM_KEY = ("inpatient", "claimid")

# The eleven chronic condition columns. Spelling matches the beneficiaries table.
CONDITIONS = (
    "chroniccond_alzheimer",
    "chroniccond_heartfailure",
    "chroniccond_kidneydisease",
    "chroniccond_cancer",
    "chroniccond_obstrpulmonary",
    "chroniccond_depression",
    "chroniccond_diabetes",
    "chroniccond_ischemicheart",
    "chroniccond_osteoporasis",
    "chroniccond_rheumatoidarthritis",
    "chroniccond_stroke",
)
COVERAGE_MONTH_COLUMNS = ("noofmonths_partacov", "noofmonths_partbcov")
ANNUAL_AMOUNT_COLUMNS = (
    "ipannualreimbursementamt",
    "ipannualdeductibleamt",
    "opannualreimbursementamt",
    "opannualdeductibleamt",
)

# Categorical columns by table.
CATEGORY_COLUMNS = {
    "beneficiaries": (
        *("gender", "race", "state", "county", "renaldiseaseindicator"),
        *COVERAGE_MONTH_COLUMNS,
        *CONDITIONS,
    ),
    "providers": ("potentialfraud",),
}


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


OUTPATIENT_SCHEMA = StructType(
    _fields(StringType(), "claimid", "beneid", "provider")
    + _fields(DateType(), "claimstartdt", "claimenddt")
    + _fields(DoubleType(), REIMBURSED, DEDUCTIBLE)
    + _fields(StringType(), *PHYSICIAN_ROLES, ADMIT_CODE, *DIAGNOSIS_CODE_COLUMNS)
    + _fields(IntegerType(), *PROCEDURE_CODE_COLUMNS)
)
INPATIENT_SCHEMA = StructType(
    OUTPATIENT_SCHEMA.fields
    + _fields(DateType(), "admissiondt", "dischargedt")
    + _fields(StringType(), GROUP_CODE)
)
BENEFICIARIES_SCHEMA = StructType(
    _fields(StringType(), "beneid")
    + _fields(DateType(), "dob", "dod")
    + _fields(IntegerType(), "gender", "race")
    + _fields(StringType(), "renaldiseaseindicator")
    + _fields(IntegerType(), "state", "county", *COVERAGE_MONTH_COLUMNS, *CONDITIONS)
    + _fields(DoubleType(), *ANNUAL_AMOUNT_COLUMNS)
)
PROVIDERS_SCHEMA = StructType(_fields(StringType(), "provider", "potentialfraud"))
DELIVERY_LINES_SCHEMA = StructType(
    _fields(StringType(), "folder", "file_name")
    + _fields(LongType(), "line_no")
    + _fields(StringType(), "line_text")
)
CLAIM_FEED_SCHEMA = StructType(
    _fields(LongType(), "feed_id")
    + _fields(TimestampType(), "received_at")
    + _fields(BooleanType(), "is_inpatient")
    + INPATIENT_SCHEMA.fields
)
SCREENING_SCORES_SCHEMA = StructType(
    _fields(StringType(), "provider", "model_name")
    + _fields(IntegerType(), "fold")
    + _fields(DoubleType(), "score")
)

CLAIM_COLUMNS = tuple(INPATIENT_SCHEMA.names)

TABLE_SCHEMAS = {
    "inpatient_claims": INPATIENT_SCHEMA,
    "outpatient_claims": OUTPATIENT_SCHEMA,
    "beneficiaries": BENEFICIARIES_SCHEMA,
    "providers": PROVIDERS_SCHEMA,
    "delivery_lines": DELIVERY_LINES_SCHEMA,
    "claim_feed": CLAIM_FEED_SCHEMA,
    "screening_scores": SCREENING_SCORES_SCHEMA,
}
