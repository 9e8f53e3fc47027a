"""Schemas for all input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(12, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_EMPLOYEES = _schema(
    employee_id=StringType(),
    full_name=StringType(),
    npi=StringType(),
    job_title=StringType(),
    worker_type=StringType(),
    department=StringType(),
    cost_center=StringType(),
    fte=DecimalType(4, 2),
    annual_salary=StringType(),
    hire_date=DateType(),
    termination_date=DateType(),
    location=StringType(),
    last_updated=DateType(),
)

RAW_ENCOUNTERS = _schema(
    encounter_id=StringType(),
    patient_mrn=StringType(),
    provider_name=StringType(),
    provider_npi=StringType(),
    encounter_date=DateType(),
    department=StringType(),
    visit_type=StringType(),
    encounter_status=StringType(),
    wrvu=AMOUNT_TYPE,
    charge_amount=AMOUNT_TYPE,
)

# Metadata columns prepended by the nightly loader. A redelivered row is an exact duplicate.
LOAD_METADATA = _schema(load_row_id=LongType(), received_at=TimestampNTZType())

SCHEMAS = {
    "raw_employees": RAW_EMPLOYEES,
    "raw_encounters": RAW_ENCOUNTERS,
    "employee_loads": StructType([*LOAD_METADATA, *RAW_EMPLOYEES]),
    "encounter_loads": StructType([*LOAD_METADATA, *RAW_ENCOUNTERS]),
    "encounter_exports": _schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=LongType(),
        line_text=StringType(),
    ),
    "patients": _schema(
        patient_mrn=StringType(),
        birth_date=DateType(),
        sex=StringType(),
        payer_class=StringType(),
    ),
}

# Maps each extract to its feed of nightly incremental loads.
FEEDS = {"raw_employees": "employee_loads", "raw_encounters": "encounter_loads"}
