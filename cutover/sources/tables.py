"""Legacy extracts: where they live, the schema each one declares, and how to read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column names and types of the legacy extracts, in file order.
DECLARED_SCHEMAS: dict[str, str] = {
    "enum_code": "enum_id int, domain string, value string",
    "code_translation": (
        "entry_id bigint, translation_table string, version int, code string, "
        "translated_value string, created_at timestamp_ntz"
    ),
    "branch": "branch_id int, branch_name string, branch_city string, opened_date date",
    "bank_customer": (
        "customer_id bigint, full_name string, email string, branch_id int, "
        "status_enum_id int, signup_date date"
    ),
    "bank_account": (
        "account_id bigint, customer_id bigint, account_type_enum_id int, status_enum_id int, "
        "balance_cents bigint, opened_date date, closure_reason_enum_id int, closed_on date"
    ),
    "bank_transaction": (
        "transaction_id bigint, account_id bigint, transaction_type_enum_id int, "
        "amount_cents bigint, transaction_date date, posted_at timestamp_ntz, "
        "channel string, memo string"
    ),
    "retirement_audit": (
        "audit_id bigint, row_identity string, retirement_reason string, "
        "retired_at timestamp_ntz, mapping_version string"
    ),
    "legacy_loan_application": (
        "application_id bigint, applicant_first_name string, applicant_last_name string, "
        "applicant_ssn_last4 string, applicant_email string, applicant_phone string, "
        "loan_amount_cents bigint, loan_purpose string, interest_rate_bps int, term_months int, "
        "collateral_description string, collateral_value_cents bigint, collateral_type string, "
        "underwriter_name string, underwriting_decision string, underwriting_score int, "
        "document_ref_number string, application_date date, status string"
    ),
    "loan_application": (
        "application_id bigint, loan_amount_cents bigint, loan_purpose string, "
        "interest_rate_bps int, term_months int, application_date date, status_code string, "
        "underwriter_name string, decision string, score int, document_ref_number string"
    ),
    "loan_applicant": (
        "application_id bigint, first_name string, last_name string, ssn_last4 string, "
        "email string, phone string"
    ),
    "loan_collateral": (
        "collateral_id bigint, application_id bigint, description string, value_cents bigint, "
        "collateral_type string"
    ),
    "application_xml": "application_id bigint, xml_payload string",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of one extract: ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


#: Schemas of the extracts that this process has read, by application, path, and time of the last change.
_known_schemas: dict[tuple, StructType] = {}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract as it is stored (types from the Parquet footer).

    Spark reads a footer in a job of its own, so the schema of a table that hasn't changed since is not looked up again.
    """
    path = table_path(base_dir, name)
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    key = (spark.sparkContext.applicationId, path, fs.getFileStatus(found).getModificationTime()) if fs.exists(found) else None
    if key not in _known_schemas:
        read = spark.read.parquet(path)
        _known_schemas[key] = read.schema
        return read
    return spark.read.schema(_known_schemas[key]).parquet(path)


def declared_schema(name: str) -> StructType:
    """The declared schema of a known extract as a StructType."""
    return StructType.fromDDL(DECLARED_SCHEMAS[name])


def read_declared(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema imposed on the scan.

    The schema is handed to the reader, so no footer-based inference decides the types and a
    column the file lacks reads as NULL instead of silently vanishing.
    """
    return spark.read.schema(declared_schema(name)).parquet(table_path(base_dir, name))
