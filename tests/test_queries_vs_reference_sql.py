"""Every query with reference SQL returns exactly what the SQL states, on sf0.01 and the odd tables."""

import pytest

from compare import duck, same_rows
from cutover.plans import bank, loan_repair, loans, reference_sql, translation_drafts
from cutover.streaming import jobs as streams

QUERIES = {
    "account_copy_execute": bank.account_copy_execute,
    "account_copy_dry_run": bank.account_copy_dry_run,
    "account_copy_execute_constraints": bank.account_copy_execute_constraints,
    "account_quarantine_replay": bank.account_quarantine_replay,
    "run_record_sample": bank.run_record_sample,
    "target_reference_check": bank.target_reference_check,
    "translation_next_version": translation_drafts.translation_next_version,
    "mapping_suggestion": loans.mapping_suggestion,
    "loan_missing_repair": loan_repair.loan_missing_repair,
    "transaction_copy_resume": bank.transaction_copy_resume,
    "retirement_audit_check": bank.retirement_audit_check,
    "retirement_stream_batches": streams.retirement_stream_batches,
    "transaction_copy_execute": bank.transaction_copy_execute,
    "transaction_copy_stream": streams.transaction_copy_stream,
    "customer_copy_execute": bank.customer_copy_execute,
    "summary_view_copy": bank.summary_view_copy,
    "copy_last_link_wins": bank.copy_last_link_wins,
    "copy_quarantine_rows": bank.copy_quarantine_rows,
    "copy_counters": bank.copy_counters,
    "copy_sample": bank.copy_sample,
    "write_constraint_check": bank.write_constraint_check,
    "copy_dry_run_absent_column": bank.copy_dry_run_absent_column,
    "transaction_quarantine_by_account": bank.transaction_quarantine_by_account,
    "code_coverage_profile": bank.code_coverage_profile,
    "enum_domain_extract": bank.enum_domain_extract,
    "translation_latest_version": bank.translation_latest_version,
    "translation_entry_check": bank.translation_entry_check,
    "account_summary_view": bank.account_summary_view,
    "view_single_table": bank.view_single_table,
    "view_transaction_chain": bank.view_transaction_chain,
    "view_left_reversed": loans.view_left_reversed,
    "view_enum_case": loans.view_enum_case,
    "view_raw_expression": loans.view_raw_expression,
    "view_cast_truncate": loans.view_cast_truncate,
    "view_retired_column": loans.view_retired_column,
    "loan_view_deploy": loans.loan_view_deploy,
    "loan_view_preview": loans.loan_view_preview,
    "loan_reconcile": loans.loan_reconcile,
    "loan_reconcile_screened": loans.loan_reconcile_screened,
    "loan_split_roundtrip": loans.loan_split_roundtrip,
    "loan_report_on_view": loans.loan_report_on_view,
    "recon_hash_screen": loans.recon_hash_screen,
    "recon_column_subset": loans.recon_column_subset,
    "recon_retired_exemption": loans.recon_retired_exemption,
    "recon_one_sided": loans.recon_one_sided,
    "recon_inflation": loans.recon_inflation,
    "recon_mismatch_by_column": loans.recon_mismatch_by_column,
    "recon_null_identity": bank.recon_null_identity,
    "account_transaction_inflation": bank.account_transaction_inflation,
    "copy_then_reconcile": bank.copy_then_reconcile,
    "retirement_counters": bank.retirement_counters,
    "account_retirement_dry_run": bank.account_retirement_dry_run,
    "retirement_rerun": bank.retirement_rerun,
    "customer_retirement_dry_run": bank.customer_retirement_dry_run,
}
ORDERED = {"copy_sample", "loan_view_preview"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    names, expected = duck(base, reference_sql.all_queries()[name])
    ok, why = same_rows(QUERIES[name](spark, base), names, expected, ordered=name in ORDERED)
    assert ok, why
