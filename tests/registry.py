"""Jobs that have reference SQL, paired for the comparison tests."""

from __future__ import annotations

from shiftpay.plans import corrections, csv_files, intake, loads, pay_gaps, pay_runs, payroll, periods, quality, stages
from shiftpay.plans import reference_sql as R

PAIRS = {
    "shift_intervals": (stages.shift_intervals, R.SHIFT_INTERVALS_SQL),
    "shift_boundaries": (stages.shift_boundaries, R.SHIFT_BOUNDARIES_SQL),
    "shift_durations": (stages.shift_durations, R.SHIFT_DURATIONS_SQL),
    "shift_bands": (stages.shift_bands, R.SHIFT_BANDS_SQL),
    "band_case_counts": (stages.band_case_counts, R.BAND_CASE_COUNTS_SQL),
    "daily_hours": (stages.daily_hours, R.DAILY_HOURS_SQL),
    "overtime_tiers": (stages.overtime_tiers, R.OVERTIME_TIERS_SQL),
    "base_hours": (stages.base_hours, R.BASE_HOURS_SQL),
    "daily_pay": (stages.daily_pay, R.DAILY_PAY_SQL),
    "person_totals": (stages.person_totals, R.PERSON_TOTALS_SQL),
    "payroll_report": (payroll.payroll_report, R.PAYROLL_REPORT_SQL),
    "payroll_report_corrected": (payroll.payroll_report_corrected, R.PAYROLL_REPORT_CORRECTED_SQL),
    "payroll_csv_roundtrip": (payroll.payroll_csv_roundtrip, R.PAYROLL_REPORT_SQL),
    "payroll_policy_comparison": (payroll.payroll_policy_comparison, R.PAYROLL_POLICY_COMPARISON_SQL),
    "payroll_by_period": (periods.payroll_by_period, R.PAYROLL_BY_PERIOD_SQL),
    "hours_by_period": (periods.hours_by_period, R.HOURS_BY_PERIOD_SQL),
    "overtime_exposure": (periods.overtime_exposure, R.OVERTIME_EXPOSURE_SQL),
    "top_earners_by_period": (periods.top_earners_by_period, R.TOP_EARNERS_BY_PERIOD_SQL),
    "daily_labor_cost": (periods.daily_labor_cost, R.DAILY_LABOR_COST_SQL),
    "labor_cost_rollup": (periods.labor_cost_rollup, R.LABOR_COST_ROLLUP_SQL),
    "payslip_lines": (periods.payslip_lines, R.PAYSLIP_LINES_SQL),
    "late_entries": (periods.late_entries, R.LATE_ENTRIES_SQL),
    "late_entries_per_batch_period": (periods.late_entries_per_batch_period, R.LATE_ENTRIES_PER_BATCH_PERIOD_SQL),
    "payroll_as_of_close": (periods.payroll_as_of_close, R.PAYROLL_AS_OF_CLOSE_SQL),
    "corrected_vs_default_diff": (periods.corrected_vs_default_diff, R.CORRECTED_VS_DEFAULT_DIFF_SQL),
    "late_entry_adjustments": (periods.late_entry_adjustments, R.LATE_ENTRY_ADJUSTMENTS_SQL),
    "timesheet_table_load": (loads.timesheet_table_load, R.TIMESHEET_TABLE_LOAD_SQL),
    "timesheet_incremental_merge": (loads.timesheet_incremental_merge, R.TIMESHEET_TABLE_LOAD_SQL),
    "payroll_ledger_write": (loads.payroll_ledger_write, R.PAYROLL_LEDGER_WRITE_SQL),
    "csv_schema_drift": (csv_files.csv_schema_drift, R.CSV_SCHEMA_DRIFT_SQL),
    "channel_intake_summary": (intake.channel_intake_summary, R.CHANNEL_INTAKE_SUMMARY_SQL),
    "timesheet_validation": (intake.timesheet_validation, R.TIMESHEET_VALIDATION_SQL),
    "batch_load_audit": (intake.batch_load_audit, R.BATCH_LOAD_AUDIT_SQL),
    "timesheet_csv_ingest": (csv_files.timesheet_csv_ingest, R.TIMESHEET_CSV_INGEST_SQL),
    "csv_line_quarantine": (csv_files.csv_line_quarantine, R.CSV_LINE_QUARANTINE_SQL),
    "duplicate_csv_uploads": (csv_files.duplicate_csv_uploads, R.DUPLICATE_CSV_UPLOADS_SQL),
    "payroll_from_csv_files": (csv_files.payroll_from_csv_files, R.PAYROLL_FROM_CSV_FILES_SQL),
    "apply_entry_corrections": (corrections.apply_entry_corrections, R.APPLY_ENTRY_CORRECTIONS_SQL),
    "corrected_entries_payroll": (corrections.corrected_entries_payroll, R.CORRECTED_ENTRIES_PAYROLL_SQL),
    "entry_version_history": (corrections.entry_version_history, R.ENTRY_VERSION_HISTORY_SQL),
    "orphan_corrections": (corrections.orphan_corrections, R.ORPHAN_CORRECTIONS_SQL),
    "resubmitted_shifts": (quality.resubmitted_shifts, R.RESUBMITTED_SHIFTS_SQL),
    "overlapping_shifts": (quality.overlapping_shifts, R.OVERLAPPING_SHIFTS_SQL),
    "name_conflicts": (quality.name_conflicts, R.NAME_CONFLICTS_SQL),
    "longest_work_streak": (quality.longest_work_streak, R.LONGEST_WORK_STREAK_SQL),
    "shift_duration_histogram": (quality.shift_duration_histogram, R.SHIFT_DURATION_HISTOGRAM_SQL),
    "staffing_by_hour": (quality.staffing_by_hour, R.STAFFING_BY_HOUR_SQL),
    "duty_stretches": (quality.duty_stretches, R.DUTY_STRETCHES_SQL),
    "name_split_pay_gap": (pay_gaps.name_split_pay_gap, R.NAME_SPLIT_PAY_GAP_SQL),
    "resubmission_overpay": (pay_gaps.resubmission_overpay, R.RESUBMISSION_OVERPAY_SQL),
    "timesheet_source_reconciliation": (csv_files.timesheet_source_reconciliation, R.TIMESHEET_SOURCE_RECONCILIATION_SQL),
    "payroll_from_all_sources": (csv_files.payroll_from_all_sources, R.PAYROLL_FROM_ALL_SOURCES_SQL),
    "unit_labor_cost": (csv_files.unit_labor_cost, R.UNIT_LABOR_COST_SQL),
    "monthly_pay_runs": (pay_runs.monthly_pay_runs, R.MONTHLY_PAY_RUNS_SQL),
    "payroll_ledger_rerun": (loads.payroll_ledger_rerun, R.PAYROLL_LEDGER_RERUN_SQL),
}
