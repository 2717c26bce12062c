"""The report and related analyses. Each plan takes ``(spark, source)`` and returns a DataFrame."""

from musterbook.plans.attributes import (
    bed_assignments,
    current_jobs,
    custody_levels,
    employment_flags,
    furlough_dates,
    parole_dates,
    release_dates,
    segregation_status,
    writeup_counts,
)
from musterbook.plans.audits import (
    birth_date_conflicts,
    defaulted_code_audit,
    duplicate_records,
    history_snapshot,
    interval_audit,
    orphan_key_audit,
    report_row_inflation,
    roster_exclusions,
    superseded_release_dates,
)
from musterbook.plans.cellmates import (
    cellmate_networks,
    cellmate_pairs,
    contact_tracing,
)
from musterbook.plans.discipline import (
    filing_calendar,
    filings_in_context,
    repeat_writeups,
    top_writeups_per_facility,
    writeup_rates,
    writeups_hidden_by_transfer,
)
from musterbook.plans.housing import (
    bed_coverage_gaps,
    bed_occupancy,
    double_booked_beds,
)
from musterbook.plans.lookups import discharge_report
from musterbook.plans.movements import (
    admissions_and_discharges,
    custody_spells,
    length_of_stay,
    person_timeline,
    return_to_custody_rates,
    time_to_discharge_curve,
    transfer_matrix,
    unsentenced_time_held,
)
from musterbook.plans.population import (
    bed_days_by_legal_status,
    daily_population,
    demographic_breakdown,
    month_end_population,
    outcomes_by_race,
    population_by_facility,
    release_outlook,
    roster_changes,
)
from musterbook.plans.releases import release_reconciliation
from musterbook.plans.report import (
    institutional_report,
    institutional_report_no_fan_out,
)
from musterbook.plans.reviews import (
    custody_level_transitions,
    furlough_worklist,
    overdue_classifications,
    parole_date_revisions,
    parole_dates_by_type,
)
from musterbook.plans.rosters import (
    birth_dates,
    cohort_history,
    facility_labels,
    label_roster,
    roster,
)
from musterbook.plans.segregation import (
    prolonged_segregation,
    segregation_after_filing,
    segregation_days_by_type,
)
from musterbook.plans.work import wage_ceiling, work_program_matched_cohort

__all__ = [
    "admissions_and_discharges",
    "bed_assignments",
    "bed_coverage_gaps",
    "bed_days_by_legal_status",
    "bed_occupancy",
    "birth_date_conflicts",
    "birth_dates",
    "cellmate_networks",
    "cellmate_pairs",
    "cohort_history",
    "contact_tracing",
    "current_jobs",
    "custody_level_transitions",
    "custody_levels",
    "custody_spells",
    "daily_population",
    "defaulted_code_audit",
    "demographic_breakdown",
    "discharge_report",
    "double_booked_beds",
    "duplicate_records",
    "employment_flags",
    "facility_labels",
    "filing_calendar",
    "filings_in_context",
    "furlough_dates",
    "furlough_worklist",
    "history_snapshot",
    "institutional_report",
    "institutional_report_no_fan_out",
    "interval_audit",
    "label_roster",
    "length_of_stay",
    "month_end_population",
    "orphan_key_audit",
    "outcomes_by_race",
    "overdue_classifications",
    "parole_date_revisions",
    "parole_dates",
    "parole_dates_by_type",
    "person_timeline",
    "population_by_facility",
    "prolonged_segregation",
    "release_dates",
    "release_outlook",
    "release_reconciliation",
    "repeat_writeups",
    "report_row_inflation",
    "return_to_custody_rates",
    "roster",
    "roster_changes",
    "roster_exclusions",
    "segregation_after_filing",
    "segregation_days_by_type",
    "segregation_status",
    "superseded_release_dates",
    "time_to_discharge_curve",
    "top_writeups_per_facility",
    "transfer_matrix",
    "unsentenced_time_held",
    "wage_ceiling",
    "work_program_matched_cohort",
    "writeup_counts",
    "writeup_rates",
    "writeups_hidden_by_transfer",
]
