"""Names and constants that describe the entity x period retention panel.

The defaults describe a student x term panel: one row per student per attended
term, a calendar of terms with an integer ``term_order`` as the only time axis,
and a linear or tree model that predicts whether the student enrols again in
the very next calendar term.
"""

from __future__ import annotations

# Numeric model inputs, in the order of the scoring record.
NUMERIC_FEATURES: tuple[str, ...] = (
    "term_number",
    "enrollment_intensity_numeric",
    "credits_attempted",
    "credits_completed",
    "credit_completion_rate",
    "cumulative_credits_attempted",
    "cumulative_credits_completed",
    "cumulative_credit_completion_rate",
    "term_gpa",
    "cumulative_gpa",
    "gpa_change",
    "academic_momentum",
    "courses_withdrawn",
    "cumulative_withdrawals",
    "courses_repeated",
    "cumulative_repeats",
    "advising_contact_flag",
    "financial_aid_flag",
    "prior_term_enrolled_flag",
)

# Categorical model inputs, after the numeric ones.
CATEGORICAL_FEATURES: tuple[str, ...] = ("program", "entry_type")

MODEL_INPUTS: tuple[str, ...] = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# Fields of a scoring request in record order: intensity is sent as text and
# becomes enrollment_intensity_numeric before scoring.
REQUEST_FIELDS: tuple[str, ...] = (
    "term_number",
    "enrollment_intensity",
    "credits_attempted",
    "credits_completed",
    "credit_completion_rate",
    "cumulative_credits_attempted",
    "cumulative_credits_completed",
    "cumulative_credit_completion_rate",
    "term_gpa",
    "cumulative_gpa",
    "gpa_change",
    "academic_momentum",
    "courses_withdrawn",
    "cumulative_withdrawals",
    "courses_repeated",
    "cumulative_repeats",
    "advising_contact_flag",
    "financial_aid_flag",
    "prior_term_enrolled_flag",
    "program",
    "entry_type",
)

# Attributes used only to slice outcomes and metrics, never as model inputs.
PROTECTED_ATTRIBUTES: tuple[str, ...] = (
    "age_band",
    "gender",
    "first_gen_flag",
    "distance_from_campus_band",
)

# The programs of the registrar's catalogue, in their canonical spelling.
PROGRAMS: tuple[str, ...] = (
    "Undeclared",
    "Business Administration",
    "Nursing Science",
    "Mechanical Engineering",
    "Psychology",
    "Computer Science",
    "Liberal Studies",
    "Biology",
)

ENTRY_TYPES: tuple[str, ...] = ("first_time", "transfer")
INTENSITIES: tuple[str, ...] = ("full_time", "part_time")
RISK_TIERS: tuple[str, ...] = ("low", "medium", "high")

LABEL = "persisted_next_term"
ENTITY = "student_id"
PERIOD = "term_id"
CLOCK = "term_order"

# Default split cut points on term_order: train <= 18, validation <= 20, test above.
TRAIN_MAX_TERM_ORDER = 18
VALIDATION_MAX_TERM_ORDER = 20

SEED = 42

# Population stability index cut points and the floor on bin shares.
PSI_MODERATE = 0.10
PSI_SIGNIFICANT = 0.25
PSI_FLOOR = 1e-4
DRIFT_MIN_ROWS = 30
DRIFT_WINDOW_ROWS = 1000

# Ordering of drift statuses by severity; stable and insufficient data tie.
STATUS_SEVERITY = {
    "significant_shift": 3,
    "moderate_shift": 2,
    "stable": 0,
    "insufficient_data": 0,
}

# Eight features summarised per outcome by the error analysis.
ERROR_ANALYSIS_FEATURES: tuple[str, ...] = (
    "term_gpa",
    "cumulative_gpa",
    "credit_completion_rate",
    "cumulative_credit_completion_rate",
    "courses_withdrawn",
    "courses_repeated",
    "advising_contact_flag",
    "financial_aid_flag",
)

# Order of the feature table's 32 columns.
FEATURE_TABLE_COLUMNS: tuple[str, ...] = (
    "student_id",
    "term_id",
    "term_order",
    "term_number",
    "program",
    "entry_type",
    "age_band",
    "gender",
    "first_gen_flag",
    "distance_from_campus_band",
    "enrollment_intensity",
    "enrollment_intensity_numeric",
    "credits_attempted",
    "credits_completed",
    "credit_completion_rate",
    "cumulative_credits_attempted",
    "cumulative_credits_completed",
    "cumulative_credit_completion_rate",
    "term_gpa",
    "cumulative_gpa",
    "gpa_change",
    "academic_momentum",
    "courses_withdrawn",
    "cumulative_withdrawals",
    "courses_repeated",
    "cumulative_repeats",
    "advising_contact_flag",
    "financial_aid_flag",
    "prior_term_enrolled_flag",
    "is_graduating_term",
    "censored_flag",
    "persisted_next_term",
)
