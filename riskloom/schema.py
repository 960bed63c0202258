"""Table and key column names for the lender's data. Other columns are selected by data type."""

APPLICANT_ID = "sk_id_curr"
LOAN_ID = "sk_id_bureau"
LABEL = "target"
ID_MARKER = "sk_id"

TRAIN = "application_train"
TEST = "application_test"
LOANS = "bureau"
STATEMENTS = "bureau_balance"
LOAN_CHANGES = "bureau_updates"
UPLOADS = "application_csv"

REQUIRED_COLUMNS = {
    TRAIN: (APPLICANT_ID, LABEL),
    TEST: (APPLICANT_ID,),
    LOANS: (LOAN_ID, APPLICANT_ID),
    STATEMENTS: (LOAN_ID,),
    LOAN_CHANGES: ("change_id", "changed_at", "withdrawn", LOAN_ID, APPLICANT_ID),
    UPLOADS: ("file_id", "line_no", "line_text"),
}

# Third-party credit scores; higher means lower risk.
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
BENCHMARK_SCORE = "ext_source_3"

DEFAULT_FOLDS = 5
DEFAULT_SEED = 50
