"""Names and declared types of the consumer-credit tables."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "SK_ID_CURR"
LABEL = "TARGET"
PREV_ID = "SK_ID_PREV"
BUREAU_ID = "SK_ID_BUREAU"
MONTH = "MONTHS_BALANCE"

ID_COLUMNS = (KEY, PREV_ID, BUREAU_ID)

APPLICANTS = "application_train"
SCORING_APPLICANTS = "application_test"
PREVIOUS = "previous_application"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
CARDS = "credit_card_balance"
POS_CASH = "pos_cash_balance"
INSTALMENTS = "installments_payments"

SOURCE_TABLES = (APPLICANTS, SCORING_APPLICANTS, PREVIOUS, BUREAU, BUREAU_BALANCE,
                 CARDS, POS_CASH, INSTALMENTS)
HISTORY_TABLES = (PREVIOUS, BUREAU, BUREAU_BALANCE, CARDS, POS_CASH, INSTALMENTS)
APPLICANT_HISTORY_TABLES = (PREVIOUS, BUREAU, CARDS, POS_CASH, INSTALMENTS)
MONTHLY_TABLES = (BUREAU_BALANCE, CARDS, POS_CASH)

# Integer-coded category of the applicant tables.
HOUR_COLUMN = "HOUR_APPR_PROCESS_START"

# The point-of-sale columns that get a recency-weighted mean.
POS_WEIGHTED_COLUMNS = ("CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "SK_DPD", "SK_DPD_DEF")

# Applicant categoricals that the model input rescales to [0, 1] in the
# original layout (the declared, non-text-typed categoricals).
DECLARED_APPLICANT_CATEGORICALS = (
    "FONDKAPREMONT_MODE", "HOUR_APPR_PROCESS_START", "HOUSETYPE_MODE", "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "NAME_INCOME_TYPE", "NAME_TYPE_SUITE",
    "OCCUPATION_TYPE", "ORGANIZATION_TYPE", "WALLSMATERIAL_MODE", "WEEKDAY_APPR_PROCESS_START",
)

# The full declared list of the original preprocessing, in its order: the
# applicant block above, then history-derived names.
DECLARED_CATEGORICALS = DECLARED_APPLICANT_CATEGORICALS + (
    "NAME_CONTRACT_TYPE_BAVG", "WEEKDAY_APPR_PROCESS_START_BAVG", "NAME_CASH_LOAN_PURPOSE",
    "NAME_CONTRACT_STATUS", "NAME_PAYMENT_TYPE", "CODE_REJECT_REASON", "NAME_TYPE_SUITE_BAVG",
    "NAME_CLIENT_TYPE", "NAME_GOODS_CATEGORY", "NAME_PORTFOLIO", "NAME_PRODUCT_TYPE",
    "CHANNEL_TYPE", "NAME_SELLER_INDUSTRY", "NAME_YIELD_GROUP", "PRODUCT_COMBINATION",
    "NAME_CONTRACT_STATUS_CCAVG", "STATUS", "NAME_CONTRACT_STATUS_CAVG",
)

# Columns of the original wide table that its 200-column feature layout leaves
# out: ids, the label, and numbers that were more than 80 % empty.
NOT_IN_ORIGINAL_LAYOUT = (
    "SK_ID_CURR", "TARGET", "SK_ID_PREV", "SK_ID_BUREAU", "RATE_INTEREST_PRIMARY",
    "RATE_INTEREST_PRIVILEGED", "AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_OTHER_CURRENT",
    "AMT_DRAWINGS_POS_CURRENT", "AMT_INST_MIN_REGULARITY", "AMT_PAYMENT_CURRENT",
    "CNT_DRAWINGS_ATM_CURRENT", "CNT_DRAWINGS_OTHER_CURRENT", "CNT_DRAWINGS_POS_CURRENT",
    "CNT_INSTALMENT_MATURE_CUM", "MONTHS_BALANCE_B_B",
)

# 0-based positions, in that layout, of the applicants' categorical columns.
# The other columns fill the places between them in the order of the tables.
ORIGINAL_POSITIONS = {
    "NAME_CONTRACT_TYPE": 0, "CODE_GENDER": 1, "FLAG_OWN_CAR": 2, "FLAG_OWN_REALTY": 3,
    "NAME_TYPE_SUITE": 9, "NAME_INCOME_TYPE": 10, "NAME_EDUCATION_TYPE": 11,
    "NAME_FAMILY_STATUS": 12, "NAME_HOUSING_TYPE": 13, "OCCUPATION_TYPE": 26,
    "WEEKDAY_APPR_PROCESS_START": 30, "HOUR_APPR_PROCESS_START": 31, "ORGANIZATION_TYPE": 38,
    "FONDKAPREMONT_MODE": 84, "HOUSETYPE_MODE": 85, "WALLSMATERIAL_MODE": 87,
    "EMERGENCYSTATE_MODE": 88,
}

# Text columns of each table; every other non-id column is a number.
STRING_COLUMNS = {
    APPLICANTS: (
        "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
        "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS",
        "NAME_HOUSING_TYPE", "OCCUPATION_TYPE", "WEEKDAY_APPR_PROCESS_START",
        "ORGANIZATION_TYPE", "FONDKAPREMONT_MODE", "HOUSETYPE_MODE", "WALLSMATERIAL_MODE",
        "EMERGENCYSTATE_MODE",
    ),
    PREVIOUS: (
        "NAME_CONTRACT_TYPE", "WEEKDAY_APPR_PROCESS_START", "FLAG_LAST_APPL_PER_CONTRACT",
        "NAME_CASH_LOAN_PURPOSE", "NAME_CONTRACT_STATUS", "NAME_PAYMENT_TYPE",
        "CODE_REJECT_REASON", "NAME_TYPE_SUITE", "NAME_CLIENT_TYPE", "NAME_GOODS_CATEGORY",
        "NAME_PORTFOLIO", "NAME_PRODUCT_TYPE", "CHANNEL_TYPE", "NAME_SELLER_INDUSTRY",
        "NAME_YIELD_GROUP", "PRODUCT_COMBINATION",
    ),
    BUREAU: ("CREDIT_ACTIVE", "CREDIT_CURRENCY", "CREDIT_TYPE"),
    BUREAU_BALANCE: ("STATUS",),
    CARDS: ("NAME_CONTRACT_STATUS",),
    POS_CASH: ("NAME_CONTRACT_STATUS",),
    INSTALMENTS: (),
}
STRING_COLUMNS[SCORING_APPLICANTS] = STRING_COLUMNS[APPLICANTS]

# Integer columns that are not ids; every remaining column is a double.
INTEGER_COLUMNS = {
    APPLICANTS: {LABEL: T.LongType(), HOUR_COLUMN: T.LongType()},
    SCORING_APPLICANTS: {HOUR_COLUMN: T.LongType()},
    BUREAU_BALANCE: {MONTH: T.IntegerType()},
    CARDS: {MONTH: T.IntegerType()},
    POS_CASH: {MONTH: T.IntegerType()},
}


def declared_type(table: str, column: str) -> T.DataType:
    """The declared Spark type of ``table.column``: ids are long, text is
    string, months and integer categories as listed, every other number double."""
    if column in ID_COLUMNS:
        return T.LongType()
    if column in STRING_COLUMNS.get(table, ()):
        return T.StringType()
    special = INTEGER_COLUMNS.get(table, {})
    if column in special:
        return special[column]
    return T.DoubleType()

# Numeric columns of the history tables other than ids, in stored order.
PREVIOUS_NUMERIC = (
    "AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE",
    "HOUR_APPR_PROCESS_START", "NFLAG_LAST_APPL_IN_DAY", "RATE_DOWN_PAYMENT",
    "RATE_INTEREST_PRIMARY", "RATE_INTEREST_PRIVILEGED", "DAYS_DECISION", "SELLERPLACE_AREA",
    "CNT_PAYMENT", "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE", "DAYS_TERMINATION", "NFLAG_INSURED_ON_APPROVAL",
)
BUREAU_NUMERIC = (
    "DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT",
    "AMT_CREDIT_MAX_OVERDUE", "CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT",
    "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE", "DAYS_CREDIT_UPDATE", "AMT_ANNUITY",
)
CARD_NUMERIC = (
    "MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT",
    "AMT_DRAWINGS_CURRENT", "AMT_DRAWINGS_OTHER_CURRENT", "AMT_DRAWINGS_POS_CURRENT",
    "AMT_INST_MIN_REGULARITY", "AMT_PAYMENT_CURRENT", "AMT_PAYMENT_TOTAL_CURRENT",
    "AMT_RECEIVABLE_PRINCIPAL", "AMT_RECIVABLE", "AMT_TOTAL_RECEIVABLE",
    "CNT_DRAWINGS_ATM_CURRENT", "CNT_DRAWINGS_CURRENT", "CNT_DRAWINGS_OTHER_CURRENT",
    "CNT_DRAWINGS_POS_CURRENT", "CNT_INSTALMENT_MATURE_CUM", "SK_DPD", "SK_DPD_DEF",
)
INSTALMENT_NUMERIC = (
    "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT",
    "AMT_INSTALMENT", "AMT_PAYMENT",
)
