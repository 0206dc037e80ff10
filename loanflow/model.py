"""Record layouts and value domains of the loan-application data model.

One definition serves every reader: the Parquet tables, the JSON payloads on
the message topics and the profile store all share these field names and
types, so an enriched application looks the same whichever way it arrived.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Value domains of the categorical fields, as the source systems produce them.
APPLICATION_CHANNELS = ["MOBILE_APP", "WEB", "BRANCH", "PHONE", "PARTNER"]
LOAN_PURPOSES = [
    "MORTGAGE",
    "CAR_LOAN",
    "PERSONAL_LOAN",
    "BUSINESS_LOAN",
    "EDUCATION_LOAN",
    "DEBT_CONSOLIDATION",
]
DECISIONS = ["APPROVED", "REJECTED", "MANUAL_REVIEW", "PENDING"]
FRAUD_CHECK_RESULTS = ["PASS", "FLAG", "REVIEW", "FAIL"]
VERIFICATION_STATUSES = ["VERIFIED", "PENDING", "FAILED", "NOT_REQUIRED"]
CUSTOMER_SEGMENTS = ["Mass", "Mass Affluent", "Affluent", "High Net Worth"]
EMPLOYMENT_TYPES = [
    "FULL_TIME",
    "PART_TIME",
    "SELF_EMPLOYED",
    "CONTRACTOR",
    "UNEMPLOYED",
    "RETIRED",
]
COLLATERAL_TYPES = ["Vehicle", "Property", "Investment", "Other"]
REQUIRED_DOCUMENTS = [
    "ID_PROOF",
    "ADDRESS_PROOF",
    "INCOME_PROOF",
    "BANK_STATEMENTS",
    "TAX_RETURNS",
]
LOAN_TERMS_MONTHS = [12, 24, 36, 48, 60, 72, 84, 96, 120]
BROWSER_LANGUAGES = ["en-US", "en-GB", "es-ES", "fr-FR"]
DEVICE_TYPES = ["MOBILE", "DESKTOP", "TABLET"]

# Topic names of the two streaming pipelines.
EMBEDDED_TOPIC = "stream-loan-events"
LOOKUP_TOPIC = "loan-application-with-redis-events"

# Profile-store keys are this prefix followed by the decimal customer id.
PROFILE_KEY_PREFIX = "customer:"

_S, _I, _L, _F, _B = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.FloatType(),
    T.BooleanType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ADDRESS = _struct(
    ("street", _S),
    ("city", _S),
    ("state", _S),
    ("postal_code", _S),
    ("country", _S),
    ("longitude", _F),
    ("latitude", _F),
    ("residence_duration_months", _I),
)

FINANCIAL_PROFILE = _struct(
    ("monthly_income", _F),
    ("annual_income", _F),
    ("employment_type", _S),
    ("employer_name", _S),
    ("job_title", _S),
    ("employment_duration_months", _I),
    ("credit_score", _I),
    ("existing_loans_count", _I),
    ("total_existing_loan_amount", _F),
    ("monthly_expenses", _F),
    ("savings_balance", _F),
    ("checking_balance", _F),
    ("investment_portfolio_value", _F),
    ("last_year_tax_return_amount", _F),
    ("bankruptcy_history", _B),
    ("last_bankruptcy_date", _S),
    ("debt_to_income_ratio", _F),
)

BEHAVIORAL_METRICS = _struct(
    ("average_monthly_transactions", _I),
    ("last_month_transactions", _I),
    ("average_transaction_value", _F),
    ("largest_transaction_amount", _F),
    ("frequent_merchant_categories", T.ArrayType(_S)),
    ("mobile_banking_usage_score", _I),
    ("card_payment_frequency", _I),
    ("atm_withdrawal_frequency", _I),
    ("international_transactions_frequency", _I),
    ("missed_payment_count_last_year", _I),
    ("overdraft_frequency", _I),
    ("investment_risk_score", _I),
    ("savings_frequency", _I),
    ("customer_service_calls_count", _I),
    ("fraud_alerts_count", _I),
)

CUSTOMER_PROFILE = _struct(
    ("customer_id", _L),
    ("first_name", _S),
    ("last_name", _S),
    ("email", _S),
    ("phone_number", _S),
    ("date_of_birth", _S),
    ("age", _I),
    ("gender", _S),
    ("nationality", _S),
    ("marital_status", _S),
    ("number_of_dependents", _I),
    ("education_level", _S),
    ("occupation", _S),
    ("customer_segment", _S),
    ("relationship_tenure_months", _I),
    ("address", ADDRESS),
    ("financial_profile", FINANCIAL_PROFILE),
    ("behavioral_metrics", BEHAVIORAL_METRICS),
    ("preferred_contact_method", _S),
    ("language_preference", _S),
    ("social_media_presence_score", _I),
    ("customer_lifetime_value", _F),
    ("churn_risk_score", _F),
    ("credit_product_count", _I),
    ("insurance_product_count", _I),
    ("investment_product_count", _I),
    ("last_contact_date", _S),
    ("marketing_campaign_responses", _I),
    ("referral_count", _I),
    ("satisfaction_score", _F),
    ("digital_banking_status", _B),
    ("vip_status", _B),
    ("loyalty_program_tier", _S),
    ("last_feedback_date", _S),
    ("feedback_sentiment_score", _F),
    ("preferred_banking_channel", _S),
    ("risk_category", _S),
    ("kyc_status", _S),
    ("last_kyc_update_date", _S),
    ("document_verification_status", _S),
    ("privacy_preferences", T.MapType(_S, _B)),
    ("notification_preferences", T.MapType(_S, _B)),
    ("linked_accounts_count", _I),
    ("device_preferences", T.ArrayType(_S)),
    ("average_product_holding_duration", _I),
    ("product_recommendation_score", _F),
    ("cross_sell_eligibility_score", _F),
    ("last_product_purchase_date", _S),
    ("fraud_check_status", _S),
    ("credit_limit_utilization", _F),
    ("last_credit_review_date", _S),
)

APPLICATION_EVENT = _struct(
    ("event_id", _S),
    ("customer_id", _L),
    ("timestamp", T.TimestampType()),
    ("application_channel", _S),
    ("loan_purpose", _S),
    ("requested_amount", _F),
    ("requested_term_months", _I),
    ("proposed_interest_rate", _F),
    ("collateral_type", _S),
    ("collateral_value", _F),
    ("cosigner_present", _B),
    ("cosigner_credit_score", _I),
    ("monthly_payment", _F),
    ("debt_to_income_ratio_after_loan", _F),
    ("application_score", _F),
    ("risk_assessment_score", _F),
    ("automated_decision", _S),
    ("required_documents", T.ArrayType(_S)),
    ("missing_documents", T.ArrayType(_S)),
    ("credit_check_consent", _B),
    ("employment_verification_status", _S),
    ("income_verification_status", _S),
    ("identity_verification_score", _F),
    ("fraud_check_result", _S),
    ("device_fingerprint", _S),
    ("ip_address", _S),
    ("session_duration", _I),
    ("number_of_attempts", _I),
    ("previous_applications_count", _I),
    ("marketing_campaign_id", _S),
    ("partner_referral_id", _S),
    ("application_completion_time", _I),
    ("user_agent", _S),
    ("browser_language", _S),
    ("geo_location", T.MapType(_S, _F)),
    ("device_type", _S),
    ("correlation_id", _S),
    ("batch_id", _S),
)

# An application with the customer's profile nested beside it.
ENRICHED_EVENT = T.StructType(
    list(APPLICATION_EVENT.fields) + [T.StructField("customer_profile", CUSTOMER_PROFILE, True)]
)

# Records as a topic reader returns them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", _S, True),
        T.StructField("partition", _I, True),
        T.StructField("offset", _L, True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", _I, True),
    ]
)

EVENT_FIELDS = [f.name for f in APPLICATION_EVENT.fields]
