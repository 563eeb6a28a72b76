"""Validation rules for typed order rows, and the rule set each job applies."""

from ordersieve.operators.validation import Rule

ORDER_ID = Rule("INVALID_ORDER_ID", "order_id IS NOT NULL")
AMOUNT = Rule("INVALID_AMOUNT", "amount > 0")
DATE = Rule("INVALID_DATE", "order_day IS NOT NULL")
PROVINCE = Rule("MISSING_PROVINCE", "trim(province) <> ''")
# customer_id is nullable, but a non-null value must reference an existing customer.
CUSTOMER = Rule("CUSTOMER_NOT_FOUND", "customer_id IS NULL OR is_listed")

VALUE_RULES = (AMOUNT, DATE)
QUALITY_RULES = (AMOUNT, DATE, PROVINCE)
REPORT_RULES = (AMOUNT, DATE, CUSTOMER)
STREAM_RULES = (ORDER_ID, AMOUNT, DATE, PROVINCE)
