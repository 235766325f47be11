"""Output schemas that consumers of each named query rely on."""

ORDER = (
    "customer_id bigint, order_item_suffix int, order_agreement_suffix int, "
    "service_unit_no string, order_no bigint, plan_code string, plan_purchase_date date, "
    "plan_start_date date, plan_expire_date date, original_third_party_id string, "
    "combined_third_party_id string, merchandise_code string, call_type string, "
    "origin_code string, created_date date, created_unit_no string, created_employee_no string, "
    "status_code string, status_date date, provider_code string, item_model_no string, "
    "item_serial_no string, brand_name string, scheduled_date date"
)
RENAMED_ORDER = ORDER.replace("item_model_no", "model_no").replace(
    "item_serial_no", "serial_no"
)
REPORT = (
    f"{RENAMED_ORDER}, product_contract_id bigint, product_start_date date, product_end_date date, "
    "customer_key bigint, min_agreement_suffix int"
)
ORDER_KEY = (
    "order_no bigint, customer_id bigint, order_item_suffix int, created_date date"
)
CONTRACT = (
    "contract_id bigint, customer_key bigint, item_suffix int, product_start_date date, "
    "product_end_date date, loaded_at timestamp_ntz"
)
