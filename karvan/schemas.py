"""Input table schemas and the key columns shared across operators."""

PAIR_KEYS = ["product_id", "distributor_id"]
LOT_KEYS = ["factory_id", "product_id", "product_batch_no"]

# Delivery sheet column mapping: (header used by the factories, staging column, data type).
DELIVERY_SHEET_FIELDS = (
    ("کد دارو", "drug_code", "string"),
    ("کالا", "product_name", "string"),
    ("نام پخش", "distributor_name", "string"),
    ("شماره بچ", "batch_number", "string"),
    ("تاریخ انقضاء", "expiry_date", "date"),
    ("تعداد تحویلی", "delivered_quantity", "bigint"),
    ("تعداد تحویلی رند بالا", "delivered_quantity_round_up", "bigint"),
    ("تعداد تحویلی رند پایین", "delivered_quantity_round_down", "bigint"),
    ("تاریخ درخواست", "request_date", "date"),
    ("تاریخ تحویل", "delivery_date", "date"),
    ("ماه", "delivery_month", "int"),
    ("شماره نامه خروج از انبار", "warehouse_exit_letter_number", "string"),
    ("تعداد خروج از انبار", "warehouse_exit_quantity", "bigint"),
    ("جزئیات خروج از انبار", "warehouse_exit_details", "string"),
    ("وضعیت رسید", "receipt_status", "string"),
    ("تاریخ ریلیز", "release_date", "date"),
    ("تعداد روز بین تاریخ تحویلی و ریلیز", "days_between_delivery_release", "int"),
    ("تعداد تحویل روتین", "routine_delivery_quantity", "bigint"),
    ("تعداد درخواست زنجیره تامین", "supply_chain_request_quantity", "bigint"),
    ("کارخانه", "factory_name", "string"),
    ("توضیحات", "description", "string"),
)
DELIVERY_COLUMNS = [column for _, column, _ in DELIVERY_SHEET_FIELDS]

TABLE_SCHEMAS = {
    "sales_fact": "distributor_id bigint, center_id bigint, product_id bigint, fact_date date, qty bigint",
    "inventory_fact": (
        "factory_id bigint, distributor_id bigint, center_id bigint, product_id bigint, "
        "product_batch_no string, fact_date date, qty bigint, status string"
    ),
    "target_fact": "product_id bigint, target_year int, target_month int, target_quantity bigint",
    "dim_date": "calendar_date date, jalali_year int, jalali_month int, jalali_day int, jalali_yyyymm int",
    "dim_product": "product_id bigint, title string, title_en string",
    "dim_distributor": "distributor_id bigint, title string",
    "delivery_archives": "archive_id bigint, archive_name string, zip_bytes binary",
    "stg_deliveries": (
        "batch_id bigint, ingested_at timestamp, source_file string, "
        + ", ".join(
            f"{column} {data_type}" for _, column, data_type in DELIVERY_SHEET_FIELDS
        )
    ),
    "stg_factory_inventory": (
        "batch_id bigint, ingested_at timestamp, factory_id bigint, product_id bigint, "
        "product_batch_no string, as_of_datetime date, on_hand_qty bigint"
    ),
    "snp_factory_inventory": (
        "snapshot_date date, factory_id bigint, product_id bigint, on_hand_qty bigint, "
        "batch_id bigint, created_at timestamp"
    ),
    "batch_events": (
        "event_id bigint, batch_id bigint, event_kind string, event_at timestamp, batch_type string, "
        "triggered_by string, query_hash string, status string, message string"
    ),
    "extract_manifests": "batch_id bigint, batch_type string, manifest_json string",
    "planning_exceptions": (
        "product_id bigint, coverage_ratio double, target_coverage_ratio double, sales_window int, "
        "delivery_lower_bound double, delivery_upper_bound double, weight_demand double, "
        "weight_target_units double, weight_smoothing double, weight_shipment double, rules_off array<string>"
    ),
    "distributor_whitelist": "product_id bigint, distributor_id bigint",
}
