"""Declared schemas of the stored tables, the request log and request bodies.

Tables are always read with these schemas, never inferred.  All ids are
opaque ``bigint``; timestamps are wall-clock ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    "shops": (
        "id bigint, name string, logo string, description string, phone string, "
        "category array<string>, storecode int, store_unique_name string, currency string, "
        "plan string, gstin string, upi_id string, status boolean, bill_counter int, "
        "created_at timestamp_ntz"),
    "company_users": "id bigint, company_id bigint, user_id bigint, role string, deleted boolean",
    "addresses": (
        "id bigint, company_id bigint, client_id bigint, delivery_partner_id bigint, "
        "lat double, lng double, active boolean, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, name string, street string, locality string, "
        "landmark string, city string, state string, pincode string, house_details string, "
        "type string, formatted_address string"),
    "categories": "id bigint, company_id bigint, name string, created_at timestamp_ntz",
    "products": "id bigint, company_id bigint, category_id bigint, name string",
    "variants": (
        "id bigint, product_id bigint, company_id bigint, name string, code string, "
        "status boolean, s_price double, d_price double, discount double, "
        "images array<string>, created_at timestamp_ntz"),
    "stock_items": "id bigint, variant_id bigint, size string, qty int, barcode string",
    "shoppers": (
        "id bigint, name string, phone string, gender string, dob string, deleted boolean, "
        "created_at timestamp_ntz"),
    "couriers": (
        "id bigint, partner_id int, name string, phone string, status boolean, "
        "deleted boolean, updated_at timestamp_ntz, email string, gender string, dob string, "
        "profile_pic string, blood_group string, ifsc string, account_no string, "
        "bank_name string, upi_id string, branch string, adharnumber string, "
        "pan_number string, driving_license_doc string, aadhaar_card_docs string, "
        "pan_card_doc string, referral string"),
    "trynbuys": (
        "id bigint, order_number int, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "checkout_method string, subtotal double, product_discount double, "
        "total_discount double, shipping double, delivery_type string, "
        "delivery_time timestamp_ntz, order_status string, packing_status string, "
        "location_id bigint, client_id bigint, delivery_partner_id bigint, "
        "waiting_fee double, waiting_time double"),
    "order_lines": (
        "id bigint, trynbuy_id bigint, variant_id bigint, item_id bigint, quantity int, "
        "status string, line_type string"),
    "courier_earnings": (
        "id bigint, trynbuy_id bigint, delivery_partner_id bigint, deliverFees string, "
        "waitingFees string, tips string, surge string, distance double, "
        "waiting_time double, created_at timestamp_ntz"),
    "packing_reads": "request_id string, received_at timestamp_ntz, trynbuy_id bigint, client_id bigint",
    "room_log": (
        "id bigint, received_at timestamp_ntz, socket_id string, action string, company_id bigint, "
        "client_id bigint"),
    "api_requests": (
        "request_id string, seq bigint, received_at timestamp_ntz, sent_at timestamp_ntz, "
        "method string, path string, params string, body string, client_id bigint, "
        "partner_id bigint, user_agent string"),
}


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])


# Request bodies, by route.  Numbers that callers sometimes send as text
# (quantities) are declared as string and cast afterwards; every other field
# that does not fit its declared type reads as null.
ORDER_ITEM = (
    "struct<id: bigint, selectedSize: string, quantity: string, "
    "items: array<struct<id: bigint, size: string>>>")
ORDER_COMPANY = (
    f"struct<companyId: bigint, companyLocationId: bigint, items: array<{ORDER_ITEM}>>")
ORDER_BODY = (
    "checkoutMethod string, subtotal double, productDiscount double, totalDiscount double, "
    "shipping double, deliveryType string, deliveryTime string, waitingTime double, "
    "waitingFee double, locationId bigint, "
    f"groups array<struct<companies: array<{ORDER_COMPANY}>>>")

SETTLED_ITEM = (
    "struct<id: bigint, itemId: bigint, name: string, quantity: double, s_price: double, "
    "d_price: double, tax: double, size: string, barcode: string, categoryId: bigint>")
SETTLEMENT_BODY = (
    "trynbuyId bigint, companyId bigint, paymentMethod string, transactionId string, "
    "subtotal double, grandTotal double, discount double, deliveryFees double, "
    "waitingFee double, "
    f"keptItems array<{SETTLED_ITEM}>, returnedItems array<{SETTLED_ITEM}>")

ROUTE_SEARCH_BODY = (
    "home struct<lat: string, lng: string>, shops array<struct<lat: double, lng: double>>, "
    "route array<array<double>>")

ADDRESS_BODY = (
    "id bigint, name string, formattedAddress string, houseDetails string, landmark string, "
    "type string, lat double, lng double, active boolean")

PARTNER_BODY = (
    "name string, phone string, bankName string, bank_name string, accountNo string, "
    "account_no string, ifsc string, drivingLicenseDoc string, driving_license_doc string, "
    "status boolean, address string, email string")

BANK_PATCH_BODY = (
    "ifsc string, accountNo string, account_no string, bankName string, bank_name string, "
    "upiId string, upi_id string, branch string, email string")

CLIENT_PATCH_BODY = "name string, gender string, dob string"

DEVICE_BODY = "deviceId string, token string, userAgent string"

STATUS_BODY = "status string"

PHONE_BODY = "phone string"

PAYMENT_INITIATE_BODY = "amount string, currency string"

PAYMENT_VERIFY_BODY = "order_id string, payment_id string, signature string"

PARAMS = "map<string, string>"
