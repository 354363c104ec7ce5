"""Declared raw tables.

One spec per entity drives flattening (JSON path and type), the batch checks
(length limit, required columns) and the staging renames.  Schemas are always
declared, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

DEC = T.DecimalType(22, 6)
MONEY = "decimal(22,6)"


@dataclass(frozen=True)
class Field:
    """One raw column.

    ``path`` is the JSON path inside a record ("" for a column that is not read
    from JSON), ``max_len`` the character limit of a text column (None means
    unlimited) and ``required`` whether the warehouse rejects NULL there.
    """

    name: str
    dtype: str
    path: str = ""
    max_len: int | None = None
    required: bool = False
    stg_name: str | None = None


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    MONEY: DEC,
}


def spark_type(name: str) -> T.DataType:
    """The Spark type of a declared column type name."""
    return _TYPES[name]


def _f(name, dtype, path="", max_len=None, required=False, stg=None):
    return Field(name, dtype, path, max_len, required, stg)


EXTRACTED_AT = _f("extracted_at", "timestamp_ntz", required=True)


@dataclass(frozen=True)
class Table:
    """A raw table: stored name, API entity name, key column and fields."""

    name: str
    entity: str
    key: str
    fields: tuple

    @property
    def stored(self) -> str:
        """The table's name in a warehouse store (without the ``raw_`` prefix)."""
        return self.name[4:] if self.name.startswith("raw_") else self.name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(f.name, spark_type(f.dtype), True) for f in self.fields]
        )

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required and f.name != "extracted_at"]


CUSTOMER_CATEGORY = Table("raw_customer_category", "customerCategory", "id", (
    _f("id", "bigint", "id", required=True, stg="customer_category_id"),
    _f("name", "string", "name", 255, required=True),
    _f("default_category", "boolean", "defaultCategory"),
    _f("parent_name", "string", "parentName", 255),
    EXTRACTED_AT,
))

ITEM_CATEGORY = Table("raw_item_category", "itemCategory", "id", (
    _f("id", "bigint", "id", required=True, stg="item_category_id"),
    _f("name", "string", "name", 255, required=True),
    _f("default_category", "boolean", "defaultCategory"),
    _f("parent_name", "string", "parentName", 255),
    EXTRACTED_AT,
))

WAREHOUSE = Table("raw_warehouse", "warehouse", "id", (
    _f("id", "bigint", "id", required=True, stg="warehouse_id"),
    _f("name", "string", "name", 255, required=True, stg="warehouse_name"),
    _f("street", "string", "street", 255),
    _f("city", "string", "city", 100),
    _f("province", "string", "province", 100),
    _f("country", "string", "country", 100),
    _f("zip_code", "string", "zipCode", 20),
    _f("pic", "string", "pic", 255),
    _f("scrap_warehouse", "boolean", "scrapWarehouse"),
    _f("suspended", "boolean", "suspended"),
    EXTRACTED_AT,
))

BRANCH = Table("raw_branch", "branch", "id", (
    _f("id", "bigint", "id", required=True, stg="branch_id"),
    _f("name", "string", "name", 255, required=True),
    _f("street", "string", "street", 255),
    _f("city", "string", "city", 100),
    _f("province", "string", "province", 100),
    _f("country", "string", "country", 100),
    _f("zip_code", "string", "zipCode", 20),
    EXTRACTED_AT,
))

CUSTOMER = Table("raw_customer", "customer", "id", (
    _f("id", "bigint", "id", required=True, stg="customer_id"),
    _f("name", "string", "name", 255, required=True, stg="customer_name"),
    _f("customer_no", "string", "customerNo", 100),
    _f("category_name", "string", "categoryName", 255),
    _f("email", "string", "email", 255),
    _f("mobile_phone", "string", "mobilePhone", 50),
    _f("work_phone", "string", "workPhone", 50),
    _f("npwp_no", "string", "npwpNo", 50),
    _f("pkp_no", "string", "pkpNo", 50),
    _f("bill_street", "string", "billAddress.street", 255),
    _f("bill_city", "string", "billAddress.city", 100),
    _f("bill_province", "string", "billAddress.province", 100),
    _f("bill_country", "string", "billAddress.country", 100),
    _f("bill_zip_code", "string", "billAddress.zipCode", 20),
    _f("currency_code", "string", "currency.code", 10),
    _f("term_name", "string", "term.name", 255),
    _f("default_inc_tax", "boolean", "defaultIncTax"),
    _f("customer_limit_age", "boolean", "customerLimitAge"),
    _f("customer_limit_age_value", "int", "customerLimitAgeValue"),
    _f("customer_limit_amount", "boolean", "customerLimitAmount"),
    _f("customer_limit_amount_value", MONEY, "customerLimitAmountValue"),
    _f("price_category_name", "string", "priceCategory.name", 255),
    _f("discount_category_name", "string", "discountCategory.name", 255),
    _f("branch_id", "bigint", "branchId"),
    _f("branch_name", "string", "branchName", 255),
    EXTRACTED_AT,
))

ITEM = Table("raw_item", "item", "id", (
    _f("id", "bigint", "id", required=True, stg="item_id"),
    _f("item_no", "string", "no", 100, stg="item_number"),
    _f("name", "string", "name", 255, required=True, stg="item_name"),
    _f("item_type", "string", "itemType", 50, required=True),
    _f("item_category_name", "string", "itemCategory.name", 255),
    _f("upc_no", "string", "upcNo", 100),
    _f("unit_price", MONEY, "unitPrice"),
    _f("vendor_price", MONEY, "vendorPrice"),
    _f("unit1_name", "string", "unit1.name", 100, stg="unit_name"),
    _f("vendor_unit_name", "string", "vendorUnit.name", 100),
    _f("default_discount", "string", "defaultDiscount", 50),
    _f("use_ppn", "boolean", "usePpn"),
    _f("manage_sn", "boolean", "manageSN"),
    _f("control_quantity", "boolean", "controlQuantity"),
    _f("sales_gl_account_no", "string", "salesGlAccount.no", 100),
    _f("cogs_gl_account_no", "string", "cogsGlAccount.no", 100),
    _f("inventory_gl_account_no", "string", "inventoryGlAccount.no", 100),
    _f("weight", MONEY, "weight"),
    _f("notes", "string", "notes", None),
    EXTRACTED_AT,
))

# Invoice header: dates arrive as day-first text, the age is computed.
INVOICE = Table("raw_invoice", "invoice", "invoice_id", (
    _f("invoice_id", "bigint", "id", required=True),
    _f("invoice_number", "string", "number", 100),
    _f("trans_date", "date", "transDate"),
    _f("due_date", "date", "dueDate"),
    _f("ship_date", "date", "shipDate"),
    _f("customer_id", "bigint", "customer.id"),
    _f("customer_name", "string", "customer.name", 255),
    _f("sub_total", MONEY, "subTotal"),
    _f("total_amount", MONEY, "totalAmount"),
    _f("outstanding", MONEY, "outstanding"),
    _f("status", "string", "status", 50),
    _f("approval_status", "string", "approvalStatus", 50),
    _f("po_number", "string", "poNumber", 100),
    _f("sales_order_id", "bigint", "salesOrderId"),
    _f("delivery_order_id", "bigint", "deliveryOrderId"),
    _f("payment_term_id", "bigint", "paymentTerm.id"),
    _f("payment_term_name", "string", "paymentTerm.name", 255),
    _f("currency_id", "bigint", "currency.id"),
    _f("currency_code", "string", "currency.code", 10),
    _f("rate", MONEY, "rate"),
    _f("branch_id", "bigint", "branchId"),
    _f("branch_name", "string", "branchName", 255),
    _f("invoice_age_days", "int"),
    _f("created_by", "string", "createdBy", 255),
    _f("printed_time", "timestamp_ntz", "printedTime"),
    EXTRACTED_AT,
))

# Invoice line: paths are relative to one detailItem element; the invoice id
# and number come from the enclosing document.
INVOICE_DETAIL = Table("raw_invoice_detail", "invoiceDetail", "detail_id", (
    _f("detail_id", "bigint", "id", required=True),
    _f("invoice_id", "bigint", required=True),
    _f("invoice_number", "string", max_len=100),
    _f("item_id", "bigint", "item.id"),
    _f("item_no", "string", "item.no", 100),
    _f("item_name", "string", "item.name", 255),
    _f("item_category_id", "bigint", "item.itemCategoryId"),
    _f("quantity", MONEY, "quantity"),
    _f("unit_id", "bigint", "itemUnit.id"),
    _f("unit_name", "string", "itemUnit.name", 100),
    _f("unit_ratio", MONEY, "unitRatio"),
    _f("unit_price", MONEY, "unitPrice"),
    _f("gross_amount", MONEY, "grossAmount"),
    _f("sales_amount", MONEY, "salesAmount"),
    _f("warehouse_id", "bigint", "warehouse.id"),
    _f("warehouse_name", "string", "warehouse.name", 255),
    _f("sales_order_detail_id", "bigint", "salesOrderDetailId"),
    _f("delivery_order_detail_id", "bigint", "deliveryOrderDetailId"),
    _f("seq", "int", "seq"),
    EXTRACTED_AT,
))

MASTER_TABLES = (CUSTOMER_CATEGORY, ITEM_CATEGORY, WAREHOUSE, CUSTOMER, ITEM)
RAW_TABLES = (BRANCH, WAREHOUSE, CUSTOMER_CATEGORY, ITEM_CATEGORY, CUSTOMER, ITEM,
              INVOICE, INVOICE_DETAIL)
BY_NAME = {t.name: t for t in RAW_TABLES}
BY_ENTITY = {t.entity: t for t in RAW_TABLES}

# The two extract tables of one run, as landed from the API.
API_LIST_PAGES = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])
INVOICE_DOC_FETCHES = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
EXTRACT_SCHEMAS = {"api_list_pages": API_LIST_PAGES, "invoice_doc_fetches": INVOICE_DOC_FETCHES}
