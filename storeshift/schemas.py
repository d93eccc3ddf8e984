"""Column lists and header mappings shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Catalog line columns, in export order.
CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("blog_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("published", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("tax_status", T.StringType()),
    T.StructField("weight_lbs", T.DoubleType()),
    T.StructField("sale_price", T.DoubleType()),
    T.StructField("regular_price", T.DoubleType()),
    T.StructField("categories", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("images", T.StringType()),
    T.StructField("attr_1_name", T.StringType()),
    T.StructField("attr_1_value", T.StringType()),
    T.StructField("attr_2_name", T.StringType()),
    T.StructField("attr_2_value", T.StringType()),
    T.StructField("attr_3_name", T.StringType()),
    T.StructField("attr_3_value", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

# Number of attribute name/value slot pairs in a snapshot line. Other exports may have more.
ATTRIBUTE_SLOTS = 3

# Columns of a line as the import reads it: all attribute slots, however many, in one column.
LINE_COLUMNS = [*[c for c in CATALOG_COLUMNS if not c.startswith("attr_")], "attributes"]

# Catalog export CSV header -> catalog column. Attribute headers are generated from
# the slot count; ``sources.csv_files`` pairs them up and checks they match.
CATALOG_CSV_HEADERS = {
    "ID": "id",
    "Blog": "blog_id",
    "Type": "type",
    "SKU": "sku",
    "Name": "name",
    "Published": "published",
    "Description": "description",
    "Tax status": "tax_status",
    "Weight (lbs)": "weight_lbs",
    "Sale price": "sale_price",
    "Regular price": "regular_price",
    "Categories": "categories",
    "Tags": "tags",
    "Images": "images",
    "Exported": "exported_at",
}

# Text a catalog CSV uses for a missing value.
MISSING_VALUE_TOKENS = ["NA", "N/A", "NULL", "None", "nan"]

# Product import columns that the import fills, in their default order.
PRODUCT_FILLED_COLUMNS = [
    "Handle", "Title", "Variant SKU", "Body (HTML)", "Vendor", "Tags", "Published",
    "Option1 Name", "Option1 Value", "Variant Price", "Variant Compare At Price",
    "Variant Requires Shipping", "Variant Taxable", "Image Src", "Variant Image",
    "Variant Inventory Policy", "Variant Fulfillment Service", "Variant Weight Unit",
    "Variant Grams", "Image Position",
]

# Product import columns the import always leaves empty.
PRODUCT_EMPTY_COLUMNS = [
    "Type", "Variant Inventory Tracker", "Variant Barcode", "Variant Tax Code",
    "Image Alt Text", "Gift Card", "SEO Title", "SEO Description",
    "Google Shopping / Google Product Category", "Google Shopping / Gender",
    "Google Shopping / Age Group", "Google Shopping / MPN",
    "Google Shopping / AdWords Grouping", "Google Shopping / AdWords Labels",
    "Google Shopping / Condition", "Google Shopping / Custom Product",
    "Google Shopping / Custom Label 0", "Google Shopping / Custom Label 1",
    "Google Shopping / Custom Label 2", "Google Shopping / Custom Label 3",
    "Google Shopping / Custom Label 4", "Option2 Name", "Option2 Value",
    "Option3 Name", "Option3 Value", "Cost per item",
]

PRODUCT_COLUMNS = PRODUCT_FILLED_COLUMNS + PRODUCT_EMPTY_COLUMNS

# Columns a template must contain for the import to be usable.
PRODUCT_REQUIRED_COLUMNS = ["Handle", "Title", "Variant SKU"]

# Customer import: (column in our tables, header of the written file), in file order.
CUSTOMER_FIELDS = [
    ("first_name", "First Name"),
    ("last_name", "Last Name"),
    ("email", "Email"),
    ("company", "Company"),
    ("address1", "Address1"),
    ("address2", "Address2"),
    ("city", "City"),
    ("province", "Province"),
    ("province_code", "Province Code"),
    ("country", "Country"),
    ("country_code", "Country Code"),
    ("zip", "Zip"),
    ("phone", "Phone"),
    ("accepts_marketing", "Accepts Marketing"),
    ("total_spent", "Total Spent"),
    ("total_orders", "Total Orders"),
    ("tags", "Tags"),
    ("note", "Note"),
    ("tax_exempt", "Tax Exempt"),
]
CUSTOMER_COLUMNS = [c for c, _ in CUSTOMER_FIELDS]

# Constant customer fields: the source store keeps no marketing consent or order totals.
CUSTOMER_CONSTANTS = {
    "accepts_marketing": "no",
    "total_spent": "0.00",
    "total_orders": "0",
    "tags": "",
    "note": "",
    "tax_exempt": "",
}

# Profile column feeding each copied customer field.
CUSTOMER_PROFILE_FIELDS = {
    "first_name": "first_name",
    "last_name": "last_name",
    "company": "shipping_company",
    "address1": "shipping_address_1",
    "address2": "shipping_address_2",
    "city": "shipping_city",
    "province_code": "shipping_state",
    "country_code": "shipping_country",
    "zip": "shipping_postcode",
    "phone": "billing_phone",
}

PROFILE_COLUMNS = [
    "user_id", "first_name", "last_name", "shipping_company", "shipping_address_1",
    "shipping_address_2", "shipping_city", "shipping_state", "shipping_country",
    "shipping_postcode", "billing_phone", "updated_at",
]

SITE_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("blog_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("user_login", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])
