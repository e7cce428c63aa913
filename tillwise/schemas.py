"""Fixed schemas of the inputs and of the typed invoice lines."""

from pyspark.sql import types as T

# Invoice lines as exported from the shop system: every column text except the numbers.
RAW_INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Raw lines as read from a headed CSV export: all text until typed by name.
CSV_INVOICE_LINES = T.StructType([T.StructField(f.name, T.StringType()) for f in RAW_INVOICE_LINES.fields])

PRICE = T.DecimalType(18, 4)
LINE_TOTAL = T.DecimalType(38, 4)

TYPED_INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

LINE_COLUMNS = [f.name for f in TYPED_INVOICE_LINES.fields]

CUSTOMER_PROFILES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_year", T.IntegerType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
    ]
)

RECOMMEND_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("product_name", T.StringType()),
    ]
)

PRODUCT_SEARCHES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("searched_at", T.TimestampNTZType()),
        T.StructField("typed", T.StringType()),
    ]
)

INVOICE_EXPORTS = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

WISHLIST_ITEMS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

CLUB_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("ordered_at", T.TimestampNTZType()),
    ]
)

SCALER_ENTRY = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]
)

CENTROID_ENTRY = T.StructType(
    [
        T.StructField("cluster", T.IntegerType()),
        T.StructField("z_recency", T.DoubleType()),
        T.StructField("z_frequency", T.DoubleType()),
        T.StructField("z_monetary", T.DoubleType()),
    ]
)

SEGMENT_MODELS = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("recency_offset", T.IntegerType()),
        T.StructField("scaler", T.ArrayType(SCALER_ENTRY)),
        T.StructField("centroids", T.ArrayType(CENTROID_ENTRY)),
    ]
)

TABLE_SCHEMAS = {
    "invoice_lines": RAW_INVOICE_LINES,
    "customer_profiles": CUSTOMER_PROFILES,
    "score_requests": SCORE_REQUESTS,
    "recommend_requests": RECOMMEND_REQUESTS,
    "product_searches": PRODUCT_SEARCHES,
    "invoice_exports": INVOICE_EXPORTS,
    "wishlist_items": WISHLIST_ITEMS,
    "club_orders": CLUB_ORDERS,
    "segment_models": SEGMENT_MODELS,
}
