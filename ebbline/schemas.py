"""Table schemas, declared as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ebbline.errors import SchemaMismatch

Columns = Mapping[str, str]

CUSTOMER = "customer_id"
LABEL = "is_churned"
UNCLASSIFIED = -1

LINE_SCHEMA = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_ts": "timestamp_ntz",
    "price": "double",
    "customer_id": "bigint",
    "country": "string",
}
DELIVERED_LINE_SCHEMA = LINE_SCHEMA | {"received_ts": "timestamp_ntz"}
CLEANED_LINE_SCHEMA = LINE_SCHEMA | {"monetary_value": "double"}
SEGMENTED_LINE_SCHEMA = CLEANED_LINE_SCHEMA | {"segment": "int"}

# Maps source headers in spreadsheets and retailer exports to invoice line column names.
LINE_HEADERS = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}
# Maps source headers to the two non-feature columns of the customer dataset.
CUSTOMER_HEADERS = {"Customer ID": "customer_id", "Is_Churned": "is_churned"}

WORKBOOK_SCHEMA = {
    "workbook_id": "bigint",
    "file_name": "string",
    "file_bytes": "binary",
}
SHEET_LINE_SCHEMA = {
    "workbook_id": "bigint",
    "sheet_name": "string",
    "row_no": "int",
} | LINE_SCHEMA
CSV_RECORD_SCHEMA = {
    "record_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "raw_text": "string",
}
SEGMENT_LOOKUP_SCHEMA = {"stock_code": "string", "segment": "int"}
VALIDATION_SCORE_SCHEMA = {
    "customer_id": "bigint",
    "model_name": "string",
    "fold": "int",
    "is_churned": "int",
    "probability": "double",
}


def spend_column(segment: int) -> str:
    """Return the customer dataset's net spend column name for a product segment."""
    return f"spend_cluster_{'unclassified' if segment == UNCLASSIFIED else segment}"


def build_customer_schema(segments: list[int]) -> dict[str, str]:
    """Build the customer dataset schema, with one spend column per segment."""
    return {
        "customer_id": "bigint",
        "lifetime_spend": "double",
        "avg_quantity_per_line": "double",
        "total_line_items": "bigint",
        "country": "string",
        "recency": "bigint",
        "frequency": "bigint",
        "return_recency": "bigint",
        "return_frequency": "bigint",
        "total_return_value": "double",
        "avg_return_value": "double",
        "total_return_line_items": "bigint",
        "avg_return_quantity_per_line": "double",
        "customer_tenure_days": "bigint",
        "aov": "double",
        "purchase_velocity": "double",
        "return_value_ratio": "double",
        **{spend_column(segment): "double" for segment in segments},
        "cluster_median_delta": "double",
        "financial_momentum": "double",
        "lifespan_consistency": "bigint",
        "is_churned": "int",
    }


# Unclassified, then the everyday, high-ticket, bulk and seasonal segments.
STANDARD_SEGMENTS = [UNCLASSIFIED, 0, 1, 2, 3]
CUSTOMER_MATRIX_SCHEMA = build_customer_schema(STANDARD_SEGMENTS)

INPUT_SCHEMAS = {
    "invoice_lines": DELIVERED_LINE_SCHEMA,
    "workbooks": WORKBOOK_SCHEMA,
    "csv_records": CSV_RECORD_SCHEMA,
    "product_segments": SEGMENT_LOOKUP_SCHEMA,
    "customer_matrix": CUSTOMER_MATRIX_SCHEMA,
    "validation_scores": VALIDATION_SCORE_SCHEMA,
}


def to_ddl(schema: Columns) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(df: DataFrame, schema: Columns, table_name: str) -> DataFrame:
    """Return the DataFrame, or raise `SchemaMismatch` listing every missing or mistyped column."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"{column} is {actual_types[column]}, not {dtype}"
            if column in actual_types
            else f"{column} is missing"
        )
        for column, dtype in schema.items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")
    return df
