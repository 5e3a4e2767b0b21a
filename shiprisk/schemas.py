"""Schemas of the raw tables and of the CSV feeds that fill them."""

from pyspark.sql import types as T

SHIPMENT_COLUMNS = [
    ("shipment_id", T.StringType()),
    ("origin", T.StringType()),
    ("destination", T.StringType()),
    ("carrier", T.StringType()),
    ("ship_date", T.TimestampNTZType()),
    ("expected_delivery", T.TimestampNTZType()),
    ("weight_kg", T.DoubleType()),
    ("status", T.StringType()),
    ("risk_score", T.DoubleType()),
    ("ingested_at", T.TimestampNTZType()),
    ("supplier_id", T.StringType()),
]

SUPPLIER_REPORT_COLUMNS = [
    ("supplier_id", T.StringType()),
    ("supplier_name", T.StringType()),
    ("region", T.StringType()),
    ("on_time_rate", T.DoubleType()),
    ("defect_rate", T.DoubleType()),
    ("avg_lead_time_days", T.DoubleType()),
    ("report_date", T.TimestampNTZType()),
    ("ingested_at", T.TimestampNTZType()),
]

# Feed files carry the table columns in feed order, without the load stamp.
SHIPMENT_FEED_COLUMNS = [c for c in SHIPMENT_COLUMNS if c[0] != "ingested_at"]
SUPPLIER_FEED_COLUMNS = [c for c in SUPPLIER_REPORT_COLUMNS if c[0] != "ingested_at"]

FEED_COLUMNS = {"shipments": SHIPMENT_FEED_COLUMNS, "suppliers": SUPPLIER_FEED_COLUMNS}
FEED_TABLES = {"shipments": "shipments", "suppliers": "supplier_reports"}
TABLE_COLUMNS = {"shipments": SHIPMENT_COLUMNS, "supplier_reports": SUPPLIER_REPORT_COLUMNS}


def struct(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


SHIPMENTS = struct(SHIPMENT_COLUMNS)
SUPPLIER_REPORTS = struct(SUPPLIER_REPORT_COLUMNS)
