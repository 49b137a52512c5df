"""Table schemas and telemetry constants."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Sensor names, in image channel order.
SENSORS = ("voltage", "amperage", "temperature", "irradiance")
SAMPLE_SECONDS = 20

# Panel fault labels, ordered by class index.
FAULT_LABELS = (
    "Line-Line",
    "Line-Ground",
    "Open Circuit",
    "Partial Shading",
    "Arc Fault",
    "none",
)
N_CLASSES = len(FAULT_LABELS)
NO_FAULT = FAULT_LABELS.index("none")

N_SCALES = 64
N_BINS = 64
GRID_SHAPE = (len(SENSORS), N_SCALES, N_BINS)
IMAGE_SHAPE = (N_SCALES, N_BINS, len(SENSORS))

READING_COLUMNS = ("device_id", "ts", *SENSORS)
DEVICE_DAY = ("device_id", "reading_day")
BATCH_KEYS = ("topic", "batch_date")
VECTOR_COLUMNS = tuple(f"normalized_{sensor}_cwt_vector" for sensor in SENSORS)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


READINGS_SCHEMA = build_schema(
    device_id=StringType(), ts=TimestampType(), **dict.fromkeys(SENSORS, FloatType())
)

MESSAGES_SCHEMA = build_schema(
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    topic=StringType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    broker_ts=TimestampType(),
    ts_type=IntegerType(),
)

PLANT_RECORDS_SCHEMA = build_schema(
    record_id=LongType(),
    topic=StringType(),
    polled_ts=TimestampType(),
    record_format=StringType(),
    record_text=StringType(),
)

LABELS_SCHEMA = build_schema(
    device_id=StringType(),
    label_day=DateType(),
    label_class=IntegerType(),
    fold=StringType(),
    remark=StringType(),
)

METRICS_SCHEMA = build_schema(
    ts=TimestampType(),
    application_id=StringType(),
    metric=StringType(),
    worker_type=StringType(),
    pool=StringType(),
    metric_value=DoubleType(),
)

REQUESTS_SCHEMA = build_schema(
    request_id=LongType(), requested_ts=TimestampType(), device_id=StringType()
)

TRIGGERS_SCHEMA = build_schema(
    run_id=LongType(), topic=StringType(), triggered_ts=TimestampType()
)

WEIGHTS_SCHEMA = build_schema(
    tensor=StringType(), shape=ArrayType(IntegerType()), weights=ArrayType(FloatType())
)

SILVER_SCHEMA = build_schema(
    topic=StringType(),
    batch_date=DateType(),
    device_id=StringType(),
    batch_name=StringType(),
    n_samples=LongType(),
    **dict.fromkeys(VECTOR_COLUMNS, ArrayType(DoubleType())),
)

GOLD_SCHEMA = StructType(
    [*SILVER_SCHEMA, *build_schema(fault_class=LongType(), fault_label=StringType())]
)

GOLD_READINGS_SCHEMA = StructType(
    [
        *build_schema(
            topic=StringType(),
            batch_date=DateType(),
            msg_partition=IntegerType(),
            msg_offset=LongType(),
        ),
        *READINGS_SCHEMA,
        *build_schema(fault_class=LongType(), fault_label=StringType()),
    ]
)

REJECTED_MESSAGES_SCHEMA = build_schema(
    topic=StringType(),
    batch_date=DateType(),
    msg_partition=IntegerType(),
    msg_offset=LongType(),
    broker_ts=TimestampType(),
    reason=StringType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)
