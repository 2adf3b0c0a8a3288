"""Declared schemas of the landing, bronze, silver and gold tables.

``NOT_NULL`` lists the columns each table promises to fill; writes check them
before replacing a table (Parquet itself does not enforce NOT NULL).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(15, 2)

# The 22 raw columns of a landing snapshot, in file order, all text.
LANDING_COLUMNS = [
    "id", "ubicacion", "precio", "numero", "calle", "expensas",
    "tipo_de_operacion", "moneda", "ambientes", "metros_cuadrados_totales",
    "metros_cuadrados_cubiertos", "orientacion_cardinal", "orientacion_inmueble",
    "piso", "cochera", "antiguedad", "estado", "tipo_vendedor", "url", "zona",
    "fecha", "hora",
]
LANDING_SCHEMA = StructType([StructField(c, StringType(), True) for c in LANDING_COLUMNS])

RESCUED = "_rescued_data"
BRONZE_SCHEMA = StructType(
    LANDING_SCHEMA.fields
    + [
        StructField(RESCUED, StringType(), True),
        StructField("ingestion_timestamp", TimestampType(), True),
        StructField("source_file", StringType(), True),
    ]
)

SILVER_SCHEMA = StructType([
    StructField("propiedad_id", LongType(), True),
    StructField("partido", StringType(), True),
    StructField("region", StringType(), True),
    StructField("tipo_operacion", StringType(), True),
    StructField("precio_usd", MONEY, True),
    StructField("expensas_usd", MONEY, True),
    StructField("ambientes", StringType(), True),
    StructField("m2_totales", MONEY, True),
    StructField("m2_cubiertos", MONEY, True),
    StructField("antiguedad", IntegerType(), True),
    StructField("cochera", BooleanType(), True),
    StructField("estado", StringType(), True),
    StructField("url", StringType(), True),
    StructField("fecha_publicacion", DateType(), True),
    StructField("precio_por_m2", MONEY, True),
    StructField("_source_table", StringType(), True),
    StructField("_processing_timestamp", TimestampType(), True),
])

DIM_FEATURES_SCHEMA = StructType([
    StructField("caracteristicas_id", LongType(), True),
    StructField("estado", StringType(), False),
    StructField("cochera", BooleanType(), False),
    StructField("_created_at", TimestampType(), True),
])

DIM_DATE_SCHEMA = StructType([
    StructField("fecha_id", LongType(), True),
    StructField("fecha", DateType(), False),
    StructField("anio", IntegerType(), True),
    StructField("mes", IntegerType(), True),
    StructField("nombre_mes", StringType(), True),
    StructField("anio_mes", StringType(), True),
    StructField("trimestre", IntegerType(), True),
    StructField("dia_semana", StringType(), True),
    StructField("es_fin_de_semana", BooleanType(), True),
    StructField("_created_at", TimestampType(), True),
])

DIM_OPERATION_SCHEMA = StructType([
    StructField("tipo_operacion_id", LongType(), True),
    StructField("tipo_operacion", StringType(), False),
    StructField("_created_at", TimestampType(), True),
])

DIM_ZONE_SCHEMA = StructType([
    StructField("zona_id", LongType(), True),
    StructField("partido", StringType(), False),
    StructField("region", StringType(), False),
    StructField("ciudad", StringType(), True),
    StructField("provincia", StringType(), True),
    StructField("pais", StringType(), True),
    StructField("_created_at", TimestampType(), True),
])

FACT_SCHEMA = StructType([
    StructField("row_hash", StringType(), False),
    StructField("zona_id", LongType(), True),
    StructField("tipo_operacion_id", LongType(), True),
    StructField("fecha_id", LongType(), True),
    StructField("caracteristicas_id", LongType(), True),
    StructField("precio_usd", MONEY, True),
    StructField("expensas_usd", MONEY, True),
    StructField("precio_por_m2", MONEY, True),
    StructField("m2_totales", MONEY, True),
    StructField("m2_cubiertos", MONEY, True),
    StructField("ambientes", StringType(), True),
    StructField("url", StringType(), True),
    StructField("_refresh_timestamp", TimestampType(), True),
])


def not_null_columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]
