"""Declared schemas of every table the pipeline reads or writes.

All schemas are flat and fully nullable, as the surveillance service and the
territorial report promise nothing about presence of values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Diseases the collector asks the service for, in collection order.
DISEASES = ("dengue", "zika", "chikungunya")

# The 30 columns of a weekly-facts CSV body, in the order the service writes
# them. CSV fields bind to these by position, never by header name.
# Columns 4 and 5 are spelled "cases_" by the service, unlike column 3.
FACT_COLUMNS = (
    ("data_ini_SE", T.DateType()),
    ("SE", T.IntegerType()),
    ("casos_est", T.FloatType()),
    ("cases_est_min", T.IntegerType()),
    ("cases_est_max", T.IntegerType()),
    ("casos", T.IntegerType()),
    ("p_rt1", T.FloatType()),
    ("p_inc100k", T.FloatType()),
    ("Localidade_id", T.IntegerType()),
    ("nivel", T.IntegerType()),
    ("id", T.LongType()),
    ("versao_modelo", T.DateType()),
    ("tweet", T.FloatType()),
    ("Rt", T.FloatType()),
    ("pop", T.FloatType()),
    ("tempmin", T.FloatType()),
    ("umidmax", T.FloatType()),
    ("receptivo", T.IntegerType()),
    ("transmissao", T.IntegerType()),
    ("nivel_inc", T.IntegerType()),
    ("umidmed", T.FloatType()),
    ("umidmin", T.FloatType()),
    ("tempmed", T.FloatType()),
    ("tempmax", T.FloatType()),
    ("casprov", T.IntegerType()),
    ("casprov_est", T.IntegerType()),
    ("casprov_est_min", T.IntegerType()),
    ("casprov_est_max", T.IntegerType()),
    ("casconf", T.IntegerType()),
    ("notif_accum_year", T.IntegerType()),
)

FACT_NAMES = tuple(name for name, _ in FACT_COLUMNS)

# The header line a well-behaved service body starts with.
FACT_HEADER = ",".join(FACT_NAMES)

# One CSV body's typed columns.
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_COLUMNS])

# The facts table: the 30 columns plus the disease, which lives in the raw path.
FACTS_TABLE_SCHEMA = T.StructType(
    list(FACT_SCHEMA.fields) + [T.StructField("disease", T.StringType(), True)]
)

# Progress cursor per (place, disease). The place code is text here while it
# is an integer in the dimension; joins cast explicitly.
CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("cod_municipio", T.StringType(), True),
        T.StructField("disease", T.StringType(), True),
        T.StructField("ano_ultima_coleta", T.IntegerType(), True),
        T.StructField("semana_ultima_coleta", T.IntegerType(), True),
        T.StructField("data_ultima_coleta", T.TimestampNTZType(), True),
    ]
)

# Municipality dimension, after renaming the report's headers.
DIMENSION_SCHEMA = T.StructType(
    [
        T.StructField("cod_uf", T.IntegerType(), True),
        T.StructField("uf", T.StringType(), True),
        T.StructField("cod_municipio", T.IntegerType(), True),
        T.StructField("municipio", T.StringType(), True),
    ]
)

# Report header names and the dimension column each one becomes.
DIMENSION_HEADERS = (
    ("UF", "cod_uf"),
    ("Nome_UF", "uf"),
    ("Código Município Completo", "cod_municipio"),
    ("Nome_Município", "municipio"),
)

# What the fetch stage records for each request.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("geocode", T.IntegerType(), True),
        T.StructField("disease", T.StringType(), True),
        T.StructField("format", T.StringType(), True),
        T.StructField("ew_start", T.StringType(), True),
        T.StructField("ew_end", T.StringType(), True),
        T.StructField("ey_start", T.StringType(), True),
        T.StructField("ey_end", T.StringType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("requested_at", T.TimestampNTZType(), True),
    ]
)

# The raw zone as an append log: every write made into a raw file.
APPEND_SCHEMA = T.StructType(
    [
        T.StructField("append_id", T.LongType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("appended_at", T.TimestampNTZType(), True),
        T.StructField("chunk", T.StringType(), True),
    ]
)
