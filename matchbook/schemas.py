"""Fixed table layouts.

Staging keeps every field as text, so codes and dates keep their leading
zeros and nothing is ever inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 21 establishment columns in file order.
STAGING_COLUMNS = [
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "identificador", "nome_fantasia",
    "situacao_cadastral", "data_situacao_cadastral", "motivo_situacao_cadastral",
    "nome_da_cidade_no_exterior", "pais", "data_de_inicio_atividade",
    "cnae_fiscal_principal", "cnae_fiscal_secundaria", "tipo_de_logradouro",
    "logradouro", "numero", "complemento", "bairro", "cep", "uf", "municipio",
]

STAGING = StructType([StructField(c, StringType(), True) for c in STAGING_COLUMNS])

# The 7 company-file columns in file order.
COMPANY_COLUMNS = [
    "cnpj_basico", "razao_social", "natureza_juridica", "qualificacao_responsavel",
    "capital_social", "porte_empresa", "ente_federativo",
]

COMPANY = StructType([StructField(c, StringType(), True) for c in COMPANY_COLUMNS])

GOLDEN_COLUMNS = [
    "id_golden", "nome_original", "nome_padronizado", "fonetica_primaria",
    "fonetica_secundaria", "data_processamento",
]

GOLDEN = StructType(
    [
        StructField("id_golden", LongType(), False),
        StructField("nome_original", StringType(), True),
        StructField("nome_padronizado", StringType(), True),
        StructField("fonetica_primaria", StringType(), True),
        StructField("fonetica_secundaria", StringType(), True),
        StructField("data_processamento", TimestampNTZType(), True),
    ]
)

PAIRS = StructType(
    [
        StructField("id_a", LongType(), True),
        StructField("empresa_a", StringType(), True),
        StructField("id_b", LongType(), True),
        StructField("empresa_b", StringType(), True),
        StructField("score", FloatType(), True),
    ]
)
