"""Fields and types found in delivered JSON files, compared with the declared ones.

The files are read without a schema: each record is one variant value, whose
fields are exploded and grouped, so a new, lost or retyped field shows before a
load turns its values into NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.datasets import ALL_DATASETS, Dataset
from pitwall.sources.files import DROP_DATE, FILE_LAYOUTS, DropFolders

#: Datasets that arrive as JSON.
JSON_DATASETS = tuple(d for d in ALL_DATASETS if FILE_LAYOUTS[d.name].fmt == "json")

#: Fields of all records; those of an object inside a record are named ``outer.inner``.
FIELDS = """
WITH outer_fields AS (
    SELECT dataset, file_date, key, value, schema_of_variant(value) AS type FROM {records}, LATERAL variant_explode(record)
), all_fields AS (
    SELECT dataset, file_date, key AS field, type FROM outer_fields WHERE type NOT LIKE 'OBJECT<%'
    UNION ALL
    SELECT o.dataset, o.file_date, o.key || '.' || i.key, schema_of_variant(i.value)
    FROM outer_fields o, LATERAL variant_explode(o.value) i WHERE o.type LIKE 'OBJECT<%'
)
SELECT dataset, file_date, field, count(*) AS filled,
       CASE WHEN bool_and(type RLIKE '^(BIGINT|DOUBLE|FLOAT|DECIMAL)') THEN 'number' ELSE 'text' END AS found
FROM all_fields WHERE type <> 'VOID' GROUP BY dataset, file_date, field
"""


def read_records(spark: SparkSession, folders: DropFolders, dataset: Dataset) -> DataFrame:
    """(dataset, file_date, record) of every delivered record of a JSON dataset, each as one variant value."""
    layout = FILE_LAYOUTS[dataset.name]
    path = f"{folders.root.rstrip('/')}/*/{layout.path}"
    if layout.multiline:
        # The file is one array; its records are parsed one by one, as a single variant has a size limit.
        files, record = spark.read.text(path, wholetext=True), F.explode(F.from_json("value", "array<variant>"))
    else:
        files, record = spark.read.option("singleVariantColumn", "value").json(path), F.col("value")
    return files.select(
        F.lit(dataset.name).alias("dataset"),
        F.regexp_extract("_metadata.file_path", DROP_DATE, 1).alias("file_date"),
        record.alias("record"),
    )


def declared_fields(dataset: Dataset) -> list[tuple[str, str, str]]:
    """(dataset, field, ``number`` or ``text``) of every declared field."""
    kind = lambda data_type: "number" if isinstance(data_type, T.NumericType) else "text"
    fields = []
    for field in dataset.data_schema.fields:
        if isinstance(field.dataType, T.StructType):
            fields += [(dataset.name, f"{field.name}.{inner.name}", kind(inner.dataType)) for inner in field.dataType.fields]
        else:
            fields.append((dataset.name, field.name, kind(field.dataType)))
    return fields


def field_check(spark: SparkSession, folders: DropFolders, datasets: Sequence[Dataset] = JSON_DATASETS) -> DataFrame:
    """One row per dataset, drop and field that is declared or has a value.

    ``filled`` counts records with a value; ``found`` is ``number`` if all of these
    are JSON numbers, else ``text``.  ``status`` is ``missing`` without any value,
    ``unexpected`` for an undeclared field, ``changed`` if the type differs from the
    declared one, else ``ok``.  Names compare exactly.
    """
    records = reduce(DataFrame.unionByName, (read_records(spark, folders, d) for d in datasets))
    found = spark.sql(FIELDS, records=records)
    declared = spark.createDataFrame(
        [row for d in datasets for row in declared_fields(d)], "dataset string, field string, declared string"
    )
    expected = records.select("dataset", "file_date").distinct().join(F.broadcast(declared), "dataset")
    filled = F.coalesce("filled", F.lit(0))
    status = (
        F.when(filled == 0, "missing")
        .when(F.col("declared").isNull(), "unexpected")
        .when(F.col("declared") != F.col("found"), "changed")
        .otherwise("ok")
    )
    return expected.join(found, ["dataset", "file_date", "field"], "full").select(
        "dataset", "file_date", "field", "declared", "found", filled.alias("filled"), status.alias("status")
    )
