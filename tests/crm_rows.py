"""Small CRM tables from the columns that matter to a test; the others are null."""

from salescope.sources import CRM_SCHEMAS


def crm_table(spark, name, *rows):
    schema = CRM_SCHEMAS[name]
    unknown = {c for row in rows for c in row} - set(schema.names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)
