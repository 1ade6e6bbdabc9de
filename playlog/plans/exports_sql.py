"""Reference SQL (DuckDB) for the text export of a log table."""


def _field(col: str) -> str:
    needs = f"(contains({col}, ';') OR contains({col}, '\"') OR contains({col}, chr(10)) OR contains({col}, chr(13)))"
    return (f"(CASE WHEN {col} IS NULL THEN '' WHEN {needs} THEN '\"' || replace({col}, '\"', '\"\"') || '\"' "
            f"ELSE {col} END)")


PARQUET_TO_CSV_EXPORT_SQL = (f"SELECT {_field('date')} || ';' || {_field('object')} || ';' || {_field('state')} AS line "
                             "FROM gateway_snmp")
