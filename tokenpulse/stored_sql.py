"""Reference SQL (DuckDB dialect) for the stored tables, used by the query tests.

Each constant is a list of common table expressions: ``ce``, ``reg`` and
``conv`` are the stored clickstream, registrations and conversions, written
literally from their definitions (row_number per key, NOT EXISTS for reused
registration ids), so they check the aggregate-based Spark operators
independently. Query SQL elsewhere starts with ``WITH`` plus these.
"""

STORED_CLICKSTREAM_CTE = """
ce AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(event_id)
                                 ORDER BY created_at, kafka_partition, kafka_offset) AS _rn
    FROM clickstream_events WHERE event_id IS NOT NULL AND event_id <> '')
  WHERE _rn = 1)"""

STORED_CONVERSIONS_CTE = """
conv AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY lower(conversion_id)
                                 ORDER BY created_at, kafka_partition, kafka_offset) AS _rn
    FROM conversion_events WHERE conversion_id IS NOT NULL AND conversion_id <> '')
  WHERE _rn = 1)"""

STORED_REGISTRATIONS_CTE = """
reg_in AS (SELECT * FROM user_registrations WHERE user_id IS NOT NULL AND user_id <> ''),
reg_first AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY created_at, kafka_partition, kafka_offset) AS _rn
    FROM reg_in)
  WHERE _rn = 1),
reg AS (
  SELECT f.* FROM reg_first f
  WHERE NOT EXISTS (
    SELECT 1 FROM reg_in x
    WHERE x.registration_id = f.registration_id AND x.user_id <> f.user_id
      AND (x.created_at < f.created_at
           OR (x.created_at = f.created_at AND x.kafka_partition < f.kafka_partition)
           OR (x.created_at = f.created_at AND x.kafka_partition = f.kafka_partition
               AND x.kafka_offset < f.kafka_offset))))"""

ALL_STORED_CTES = ",".join([STORED_CLICKSTREAM_CTE, STORED_REGISTRATIONS_CTE,
                            STORED_CONVERSIONS_CTE])


def mean_half_up_sql(col: str, places: int = 2, when: str = "TRUE") -> str:
    """DuckDB expression: the mean of double ``col`` over rows where ``when`` holds,
    taken exactly in decimal and rounded half up (DuckDB's own decimal mean is a double)."""
    v = f"CASE WHEN {when} THEN CAST(CAST({col} AS VARCHAR) AS DECIMAL(28,9)) END"
    s = f"CAST(sum({v}) * 1000000000 AS HUGEINT)"
    n = f"count({v})"
    p = 10 ** places
    return (f"(CASE WHEN {n} > 0 THEN sign({s}) * ((abs({s}) * {2 * p} + {n} * 1000000000)"
            f" // ({n} * 2000000000)) / {p}.0 END)")
