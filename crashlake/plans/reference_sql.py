"""SQL fragments shared by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states, independently of the Spark code, what a job
returns; the test suite runs it in DuckDB over the same source tables.
"""

# Unicode White_Space characters as a DuckDB trim set (same set as the Spark code).
WHITE_SPACE_SQL = " || ".join(
    f"chr({cp})"
    for cp in [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
)


def label_sql(col: str) -> str:
    """Normalised label: trimmed, upper-cased, 'NAN' when null or blank."""
    return f"coalesce(nullif(upper(trim({col}, {WHITE_SPACE_SQL})), ''), 'NAN')"


def crash_ts_sql(col: str) -> str:
    """Crash timestamp parsed from one of the two accepted forms, else null."""
    t = f"trim({col}, {WHITE_SPACE_SQL})"
    return (
        f"coalesce("
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}} [AP]M') "
        f"THEN try_strptime({t}, '%m/%d/%Y %I:%M:%S %p') END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') END)"
    )


def hour_ts_sql(year: str, month: str, day: str, hour: str) -> str:
    return f"CASE WHEN {hour} BETWEEN 0 AND 23 THEN try(make_timestamp({year}, {month}, {day}, {hour}, 0, 0)) END"


# Crash rows with parsed parts, normalised labels and the calendar hour.
CRASH_PARTS_CTE = f"""
parsed AS (
  SELECT *, {crash_ts_sql('crash_date')} AS crash_ts FROM crash_reports
),
crash_parts AS (
  SELECT row_id, crash_hour, crash_day_of_week, num_units,
         {label_sql('weather_condition')} AS weather_condition,
         {label_sql('traffic_control_device')} AS traffic_control_device,
         {label_sql('first_crash_type')} AS first_crash_type,
         {label_sql('prim_contributory_cause')} AS prim_contributory_cause,
         {label_sql('most_severe_injury')} AS most_severe_injury,
         CAST(year(crash_ts) AS INTEGER) AS crash_year,
         CAST(month(crash_ts) AS INTEGER) AS crash_month_num,
         CAST(day(crash_ts) AS INTEGER) AS crash_day
  FROM parsed
),
accepted AS (
  SELECT *, {hour_ts_sql('crash_year', 'crash_month_num', 'crash_day', 'crash_hour')} AS hour_ts
  FROM crash_parts
  WHERE {hour_ts_sql('crash_year', 'crash_month_num', 'crash_day', 'crash_hour')} IS NOT NULL
)
"""
