"""Reference SQL (DuckDB dialect) stating what the payroll jobs return.

Each constant is a standalone query over the input tables registered as
views under their own names.  The tests run them in DuckDB and compare the
results with the Spark jobs.  The band split here is written as the nine
start/end cases, not as the overlap formulas the Spark code uses, so the
two formulations check each other.
"""

import re

# Blank characters trimmed from text fields: space, tab, CR, LF.
_BLANKS = "' ' || chr(9) || chr(13) || chr(10)"

_PARSED = rf"""
e AS (SELECT DISTINCT entry_id, person_name, person_id, work_date, start_time, end_time
      FROM shift_entries),
t AS (SELECT entry_id, person_name AS raw_name, person_id AS raw_id, work_date AS raw_date,
             start_time AS raw_start, end_time AS raw_end,
             trim(person_id, {_BLANKS}) AS pid, trim(person_name, {_BLANKS}) AS pname,
             trim(work_date, {_BLANKS}) AS wd, trim(start_time, {_BLANKS}) AS st,
             trim(end_time, {_BLANKS}) AS et
      FROM e),
p AS (SELECT *,
        CASE WHEN regexp_full_match(wd, '[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}}')
             THEN try(make_date(CAST(split_part(wd, '.', 3) AS INT), CAST(split_part(wd, '.', 2) AS INT),
                                CAST(split_part(wd, '.', 1) AS INT))) END AS d,
        CASE WHEN regexp_full_match(st, '[0-9]{{1,2}}:[0-5][0-9]') AND CAST(split_part(st, ':', 1) AS INT) <= 23
             THEN CAST(split_part(st, ':', 1) AS INT) * 60 + CAST(split_part(st, ':', 2) AS INT) END AS sm,
        CASE WHEN regexp_full_match(et, '[0-9]{{1,2}}:[0-5][0-9]') AND CAST(split_part(et, ':', 1) AS INT) <= 23
             THEN CAST(split_part(et, ':', 1) AS INT) * 60 + CAST(split_part(et, ':', 2) AS INT) END AS em
      FROM t),
v AS (SELECT *,
        CASE WHEN pid IS NULL OR pid = '' OR pname IS NULL OR pname = '' THEN 'missing_person'
             WHEN d IS NULL THEN 'bad_date'
             WHEN sm IS NULL THEN 'bad_start'
             WHEN em IS NULL THEN 'bad_end' END AS reason
      FROM p),
shifts AS (SELECT entry_id, pid AS person_id, pname AS person_name, d AS work_date, sm AS s,
                  CASE WHEN em > sm THEN em ELSE em + 1440 END AS e
           FROM v WHERE reason IS NULL)"""


def _bands(corrected: bool, source: str = "shifts") -> str:
    late_day = "greatest(0, (least(e, 2520) - 1800) // 15)" if corrected else "(e - 1800) // 15"
    return f"""
cased AS (SELECT *,
  CASE WHEN s < 360 THEN (CASE WHEN e <= 360 THEN 1 WHEN e <= 1080 THEN 2 ELSE 3 END)
       WHEN s < 1080 THEN (CASE WHEN e <= 1080 THEN 4 WHEN e <= 1800 THEN 5 ELSE 6 END)
       ELSE (CASE WHEN e <= 1800 THEN 7 WHEN e <= 2520 THEN 8 ELSE 9 END) END AS band_case
  FROM {source}),
bands AS (SELECT entry_id, person_id, person_name, work_date, band_case,
  CAST(CASE band_case WHEN 1 THEN 0 WHEN 2 THEN (e - 360) // 15 WHEN 3 THEN 48
       WHEN 4 THEN (e - s) // 15 WHEN 5 THEN (1080 - s) // 15 WHEN 6 THEN (1080 - s) // 15 + (e - 1800) // 15
       WHEN 7 THEN 0 WHEN 8 THEN (e - 1800) // 15 ELSE {late_day} END AS BIGINT) AS day_qh,
  CAST(CASE band_case WHEN 1 THEN (e - s) // 15 WHEN 2 THEN (360 - s) // 15 WHEN 3 THEN (360 - s) // 15
       WHEN 8 THEN (1800 - s) // 15 WHEN 9 THEN (1800 - s) // 15 ELSE 0 END AS BIGINT) AS before_qh,
  CAST(CASE band_case WHEN 3 THEN (e - 1080) // 15 WHEN 5 THEN (e - 1080) // 15 WHEN 6 THEN 48
       WHEN 7 THEN (e - s) // 15 WHEN 9 THEN (e - 2520) // 15 ELSE 0 END AS BIGINT) AS after_qh
  FROM cased)"""


def _days(corrected: bool) -> str:
    regular = "greatest(0, least(day_qh, 32 - before_qh))" if corrected else "least(day_qh, 32 - before_qh)"
    return f"""
daily AS (SELECT person_id, person_name, work_date,
                 CAST(sum(day_qh) AS BIGINT) AS day_qh, CAST(sum(before_qh) AS BIGINT) AS before_qh,
                 CAST(sum(after_qh) AS BIGINT) AS after_qh,
                 CAST(sum(day_qh + before_qh + after_qh) AS BIGINT) AS total_qh,
                 CAST(count(*) AS BIGINT) AS shifts
          FROM bands GROUP BY ALL),
alloc AS (SELECT *, {regular} AS regular_qh,
                 CAST(least(total_qh, 32) - {regular} AS BIGINT) AS evening_qh,
                 CAST(least(greatest(total_qh - 32, 0), 8) AS BIGINT) AS ot25_qh,
                 CAST(least(greatest(total_qh - 40, 0), 8) AS BIGINT) AS ot50_qh,
                 CAST(greatest(total_qh - 48, 0) AS BIGINT) AS ot100_qh
          FROM daily),
priced AS (SELECT *,
           CAST(regular_qh * 0.9375 AS DECIMAL(38,6)) AS regular_pay,
           CAST(evening_qh * 1.225 AS DECIMAL(38,6)) AS evening_pay,
           CAST(ot25_qh * 1.171875 + ot50_qh * 1.40625 + ot100_qh * 1.875 AS DECIMAL(38,6)) AS overtime_pay
           FROM alloc),
totals AS (SELECT person_id, person_name,
                  CAST(sum(regular_pay) AS DECIMAL(38,6)) AS regular_pay,
                  CAST(sum(evening_pay) AS DECIMAL(38,6)) AS evening_pay,
                  CAST(sum(overtime_pay) AS DECIMAL(38,6)) AS overtime_pay,
                  CAST(count(*) AS BIGINT) AS days
           FROM priced GROUP BY ALL)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_CHAIN = _with(_PARSED, _bands(False), _days(False))
_CHAIN_CORRECTED = _with(_PARSED, _bands(True), _days(True))

_REPORT = """
SELECT person_id, person_name,
       CAST(round(regular_pay + evening_pay + overtime_pay, 2) AS DOUBLE) AS salary,
       CAST(round(evening_pay, 2) AS DOUBLE) AS evening_part,
       CAST(round(overtime_pay, 2) AS DOUBLE) AS overtime_part
FROM totals"""

SHIFT_INTERVALS_SQL = _with(_PARSED) + """
SELECT entry_id, person_id, person_name,
       CAST(work_date AS TIMESTAMP) + to_minutes(s) AS start_ts,
       CAST(work_date AS TIMESTAMP) + to_minutes(e) AS end_ts
FROM shifts"""

SHIFT_BOUNDARIES_SQL = _with(_PARSED) + """
SELECT entry_id, work_date,
       CAST(work_date AS TIMESTAMP) + INTERVAL 6 HOUR AS day_start_ts,
       CAST(work_date AS TIMESTAMP) + INTERVAL 18 HOUR AS day_end_ts,
       CAST(work_date AS TIMESTAMP) + INTERVAL 30 HOUR AS next_day_start_ts,
       CAST(work_date AS TIMESTAMP) + INTERVAL 42 HOUR AS next_day_end_ts
FROM shifts"""

SHIFT_DURATIONS_SQL = _with(_PARSED) + """
SELECT entry_id, CAST((e - s) // 15 AS BIGINT) AS duration_qh, CAST(e - s AS BIGINT) AS minutes
FROM shifts"""

SHIFT_BANDS_SQL = _with(_PARSED, _bands(False)) + """
SELECT entry_id, person_id, person_name, work_date, day_qh, before_qh, after_qh,
       CAST(band_case AS INT) AS band_case
FROM bands"""

BAND_CASE_COUNTS_SQL = _with(_PARSED, _bands(False)) + """
SELECT CAST(band_case AS INT) AS band_case, CAST(count(*) AS BIGINT) AS shifts,
       CAST(sum(day_qh) AS BIGINT) AS day_qh, CAST(sum(before_qh) AS BIGINT) AS before_qh,
       CAST(sum(after_qh) AS BIGINT) AS after_qh
FROM bands GROUP BY band_case"""

DAILY_HOURS_SQL = _CHAIN + """
SELECT person_id, person_name, work_date, day_qh, before_qh, after_qh, total_qh, shifts FROM daily"""

OVERTIME_TIERS_SQL = _CHAIN + """
SELECT person_id, person_name, work_date, total_qh, total_qh > 32 AS has_overtime,
       ot25_qh, ot50_qh, ot100_qh FROM alloc"""

BASE_HOURS_SQL = _CHAIN + """
SELECT person_id, person_name, work_date, CAST(regular_qh AS BIGINT) AS regular_qh, evening_qh FROM alloc"""

DAILY_PAY_SQL = _CHAIN + """
SELECT person_id, person_name, work_date, regular_pay, evening_pay, overtime_pay,
       CAST(regular_pay + evening_pay + overtime_pay AS DECIMAL(38,6)) AS total_pay
FROM priced"""

PERSON_TOTALS_SQL = _CHAIN + """
SELECT * FROM totals"""

PAYROLL_REPORT_SQL = _CHAIN + _REPORT

PAYROLL_REPORT_CORRECTED_SQL = _CHAIN_CORRECTED + _REPORT

TIMESHEET_VALIDATION_SQL = _with(_PARSED) + """
SELECT v.entry_id, v.reason, v.raw_name AS person_name, v.raw_id AS person_id, v.raw_date AS work_date,
       v.raw_start AS start_time, v.raw_end AS end_time, b.batch_id
FROM v JOIN (SELECT DISTINCT entry_id, batch_id FROM shift_entries) b USING (entry_id)
WHERE v.reason IS NOT NULL"""

BATCH_LOAD_AUDIT_SQL = _with(_PARSED) + """
SELECT batch_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT entry_id) AS BIGINT) AS entries,
       CAST(count(*) - count(DISTINCT entry_id) AS BIGINT) AS repeated_rows,
       CAST(count(DISTINCT CASE WHEN entry_id IN (SELECT entry_id FROM v WHERE reason IS NOT NULL)
                                THEN entry_id END) AS BIGINT) AS invalid_entries,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM shift_entries GROUP BY batch_id"""

_IN_PERIOD = """
pdays AS (SELECT p.period_id, x.* FROM priced x
          JOIN pay_periods p ON x.work_date BETWEEN p.period_start AND p.period_end),
pwages AS (SELECT period_id, person_id, person_name, CAST(count(*) AS BIGINT) AS days,
                  sum(regular_pay + evening_pay + overtime_pay) AS total_pay,
                  sum(evening_pay) AS evening_pay, sum(overtime_pay) AS overtime_pay
           FROM pdays GROUP BY ALL)"""

_PERIOD_CHAIN = _CHAIN + "," + _IN_PERIOD

PAYROLL_BY_PERIOD_SQL = _PERIOD_CHAIN + """
SELECT period_id, person_id, person_name, days,
       CAST(round(total_pay, 2) AS DECIMAL(38,2)) AS salary,
       CAST(round(evening_pay, 2) AS DECIMAL(38,2)) AS evening_part,
       CAST(round(overtime_pay, 2) AS DECIMAL(38,2)) AS overtime_part
FROM pwages"""

HOURS_BY_PERIOD_SQL = _PERIOD_CHAIN + """
SELECT period_id, person_id, person_name, CAST(count(*) AS BIGINT) AS days,
       CAST(sum(shifts) AS BIGINT) AS shifts, CAST(sum(day_qh) AS BIGINT) AS day_qh,
       CAST(sum(before_qh) AS BIGINT) AS before_qh, CAST(sum(after_qh) AS BIGINT) AS after_qh,
       CAST(sum(total_qh) AS BIGINT) AS total_qh, CAST(sum(regular_qh) AS BIGINT) AS regular_qh,
       CAST(sum(evening_qh) AS BIGINT) AS evening_qh, CAST(sum(ot25_qh) AS BIGINT) AS ot25_qh,
       CAST(sum(ot50_qh) AS BIGINT) AS ot50_qh, CAST(sum(ot100_qh) AS BIGINT) AS ot100_qh
FROM pdays GROUP BY ALL"""

OVERTIME_EXPOSURE_SQL = _PERIOD_CHAIN + """
SELECT period_id, person_id, person_name,
       CAST(count(*) FILTER (WHERE total_qh > 32) AS BIGINT) AS overtime_days,
       CAST(count(*) FILTER (WHERE total_qh > 48) AS BIGINT) AS top_tier_days,
       CAST(count(*) FILTER (WHERE regular_qh < 0) AS BIGINT) AS negative_regular_days,
       CAST(max(total_qh) AS BIGINT) AS longest_day_qh
FROM pdays GROUP BY ALL"""

TOP_EARNERS_BY_PERIOD_SQL = _PERIOD_CHAIN + """
SELECT period_id, CAST(earner_rank AS INT) AS earner_rank, person_id, person_name,
       CAST(round(total_pay, 2) AS DECIMAL(38,2)) AS salary
FROM (SELECT *, row_number() OVER (PARTITION BY period_id
                                   ORDER BY total_pay DESC, person_id, person_name) AS earner_rank
      FROM pwages)
WHERE earner_rank <= 10"""

DAILY_LABOR_COST_SQL = _CHAIN + """
SELECT work_date, CAST(count(*) AS BIGINT) AS persons, CAST(sum(total_qh) AS BIGINT) AS total_qh,
       CAST(sum(regular_pay) AS DECIMAL(38,6)) AS regular_pay,
       CAST(sum(evening_pay) AS DECIMAL(38,6)) AS evening_pay,
       CAST(sum(overtime_pay) AS DECIMAL(38,6)) AS overtime_pay,
       CAST(sum(regular_pay + evening_pay + overtime_pay) AS DECIMAL(38,6)) AS total_pay
FROM priced GROUP BY work_date"""

LABOR_COST_ROLLUP_SQL = _PERIOD_CHAIN + """
SELECT CASE grouping(pay_year, period_id) WHEN 0 THEN 'period' WHEN 1 THEN 'year' ELSE 'all' END AS rollup_level,
       pay_year, period_id, CAST(count(*) AS BIGINT) AS person_days,
       CAST(sum(regular_pay + evening_pay + overtime_pay) AS DECIMAL(38,6)) AS total_pay,
       CAST(sum(overtime_pay) AS DECIMAL(38,6)) AS overtime_pay
FROM (SELECT *, CAST(period_id // 100 AS INT) AS pay_year FROM pdays)
GROUP BY ROLLUP (pay_year, period_id)"""

PAYSLIP_LINES_SQL = _PERIOD_CHAIN + """
SELECT period_id, person_id, person_name, pay_kind, CAST(qh AS BIGINT) AS qh,
       CAST(rate AS DECIMAL(10,6)) AS rate_per_qh, CAST(qh * rate AS DECIMAL(38,6)) AS amount
FROM (SELECT period_id, person_id, person_name, sum(regular_qh) AS r, sum(evening_qh) AS ev,
             sum(ot25_qh) AS o1, sum(ot50_qh) AS o2, sum(ot100_qh) AS o3
      FROM pdays GROUP BY ALL) g,
     LATERAL (VALUES ('regular', g.r, 0.9375), ('evening', g.ev, 1.225), ('ot25', g.o1, 1.171875),
                     ('ot50', g.o2, 1.40625), ('ot100', g.o3, 1.875)) k(pay_kind, qh, rate)"""

_LATE = _with(_PARSED) + """,
sub AS (SELECT DISTINCT entry_id, submitted_at, batch_id FROM shift_entries),
late AS (SELECT s.entry_id, s.person_id, s.person_name, s.work_date, p.period_id, b.submitted_at,
                b.batch_id, p.closes_at
         FROM shifts s JOIN sub b USING (entry_id)
         JOIN pay_periods p ON s.work_date BETWEEN p.period_start AND p.period_end
         WHERE b.submitted_at > p.closes_at)"""

LATE_ENTRIES_SQL = _LATE + """
SELECT entry_id, person_id, person_name, work_date, period_id, submitted_at,
       CAST(date_diff('hour', closes_at, submitted_at) AS BIGINT) AS hours_late
FROM late"""

LATE_ENTRIES_PER_BATCH_PERIOD_SQL = _LATE + """
SELECT batch_id, period_id, CAST(count(*) AS BIGINT) AS late_entries,
       CAST(count(DISTINCT (person_id, person_name)) AS BIGINT) AS persons
FROM late GROUP BY ALL"""

_AT_CLOSE = _with(_PARSED) + """,
sub AS (SELECT DISTINCT entry_id, submitted_at FROM shift_entries),
ontime AS (SELECT s.* FROM shifts s JOIN sub b USING (entry_id)
           JOIN pay_periods p ON s.work_date BETWEEN p.period_start AND p.period_end
           WHERE b.submitted_at <= p.closes_at),""" + _bands(False, "ontime")[1:] + "," + _days(False) + "," + _IN_PERIOD

PAYROLL_AS_OF_CLOSE_SQL = _AT_CLOSE + """
SELECT period_id, person_id, person_name, days,
       CAST(round(total_pay, 2) AS DECIMAL(38,2)) AS salary,
       CAST(round(evening_pay, 2) AS DECIMAL(38,2)) AS evening_part,
       CAST(round(overtime_pay, 2) AS DECIMAL(38,2)) AS overtime_part
FROM pwages"""

CORRECTED_VS_DEFAULT_DIFF_SQL = _with(_PARSED, _bands(False), _days(False)) + """,
cb AS (SELECT entry_id, person_id, person_name, work_date, before_qh, after_qh,
              CAST(CASE WHEN band_case = 9 THEN 48 ELSE day_qh END AS BIGINT) AS day_qh FROM bands),
cd AS (SELECT person_id, person_name, work_date, sum(day_qh) AS day_qh, sum(before_qh) AS before_qh,
              sum(day_qh + before_qh + after_qh) AS total_qh FROM cb GROUP BY ALL),
ca AS (SELECT *, greatest(0, least(day_qh, 32 - before_qh)) AS regular_qh FROM cd),
cp AS (SELECT person_id, person_name, work_date,
              regular_qh * 0.9375 + (least(total_qh, 32) - regular_qh) * 1.225
              + least(greatest(total_qh - 32, 0), 8) * 1.171875 + least(greatest(total_qh - 40, 0), 8) * 1.40625
              + greatest(total_qh - 48, 0) * 1.875 AS pay_c FROM ca),
both_ AS (SELECT x.person_id, x.person_name, x.work_date,
                 x.regular_pay + x.evening_pay + x.overtime_pay AS pay_d, c.pay_c
          FROM priced x JOIN cp c USING (person_id, person_name, work_date)),
pp AS (SELECT person_id, person_name, sum(pay_d) AS pay_d, sum(pay_c) AS pay_c,
              count(*) FILTER (WHERE pay_d <> pay_c) AS affected FROM both_ GROUP BY ALL)
SELECT person_id, person_name, CAST(round(pay_d, 2) AS DECIMAL(38,2)) AS salary_default,
       CAST(round(pay_c, 2) AS DECIMAL(38,2)) AS salary_corrected,
       CAST(round(pay_c - pay_d, 2) AS DECIMAL(38,2)) AS difference, CAST(affected AS BIGINT) AS affected_days
FROM pp WHERE pay_d <> pay_c"""

CHANNEL_INTAKE_SUMMARY_SQL = _with(_PARSED) + """,
per AS (SELECT entry_id, count(*) AS copies, any_value(channel) AS channel,
               any_value(submitted_at) AS submitted_at FROM shift_entries GROUP BY entry_id),
j AS (SELECT per.*, v.reason, v.d AS work_date,
             (SELECT period_id FROM pay_periods p WHERE CAST(per.submitted_at AS DATE)
                     BETWEEN p.period_start AND p.period_end) AS period_id,
             (SELECT closes_at FROM pay_periods p WHERE v.d BETWEEN p.period_start AND p.period_end) AS closes_at
      FROM per JOIN v USING (entry_id))
SELECT channel, period_id, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS invalid,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE reason IS NULL AND submitted_at > closes_at) AS BIGINT) AS late
FROM j GROUP BY ALL"""

# Uploaded CSV files.  Commas inside double-quoted segments (every second
# segment between quotes) are protected, the line is split on the remaining
# commas, and fields are trimmed, unquoted and trimmed again.
_CSV = r"""
WITH cl AS (SELECT *, regexp_replace(regexp_replace(content, '^\x{FEFF}', ''), '\r$', '') AS clean
            FROM timesheet_files),
pr AS (SELECT *, string_split(clean, '"') AS segs FROM cl),
sp AS (SELECT * EXCLUDE (segs),
              list_transform(
                string_split(array_to_string(list_transform(generate_series(1, len(segs)),
                    lambda i: CASE WHEN i % 2 = 0 THEN replace(segs[i], ',', chr(1)) ELSE segs[i] END), '"'), ','),
                lambda x: trim(CASE WHEN length(trim(replace(x, chr(1), ','))) >= 2
                                    AND starts_with(trim(replace(x, chr(1), ',')), '"')
                                    AND ends_with(trim(replace(x, chr(1), ',')), '"')
                               THEN replace(substr(trim(replace(x, chr(1), ',')), 2,
                                                   length(trim(replace(x, chr(1), ','))) - 2), '""', '"')
                               ELSE trim(replace(x, chr(1), ',')) END)) AS fields
       FROM pr),
hd AS (SELECT file_name, clean AS header, fields AS hf FROM sp WHERE line_no = 1),
dl AS (SELECT sp.*, hd.header, hd.hf,
              CASE WHEN hd.hf IS NULL OR NOT list_has_all(hd.hf, ['Person Name', 'Person ID', 'Date', 'Start', 'End'])
                   THEN 'missing_column'
                   WHEN len(fields) <> len(hd.hf) THEN 'field_count' END AS reason
       FROM sp LEFT JOIN hd USING (file_name)
       WHERE sp.line_no > 1 AND trim(sp.clean) <> '' AND (hd.header IS NULL OR sp.clean <> hd.header))"""

TIMESHEET_CSV_INGEST_SQL = _CSV + """
SELECT line_id, file_name, line_no,
       fields[list_position(hf, 'Person Name')] AS person_name,
       fields[list_position(hf, 'Person ID')] AS person_id,
       fields[list_position(hf, 'Date')] AS work_date,
       fields[list_position(hf, 'Start')] AS start_time,
       fields[list_position(hf, 'End')] AS end_time
FROM dl WHERE reason IS NULL"""

CSV_LINE_QUARANTINE_SQL = _CSV + """
SELECT line_id, file_name, line_no, reason FROM dl WHERE reason IS NOT NULL"""

DUPLICATE_CSV_UPLOADS_SQL = """
WITH f AS (SELECT file_name, min(received_at) AS received_at, count(*) AS n,
                  string_agg(line_no || ':' || content, chr(31) ORDER BY line_no) AS body
           FROM timesheet_files GROUP BY file_name),
r AS (SELECT *, first_value(file_name) OVER (PARTITION BY n, body ORDER BY received_at, file_name) AS orig
      FROM f)
SELECT file_name, orig AS original_file_name, received_at FROM r WHERE file_name <> orig"""

_INGESTED = """,
ing AS (SELECT line_id, file_name, fields[list_position(hf, 'Person Name')] AS person_name,
               fields[list_position(hf, 'Person ID')] AS person_id,
               fields[list_position(hf, 'Date')] AS work_date,
               fields[list_position(hf, 'Start')] AS start_time,
               fields[list_position(hf, 'End')] AS end_time
        FROM dl WHERE reason IS NULL),
fp AS (SELECT file_name, min(received_at) AS received_at, count(*) AS n,
              string_agg(line_no || ':' || content, chr(31) ORDER BY line_no) AS body
       FROM timesheet_files GROUP BY file_name),
orig AS (SELECT file_name, first_value(file_name) OVER (PARTITION BY n, body ORDER BY received_at, file_name) AS o
         FROM fp),
src AS (SELECT line_id AS entry_id, person_name, person_id, work_date, start_time, end_time
        FROM ing WHERE file_name IN (SELECT file_name FROM orig WHERE o = file_name)),"""

PAYROLL_FROM_CSV_FILES_SQL = (_CSV + _INGESTED + _PARSED.replace("FROM shift_entries", "FROM src")
                              + "," + _bands(False) + "," + _days(False) + _REPORT)

# Corrections.
_CHECKED = f"""
WITH known AS (SELECT DISTINCT entry_id FROM shift_entries),
c AS (SELECT x.* EXCLUDE (reason), lower(trim(op, {_BLANKS})) AS op_name,
             CASE WHEN x.entry_id NOT IN (SELECT entry_id FROM known) THEN 'unknown_entry'
                  WHEN lower(trim(op, {_BLANKS})) NOT IN ('replace', 'void') THEN 'unknown_op'
                  WHEN lower(trim(op, {_BLANKS})) = 'replace' AND (new_start IS NULL OR new_end IS NULL)
                  THEN 'missing_time' END AS reason
      FROM entry_corrections x),
u AS (SELECT * FROM c WHERE reason IS NULL)"""

ORPHAN_CORRECTIONS_SQL = _CHECKED + """
SELECT correction_id, entry_id, reason, corrected_at FROM c WHERE reason IS NOT NULL"""

_MERGED = _CHECKED + """,
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entry_id
                                     ORDER BY corrected_at DESC, correction_id DESC) AS rn FROM u) WHERE rn = 1),
ue AS (SELECT DISTINCT entry_id, person_name, person_id, work_date, start_time, end_time, submitted_at
       FROM shift_entries),
merged AS (SELECT ue.entry_id, ue.person_name, ue.person_id, ue.work_date,
                  CASE WHEN l.op_name = 'replace' THEN l.new_start ELSE ue.start_time END AS start_time,
                  CASE WHEN l.op_name = 'replace' THEN l.new_end ELSE ue.end_time END AS end_time,
                  ue.submitted_at, l.correction_id AS applied_correction_id
           FROM ue LEFT JOIN latest l USING (entry_id)
           WHERE l.op_name IS NULL OR l.op_name <> 'void')"""

APPLY_ENTRY_CORRECTIONS_SQL = _MERGED + """
SELECT * FROM merged"""

CORRECTED_ENTRIES_PAYROLL_SQL = (_MERGED + "," + _PARSED.replace("FROM shift_entries", "FROM merged")
                                 + "," + _bands(False) + "," + _days(False) + _REPORT)

ENTRY_VERSION_HISTORY_SQL = _CHECKED + """,
ue AS (SELECT DISTINCT entry_id, start_time, end_time, submitted_at FROM shift_entries),
vs AS (SELECT entry_id, 0 AS k, start_time, end_time, false AS is_void, CAST(NULL AS BIGINT) AS correction_id,
              submitted_at AS valid_from FROM ue
       UNION ALL
       SELECT entry_id, 1, CASE WHEN op_name = 'replace' THEN new_start END,
              CASE WHEN op_name = 'replace' THEN new_end END, op_name = 'void', correction_id, corrected_at
       FROM u),
n AS (SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY k, valid_from, correction_id) - 1 AS version
      FROM vs)
SELECT entry_id, CAST(version AS INT) AS version,
       CASE WHEN is_void THEN (SELECT m.start_time FROM n m WHERE m.entry_id = n.entry_id AND m.version < n.version
                                 AND NOT m.is_void ORDER BY m.version DESC LIMIT 1) ELSE start_time END AS start_time,
       CASE WHEN is_void THEN (SELECT m.end_time FROM n m WHERE m.entry_id = n.entry_id AND m.version < n.version
                                 AND NOT m.is_void ORDER BY m.version DESC LIMIT 1) ELSE end_time END AS end_time,
       is_void, correction_id, valid_from,
       lead(valid_from) OVER (PARTITION BY entry_id ORDER BY version) AS valid_to
FROM n"""

# Data quality.  Overlaps are counted pairwise here, which is fine for a test.
_ABS = _with(_PARSED) + """,
sub AS (SELECT DISTINCT entry_id, submitted_at FROM shift_entries),
ab AS (SELECT s.*, b.submitted_at, (work_date - DATE '1970-01-01') * 1440 + s.s AS sa,
              (work_date - DATE '1970-01-01') * 1440 + s.e AS ea
       FROM shifts s JOIN sub b USING (entry_id))"""

RESUBMITTED_SHIFTS_SQL = _ABS + """
SELECT person_id, person_name, TIMESTAMP '1970-01-01' + to_minutes(sa) AS start_ts,
       TIMESTAMP '1970-01-01' + to_minutes(ea) AS end_ts, CAST(count(*) AS BIGINT) AS entries,
       list_sort(list(entry_id)) AS entry_ids, min(submitted_at) AS first_submitted,
       max(submitted_at) AS last_submitted
FROM ab GROUP BY person_id, person_name, sa, ea HAVING count(*) >= 2"""

OVERLAPPING_SHIFTS_SQL = _ABS + """
SELECT a.entry_id, a.person_id, a.person_name, CAST(count(*) AS BIGINT) AS overlapping,
       CAST(sum(least(a.ea, b.ea) - greatest(a.sa, b.sa)) AS BIGINT) AS overlap_minutes
FROM ab a JOIN ab b ON a.person_id = b.person_id AND a.person_name = b.person_name
  AND a.entry_id <> b.entry_id AND a.sa < b.ea AND b.sa < a.ea
GROUP BY a.entry_id, a.person_id, a.person_name"""

NAME_CONFLICTS_SQL = f"""
WITH n AS (SELECT DISTINCT entry_id, trim(person_id, {_BLANKS}) AS pid, trim(person_name, {_BLANKS}) AS pname
           FROM shift_entries),
k AS (SELECT * FROM n WHERE pid IS NOT NULL AND pid <> '' AND pname IS NOT NULL AND pname <> '')
SELECT pid AS person_id, CAST(count(DISTINCT pname) AS BIGINT) AS name_count,
       list_sort(list(DISTINCT pname)) AS names, CAST(count(*) AS BIGINT) AS entries
FROM k GROUP BY pid HAVING count(DISTINCT pname) >= 2"""

LONGEST_WORK_STREAK_SQL = _with(_PARSED) + """,
d AS (SELECT DISTINCT person_id, person_name, work_date FROM shifts),
r AS (SELECT *, work_date - CAST(row_number() OVER (PARTITION BY person_id, person_name ORDER BY work_date)
                                 AS INT) AS anchor FROM d),
g AS (SELECT person_id, person_name, anchor, count(*) AS len, min(work_date) AS st FROM r GROUP BY ALL)
SELECT person_id, person_name, CAST(arg_min(len, (-len, st)) AS INT) AS streak_days,
       arg_min(st, (-len, st)) AS streak_start, CAST(sum(len) AS BIGINT) AS work_days
FROM g GROUP BY person_id, person_name"""

SHIFT_DURATION_HISTOGRAM_SQL = _with(_PARSED) + """
SELECT CAST((e - s) // 15 AS BIGINT) AS duration_qh, CAST(count(*) AS BIGINT) AS shifts,
       CAST(count(DISTINCT (person_id, person_name)) AS BIGINT) AS persons
FROM shifts GROUP BY 1"""

STAFFING_BY_HOUR_SQL = _ABS + """,
h AS (SELECT *, unnest(generate_series((sa // 60) * 60, ((ea - 1) // 60) * 60, 60)) AS hr FROM ab)
SELECT TIMESTAMP '1970-01-01' + to_minutes(hr) AS hour_start, CAST(count(*) AS BIGINT) AS on_duty,
       CAST(count(DISTINCT (person_id, person_name)) AS BIGINT) AS persons,
       CAST(sum(least(ea, hr + 60) - greatest(sa, hr)) AS BIGINT) AS worked_minutes
FROM h GROUP BY hr"""

# Every policy of pay_policies over the same person-days; quarter-hour prices
# are hourly amounts times 0.25 so the arithmetic stays exact decimal.
PAYROLL_POLICY_COMPARISON_SQL = _with(_PARSED, _bands(False)) + """,
dd AS (SELECT person_id, person_name, work_date, sum(day_qh) AS day_d,
              sum(CASE WHEN band_case = 9 THEN 48 ELSE day_qh END) AS day_c,
              sum(before_qh) AS before, sum(after_qh) AS after
       FROM bands GROUP BY ALL),
x AS (SELECT p.*, d.person_id, d.person_name, d.before, d.after,
             CASE WHEN p.corrected THEN d.day_c ELSE d.day_d END AS day
      FROM dd d CROSS JOIN pay_policies p),
y AS (SELECT *, day + before + after AS total,
             CASE WHEN corrected THEN greatest(0, least(day, base_qh - before))
                  ELSE least(day, base_qh - before) END AS reg
      FROM x),
z AS (SELECT policy_id, person_id, person_name,
             reg * hourly_rate * 0.25 AS regular_pay,
             (least(total, base_qh) - reg) * (hourly_rate + evening_premium) * 0.25 AS evening_pay,
             least(greatest(total - base_qh, 0), tier1_qh) * hourly_rate * tier1_multiplier * 0.25
             + least(greatest(total - base_qh - tier1_qh, 0), tier2_qh) * hourly_rate * tier2_multiplier * 0.25
             + greatest(total - base_qh - tier1_qh - tier2_qh, 0) * hourly_rate * tier3_multiplier * 0.25
             AS overtime_pay
      FROM y)
SELECT CAST(policy_id AS BIGINT) AS policy_id, person_id, person_name,
       CAST(round(sum(regular_pay + evening_pay + overtime_pay), 2) AS DECIMAL(38,2)) AS salary,
       CAST(round(sum(evening_pay), 2) AS DECIMAL(38,2)) AS evening_part,
       CAST(round(sum(overtime_pay), 2) AS DECIMAL(38,2)) AS overtime_part
FROM z GROUP BY ALL"""


def _renamed(sql: str, suffix: str) -> str:
    """A copy of band/day CTEs under names ending in ``suffix``, to use two chains in one query."""
    for name in ("cased", "bands", "daily", "alloc", "priced", "totals"):
        sql = re.sub(rf"\b{name}\b", name + suffix, sql)
    return sql


# Late entries: final pay and pay at the cut-off priced as two separate chains.
LATE_ENTRY_ADJUSTMENTS_SQL = _with(_PARSED) + """,
sub AS (SELECT DISTINCT entry_id, submitted_at FROM shift_entries),
sp AS (SELECT sh.*, p.period_id, b.submitted_at, p.closes_at FROM shifts sh JOIN sub b USING (entry_id)
       JOIN pay_periods p ON sh.work_date BETWEEN p.period_start AND p.period_end),
ontime AS (SELECT * FROM sp WHERE submitted_at <= closes_at),""" + _renamed(
    _bands(False, "sp")[1:] + "," + _days(False), "_f") + "," + _renamed(
    _bands(False, "ontime")[1:] + "," + _days(False), "_c") + """,
fin AS (SELECT p.period_id, x.person_id, x.person_name, sum(regular_pay + evening_pay + overtime_pay) AS pay
        FROM priced_f x JOIN pay_periods p ON x.work_date BETWEEN p.period_start AND p.period_end GROUP BY ALL),
clo AS (SELECT p.period_id, x.person_id, x.person_name, sum(regular_pay + evening_pay + overtime_pay) AS pay
        FROM priced_c x JOIN pay_periods p ON x.work_date BETWEEN p.period_start AND p.period_end GROUP BY ALL),
lat AS (SELECT period_id, person_id, person_name, count(*) AS n FROM sp WHERE submitted_at > closes_at GROUP BY ALL)
SELECT period_id, person_id, person_name,
       CAST(round(coalesce(clo.pay, 0), 2) AS DECIMAL(38,2)) AS salary_at_close,
       CAST(round(coalesce(fin.pay, 0), 2) AS DECIMAL(38,2)) AS salary_final,
       CAST(round(coalesce(fin.pay, 0) - coalesce(clo.pay, 0), 2) AS DECIMAL(38,2)) AS adjustment,
       CAST(coalesce(lat.n, 0) AS BIGINT) AS late_entries
FROM fin FULL JOIN clo USING (period_id, person_id, person_name)
LEFT JOIN lat USING (period_id, person_id, person_name)
WHERE coalesce(fin.pay, 0) <> coalesce(clo.pay, 0)"""

TIMESHEET_TABLE_LOAD_SQL = _with(_PARSED) + """,
raw AS (SELECT DISTINCT entry_id, channel, note, batch_id, submitted_at FROM shift_entries)
SELECT sh.entry_id, sh.person_id, sh.person_name, sh.work_date,
       CAST(sh.work_date AS TIMESTAMP) + to_minutes(sh.s) AS start_ts,
       CAST(sh.work_date AS TIMESTAMP) + to_minutes(sh.e) AS end_ts,
       p.period_id, r.channel, r.note, r.batch_id, r.submitted_at
FROM shifts sh JOIN raw r USING (entry_id)
LEFT JOIN pay_periods p ON sh.work_date BETWEEN p.period_start AND p.period_end"""

PAYROLL_LEDGER_WRITE_SQL = _CHAIN + """
SELECT p.period_id, x.person_id, x.person_name, x.work_date, x.total_qh, CAST(x.regular_qh AS BIGINT) AS regular_qh,
       x.evening_qh, x.ot25_qh, x.ot50_qh, x.ot100_qh, x.regular_pay, x.evening_pay, x.overtime_pay
FROM priced x JOIN pay_periods p ON x.work_date BETWEEN p.period_start AND p.period_end"""

CSV_SCHEMA_DRIFT_SQL = _CSV + """,
hdr AS (SELECT file_name, fields AS hc, content FROM sp WHERE line_no = 1),
cnt AS (SELECT file_name, count(*) AS lines FROM timesheet_files GROUP BY file_name)
SELECT file_name, hc AS header_columns,
       list_filter(['Person Name', 'Person ID', 'Date', 'Start', 'End'], lambda x: NOT list_contains(hc, x))
         AS missing_columns,
       list_filter(hc, lambda x: NOT list_contains(['Person Name', 'Person ID', 'Date', 'Start', 'End'], x))
         AS extra_columns,
       hc = ['Person Name', 'Person ID', 'Date', 'Start', 'End'] AS standard_order,
       ends_with(content, chr(13)) AS crlf, starts_with(content, chr(65279)) AS bom,
       CAST(lines AS BIGINT) AS lines
FROM cnt LEFT JOIN hdr USING (file_name)"""

# Stretches of duty, and pay that depends on how shifts were submitted.
DUTY_STRETCHES_SQL = _ABS + """,
o AS (SELECT *, CASE WHEN sa <= max(ea) OVER (PARTITION BY person_id, person_name ORDER BY sa, ea, entry_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
      FROM ab),
g AS (SELECT *, sum(opens) OVER (PARTITION BY person_id, person_name ORDER BY sa, ea, entry_id) AS stretch FROM o),
st AS (SELECT person_id, person_name, min(sa) AS a, max(ea) AS b, count(*) AS entries, sum(ea - sa) AS paid
       FROM g GROUP BY person_id, person_name, stretch)
SELECT person_id, person_name, TIMESTAMP '1970-01-01' + to_minutes(a) AS stretch_start,
       TIMESTAMP '1970-01-01' + to_minutes(b) AS stretch_end, entries, CAST(b - a AS BIGINT) AS duty_minutes,
       CAST(paid AS BIGINT) AS paid_minutes,
       CAST(lead(a) OVER (PARTITION BY person_id, person_name ORDER BY a) - b AS BIGINT) AS rest_minutes
FROM st"""

_PAY = "CAST(regular_pay + evening_pay + overtime_pay AS DECIMAL(38,6))"

NAME_SPLIT_PAY_GAP_SQL = f"""
WITH split AS ({_CHAIN} SELECT person_id, work_date, count(*) AS spellings, sum({_PAY}) AS pay FROM priced GROUP BY ALL),
merged AS ({_with(_PARSED, _bands(False), _days(False).replace("SELECT person_id, person_name, work_date,",
                                                               "SELECT person_id, '' AS person_name, work_date,"))}
           SELECT person_id, work_date, {_PAY} AS pay FROM priced),
n AS ({_CHAIN} SELECT person_id, count(DISTINCT person_name) AS names FROM priced GROUP BY ALL)
SELECT person_id, any_value(names) AS names, count(*) FILTER (WHERE spellings > 1) AS split_days,
       CAST(round(sum(split.pay), 2) AS DECIMAL(38,2)) AS salary_split,
       CAST(round(sum(merged.pay), 2) AS DECIMAL(38,2)) AS salary_merged,
       CAST(round(sum(merged.pay) - sum(split.pay), 2) AS DECIMAL(38,2)) AS difference
FROM split JOIN merged USING (person_id, work_date) JOIN n USING (person_id) WHERE names > 1 GROUP BY person_id"""

_ONCE = _PARSED + """,
single AS (SELECT min(entry_id) AS entry_id, person_id, person_name, work_date, s, e FROM shifts GROUP BY ALL)"""

RESUBMISSION_OVERPAY_SQL = f"""
WITH paid AS ({_PERIOD_CHAIN} SELECT period_id, person_id, person_name, sum(shifts) AS shifts, sum({_PAY}) AS pay
              FROM pdays GROUP BY ALL),
once AS ({_with(_ONCE, _bands(False, "single"), _days(False), _IN_PERIOD)}
         SELECT period_id, person_id, person_name, sum(shifts) AS shifts, sum({_PAY}) AS pay FROM pdays GROUP BY ALL)
SELECT period_id, person_id, person_name, CAST(round(paid.pay, 2) AS DECIMAL(38,2)) AS salary_paid,
       CAST(round(once.pay, 2) AS DECIMAL(38,2)) AS salary_once,
       CAST(round(paid.pay - once.pay, 2) AS DECIMAL(38,2)) AS difference,
       CAST(paid.shifts - once.shifts AS BIGINT) AS extra_entries
FROM paid JOIN once USING (period_id, person_id, person_name) WHERE paid.shifts > once.shifts"""

# Uploaded files together with submitted entries.  Equal shifts of a source are numbered, so that they pair up.
_SOURCES = f"""
WITH f AS ({_CSV + _INGESTED + _PARSED.replace("FROM shift_entries", "FROM src")} SELECT * FROM shifts),
g AS ({_with(_PARSED)} SELECT * FROM shifts),
fn AS (SELECT *, row_number() OVER (PARTITION BY person_id, work_date, s, e ORDER BY entry_id) AS k FROM f),
gn AS (SELECT *, row_number() OVER (PARTITION BY person_id, work_date, s, e ORDER BY entry_id) AS k FROM g)"""

TIMESHEET_SOURCE_RECONCILIATION_SQL = _SOURCES + """
SELECT person_id, work_date, count(fn.entry_id) AS file_shifts, count(gn.entry_id) AS entry_shifts,
       count(*) FILTER (WHERE fn.entry_id IS NOT NULL AND gn.entry_id IS NOT NULL) AS matched_shifts,
       CAST(coalesce(sum(e - s) FILTER (WHERE fn.entry_id IS NOT NULL), 0) AS BIGINT) AS file_minutes,
       CAST(coalesce(sum(e - s) FILTER (WHERE gn.entry_id IS NOT NULL), 0) AS BIGINT) AS entry_minutes
FROM fn FULL JOIN gn USING (person_id, work_date, s, e, k) GROUP BY ALL"""

PAYROLL_FROM_ALL_SOURCES_SQL = (_SOURCES + """,
paid AS (SELECT entry_id, person_id, person_name, work_date, s, e FROM g UNION ALL
         SELECT entry_id, person_id, person_name, work_date, s, e FROM fn ANTI JOIN gn USING (person_id, work_date, s, e, k)),"""
                                + _bands(False, "paid") + "," + _days(False) + _REPORT)

PAYROLL_LEDGER_RERUN_SQL = f"""
WITH late AS ({LATE_ENTRIES_SQL}),
most AS (SELECT period_id FROM late GROUP BY period_id ORDER BY count(*) DESC, period_id LIMIT 1),
first AS ({_AT_CLOSE} SELECT * FROM pdays),
final AS ({_PERIOD_CHAIN} SELECT * FROM pdays)
SELECT period_id, person_id, person_name, work_date, total_qh, regular_pay, evening_pay, overtime_pay, is_rerun
FROM (SELECT *, true AS is_rerun FROM final WHERE period_id IN (SELECT period_id FROM most) UNION ALL
      SELECT *, false FROM first WHERE period_id NOT IN (SELECT period_id FROM most))"""

# The feed of phone messages: each entry's first message to arrive, and its latest usable correction.
_FEED = f"""
m AS (SELECT *, lower(trim(kind, {_BLANKS})) AS k FROM mobile_feed),
first_sent AS (SELECT * FROM m WHERE k = 'entry'
               QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY arrived_at, message_id) = 1),
correction AS (SELECT * FROM m WHERE k = 'void' OR (k = 'replace' AND start_time IS NOT NULL AND end_time IS NOT NULL)
               QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY sent_at DESC, message_id DESC) = 1)"""

FEED_PAYROLL_SQL = (_with(_FEED) + """,
kept AS (SELECT f.entry_id, f.person_name, f.person_id, f.work_date,
                CASE WHEN c.k = 'replace' THEN c.start_time ELSE f.start_time END AS start_time,
                CASE WHEN c.k = 'replace' THEN c.end_time ELSE f.end_time END AS end_time
         FROM first_sent f LEFT JOIN correction c USING (entry_id) WHERE c.k IS DISTINCT FROM 'void'),"""
                    + _PARSED.replace("FROM shift_entries", "FROM kept") + "," + _bands(False) + "," + _days(False) + "," + _IN_PERIOD
                    + PAYROLL_BY_PERIOD_SQL.removeprefix(_PERIOD_CHAIN))


def _feed_pay(arrived: str) -> str:
    return (_with(_FEED, _PARSED.replace("FROM shift_entries", "FROM first_sent")) + f""",
sent AS (SELECT s.*, f.arrived_at > p.closes_at AS late FROM shifts s JOIN first_sent f USING (entry_id)
         JOIN pay_periods p ON s.work_date BETWEEN p.period_start AND p.period_end
         WHERE f.sent_at <= p.closes_at AND {arrived}),""" + _bands(False, "sent") + "," + _days(False) + "," + _IN_PERIOD)


FEED_REVISIONS_SQL = f"""
WITH revised AS ({_feed_pay("true")} SELECT * FROM pwages),
issued AS ({_feed_pay("f.arrived_at <= p.closes_at")} SELECT * FROM pwages),
late AS ({_feed_pay("f.arrived_at > p.closes_at")}
         SELECT period_id, person_id, person_name, sum(shifts) AS n FROM pdays GROUP BY ALL)
SELECT period_id, person_id, person_name, CAST(round(coalesce(issued.total_pay, 0), 2) AS DECIMAL(38,2)) AS salary_issued,
       CAST(round(revised.total_pay, 2) AS DECIMAL(38,2)) AS salary_revised,
       CAST(round(revised.total_pay - coalesce(issued.total_pay, 0), 2) AS DECIMAL(38,2)) AS difference,
       CAST(coalesce(n, 0) AS BIGINT) AS late_arrivals
FROM revised LEFT JOIN issued USING (period_id, person_id, person_name) LEFT JOIN late USING (period_id, person_id, person_name)"""

UNIT_LABOR_COST_SQL = (_CSV + _INGESTED + _PARSED.replace("FROM shift_entries", "FROM src")
                       + "," + _bands(False) + "," + _days(False) + f""",
u AS (SELECT b.*, day_qh + before_qh + after_qh AS qh,
             list_filter(string_split(f.file_name, '/'), lambda x: starts_with(x, 'unit-'))[1] AS unit
      FROM bands b JOIN timesheet_files f ON f.line_id = b.entry_id)
SELECT unit, period_id, count(*) AS shifts, CAST(sum(qh) AS BIGINT) AS worked_qh,
       sum(CASE WHEN total_qh > 0 THEN CAST({_PAY} AS DOUBLE) * qh / total_qh ELSE 0 END) AS cost
FROM u JOIN priced USING (person_id, person_name, work_date)
       JOIN pay_periods p ON work_date BETWEEN p.period_start AND p.period_end GROUP BY unit, period_id""")

# Every run looks at all entries and corrections known by its cut-off; the run travels inside the entry's id.
MONTHLY_PAY_RUNS_SQL = (_CHECKED + """,
runs AS (SELECT period_id AS run, closes_at, row_number() OVER (ORDER BY closes_at, period_id) AS k FROM pay_periods),
latest AS (SELECT k, u.*, row_number() OVER (PARTITION BY k, entry_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
           FROM runs JOIN u ON corrected_at <= closes_at),
ue AS (SELECT DISTINCT entry_id, person_name, person_id, work_date, start_time, end_time, submitted_at FROM shift_entries),
merged AS (SELECT {'k': r.k, 'id': ue.entry_id} AS entry_id, ue.person_name, ue.person_id, ue.work_date,
                  CASE WHEN l.op_name = 'replace' THEN l.new_start ELSE ue.start_time END AS start_time,
                  CASE WHEN l.op_name = 'replace' THEN l.new_end ELSE ue.end_time END AS end_time
           FROM runs r JOIN ue ON ue.submitted_at <= r.closes_at
                LEFT JOIN latest l ON l.k = r.k AND l.entry_id = ue.entry_id AND l.rn = 1
           WHERE l.op_name IS NULL OR l.op_name <> 'void'),""" + _PARSED.replace("FROM shift_entries", "FROM merged")
                        + "," + _bands(False) + ","
                        + _days(False).replace("SELECT person_id, person_name, work_date,",
                                               "SELECT entry_id.k AS k, person_id, person_name, work_date,") + f""",
pays AS (SELECT x.k, period_id, person_id, person_name, round(sum({_PAY}), 2) AS pay
          FROM priced x JOIN pay_periods p ON work_date BETWEEN p.period_start AND p.period_end GROUP BY ALL),
settled AS (SELECT r.run, r.k, n.*, coalesce(pays.pay, 0) AS pay
            FROM (SELECT DISTINCT period_id, person_id, person_name FROM pays) n
                 JOIN runs own ON own.run = n.period_id JOIN runs r ON r.k >= own.k
                 LEFT JOIN pays ON pays.k = r.k AND pays.period_id = n.period_id AND pays.person_id = n.person_id
                                 AND pays.person_name = n.person_name),
paid AS (SELECT *, pay - lag(pay, 1, 0) OVER (PARTITION BY period_id, person_id, person_name ORDER BY k) AS amount
         FROM settled)
SELECT run AS run_period_id, period_id, person_id, person_name, CAST(amount AS DECIMAL(38,2)) AS amount
FROM paid WHERE amount <> 0""")

PAYROLL_POSTINGS_SQL = (_with(_PARSED, _bands(False)) + """,
b AS (SELECT DISTINCT entry_id AS id, batch_id FROM shift_entries),
touched AS (SELECT DISTINCT batch_id AS upto, person_id, person_name, work_date FROM bands JOIN b ON id = entry_id),
upto AS (SELECT t.upto, bands.* FROM touched t JOIN bands USING (person_id, person_name, work_date)
         JOIN b ON id = entry_id AND batch_id <= t.upto),"""
                        + _days(False).replace("SELECT person_id, person_name, work_date,",
                                               "SELECT upto, person_id, person_name, work_date,").replace("FROM bands", "FROM upto")
                        + """,
x AS (SELECT upto AS batch_id, person_id, person_name, work_date,
             regular_pay - lag(regular_pay, 1, 0) OVER w AS regular_change,
             evening_pay - lag(evening_pay, 1, 0) OVER w AS evening_change,
             overtime_pay - lag(overtime_pay, 1, 0) OVER w AS overtime_change
      FROM priced WINDOW w AS (PARTITION BY person_id, person_name, work_date ORDER BY upto))
SELECT * FROM x WHERE regular_change <> 0 OR evening_change <> 0 OR overtime_change <> 0""")
