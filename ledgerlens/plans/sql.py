"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state, over
the engine's tables registered as views under their own names. The test suite runs each
against the Spark query and compares. Parameters are the defaults of ``plans.queries``.
"""

from __future__ import annotations

# Index entry lines (after each quarter's first dashed line) split on '|'.
_ENTRY_LINES = r"""
  header AS (
    SELECT index_year, index_quarter, min(line_no) AS header_end
    FROM index_lines WHERE strpos(line, '-------') > 0 GROUP BY index_year, index_quarter),
  lines AS (
    SELECT l.index_year, l.index_quarter, l.line_no, regexp_replace(l.line, '\r$', '') AS line
    FROM index_lines l JOIN header h ON l.index_year = h.index_year AND l.index_quarter = h.index_quarter
    WHERE l.line_no > h.header_end),
  f AS (SELECT *, string_split(line, '|') AS p FROM lines)
"""

SCAN_INDEX_SQL = (
    "WITH"
    + _ENTRY_LINES
    + r"""
SELECT index_year, index_quarter, line_no, TRY_CAST(p[1] AS BIGINT) AS cik, p[1] AS cik_text,
  p[2] AS company_name, p[3] AS form_type,
  CASE WHEN regexp_full_match(p[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(p[4] AS DATE) END AS date_filed,
  p[5] AS filename
FROM f
WHERE len(p) >= 5 AND regexp_full_match(p[1], '[+-]?[0-9]+') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
"""
)

INDEX_REJECTS_SQL = (
    "WITH"
    + _ENTRY_LINES
    + r"""
SELECT index_year, index_quarter, line_no, line,
  CASE WHEN len(p) < 5 THEN 'short_line' ELSE 'bad_cik' END AS reason
FROM f
WHERE len(p) < 5 OR NOT regexp_full_match(p[1], '[+-]?[0-9]+') OR TRY_CAST(p[1] AS BIGINT) IS NULL
"""
)

_ENTRIES = "entries AS (" + SCAN_INDEX_SQL + ")"

FILING_KEYS_SQL = (
    "WITH "
    + _ENTRIES
    + r"""
SELECT index_year, index_quarter, line_no, 'CIK_' || cik_text AS bucket,
  replace('Y' || index_year || 'Q' || index_quarter || 'FT' || form_type, '/', '_') AS key,
  'CIK_' || cik_text || '/' || replace('Y' || index_year || 'Q' || index_quarter || 'FT' || form_type, '/', '_') AS filing_id
FROM entries
"""
)

FETCH_MANIFEST_SQL = (
    "WITH "
    + _ENTRIES
    + r""",
  parts AS (SELECT *, string_split(filename, '/') AS p FROM entries
            WHERE strpos(filename, '.txt') > 0 AND len(string_split(filename, '/')) >= 4),
  acc AS (SELECT *, trim(p[4], '.tx') AS a FROM parts),
  paths AS (SELECT *, array_to_string(list_concat(p[1:3], [replace(a, '-', '') || '/' || a || '-xbrl.zip'], p[5:]), '/') AS path
            FROM acc)
SELECT index_year, index_quarter, line_no,
  'http://www.sec.gov/Archives/edgar/full-index/' || index_year || '/QTR' || index_quarter || '/xbrl.idx' AS index_url,
  'http://www.sec.gov/Archives/' || path AS archive_url, path AS archive_path
FROM paths
"""
)

_STORED_IDS = r"""stored AS (
    SELECT DISTINCT 'CIK_' || CAST(cik AS VARCHAR) || '/'
      || replace('Y' || index_year || 'Q' || index_quarter || 'FT' || form_type, '/', '_') AS filing_id
    FROM instance_docs)"""

NEW_FILINGS_SQL = (
    "WITH "
    + _ENTRIES
    + ", "
    + _STORED_IDS
    + r""",
  keyed AS (SELECT *, 'CIK_' || cik_text || '/'
      || replace('Y' || index_year || 'Q' || index_quarter || 'FT' || form_type, '/', '_') AS filing_id FROM entries)
SELECT index_year, index_quarter, line_no, cik, form_type, filename, filing_id
FROM keyed WHERE filing_id NOT IN (SELECT filing_id FROM stored)
"""
)

FILTER_PERIODIC_FORMS_SQL = (
    "WITH "
    + _ENTRIES
    + r"""
SELECT index_year, index_quarter, line_no, form_type,
  (strpos(form_type, '10-Q') > 0 OR strpos(form_type, '10-K') > 0) AS periodic
FROM entries
"""
)

UPSERT_COMPANIES_SQL = (
    "WITH "
    + _ENTRIES
    + r""",
  ranked AS (SELECT cik, company_name, row_number() OVER (
      PARTITION BY cik ORDER BY index_year DESC, index_quarter DESC, line_no DESC) AS rn FROM entries),
  latest AS (SELECT cik, company_name FROM ranked WHERE rn = 1)
SELECT coalesce(l.cik, c.cik) AS cik, coalesce(l.company_name, c.name) AS name
FROM companies c FULL OUTER JOIN latest l ON c.cik = l.cik
"""
)

COMPANY_RENAMES_SQL = (
    "WITH "
    + _ENTRIES
    + r""",
  names AS (
    SELECT cik, -1 AS index_year, 0 AS index_quarter, CAST(-1 AS BIGINT) AS line_no, name FROM companies
    UNION ALL SELECT cik, index_year, index_quarter, line_no, company_name FROM entries),
  linked AS (SELECT *, lag(name) OVER (PARTITION BY cik ORDER BY index_year, index_quarter, line_no) AS old_name FROM names)
SELECT cik, CAST(index_year AS INTEGER) AS index_year, CAST(index_quarter AS INTEGER) AS index_quarter, line_no,
  old_name, name AS new_name
FROM linked WHERE old_name IS NOT NULL AND old_name <> name
"""
)

DUPLICATE_DELIVERIES_SQL = r"""
SELECT doc_id, count(*) AS n_rows, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM instance_docs GROUP BY doc_id HAVING count(*) > 1
"""

PREVIOUS_QUARTER_SQL = r"""
WITH s AS (
  SELECT *, CAST(CASE WHEN quarter = 1 THEN year - 1 ELSE year END AS INTEGER) AS prev_year,
    CAST(CASE WHEN quarter = 1 THEN 4 ELSE quarter - 1 END AS INTEGER) AS prev_quarter FROM stored_fields)
SELECT s.cik, s.year, s.quarter, s.tag, s.value, s.prev_year, s.prev_quarter, p.value AS prev_value
FROM s LEFT JOIN stored_fields p
  ON p.cik = s.cik AND p.tag = s.tag AND p.year = s.prev_year AND p.quarter = s.prev_quarter
"""

PENDING_FILES_SQL = r"""
WITH d AS (SELECT DISTINCT doc_id, cik, index_year, index_quarter, seq, form_type FROM instance_docs)
SELECT CAST(row_number() OVER (ORDER BY index_year, index_quarter, seq, doc_id) AS INTEGER) AS rank, doc_id,
  'CIK_' || CAST(cik AS VARCHAR) || '/' || replace('Y' || index_year || 'Q' || index_quarter || 'FT' || form_type, '/', '_')
    AS filing_id,
  cik, index_year AS year, index_quarter AS quarter, seq, form_type
FROM d ORDER BY index_year, index_quarter, seq, doc_id LIMIT 20
"""

# Requests with trimmed CIK text, its integer (NULL if not one) and whether it is known.
_NOTE_REQUESTS = r"""
  s AS (SELECT note_id, regexp_replace(cik_text, '^\s+|\s+$', '', 'g') AS ct,
               regexp_replace(note_text, '^\s+|\s+$', '', 'g') AS nt, submitted_at FROM note_submissions),
  r AS (SELECT s.*, CASE WHEN regexp_full_match(ct, '[+-]?[0-9]+') THEN TRY_CAST(ct AS BIGINT) END AS cik FROM s),
  k AS (SELECT r.*, c.cik IS NOT NULL AS known FROM r LEFT JOIN companies c ON c.cik = r.cik)
"""

APPEND_NOTES_SQL = (
    "WITH"
    + _NOTE_REQUESTS
    + r"""
SELECT note_id, cik, nt AS note_text, CAST(epoch(submitted_at) AS BIGINT) AS timestamp
FROM k WHERE ct <> '' AND nt <> '' AND cik IS NOT NULL AND known
"""
)

NOTE_REJECTS_SQL = (
    "WITH"
    + _NOTE_REQUESTS
    + r"""
SELECT note_id, CASE WHEN ct = '' OR nt = '' THEN 'blank' WHEN cik IS NULL THEN 'bad_cik' ELSE 'unknown_company' END
  AS reason
FROM k WHERE NOT (ct <> '' AND nt <> '' AND cik IS NOT NULL AND known)
"""
)

RECENT_NOTES_SQL = (
    "WITH notes AS ("
    + APPEND_NOTES_SQL
    + r""")
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, note_id DESC) AS INTEGER) AS rank,
  n.note_id, n.cik, n.note_text, n.timestamp, c.name
FROM notes n JOIN companies c ON c.cik = n.cik
ORDER BY timestamp DESC, note_id DESC LIMIT 100
"""
)

COMPANY_NOTES_SQL = "SELECT * FROM (" + RECENT_NOTES_SQL + ") WHERE CAST(cik AS VARCHAR) = '9000001'"

_FILTER_REQUESTS = r"""
  s AS (SELECT filter_id, regexp_replace(cik_text, '^\s+|\s+$', '', 'g') AS ct FROM filter_requests),
  r AS (SELECT s.*, CASE WHEN regexp_full_match(ct, '[+-]?[0-9]+') THEN TRY_CAST(ct AS BIGINT) END AS cik FROM s),
  k AS (SELECT r.*, c.cik IS NOT NULL AS known FROM r LEFT JOIN companies c ON c.cik = r.cik)
"""

APPEND_FILTERS_SQL = (
    "WITH" + _FILTER_REQUESTS + "SELECT filter_id AS note_filter_id, cik FROM k WHERE ct <> '' AND cik IS NOT NULL AND known"
)

FILTER_REJECTS_SQL = (
    "WITH"
    + _FILTER_REQUESTS
    + r"""
SELECT filter_id, CASE WHEN ct = '' THEN 'blank' WHEN cik IS NULL THEN 'bad_cik' ELSE 'unknown_company' END AS reason
FROM k WHERE NOT (ct <> '' AND cik IS NOT NULL AND known)
"""
)

SAVED_FILTERS_SQL = (
    "WITH f AS (" + APPEND_FILTERS_SQL + ") SELECT f.note_filter_id, f.cik, c.name FROM f JOIN companies c ON c.cik = f.cik"
)

LOOKUP_COMPANY_SQL = "SELECT cik, name FROM companies WHERE cik = 9000001"
