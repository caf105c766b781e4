"""Reference SQL (DuckDB dialect) stating what the table jobs return.

Each statement reads the raw tables registered as views under their own names and
computes a job's result independently of the Spark code -- its own parsing, its own
range join, its own ranking -- so the tests can compare the two.  Statements are built
from shared common-table-expression fragments, one per parsing step.
"""

# Visit URLs parsed; unique visits; pair counts.
_VISITS = r"""
v_parsed AS (
  SELECT visit_id, ts, url,
         regexp_matches(url, '^[A-Za-z][A-Za-z0-9+.\-]*://') AS has_scheme,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS raw_host,
         regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)', 1) AS raw_path
  FROM visit_log),
v_judged AS (
  SELECT *, CASE WHEN url IS NULL THEN 'null' WHEN NOT has_scheme THEN 'no_scheme'
                 WHEN strpos(raw_host, '.') = 0 THEN 'no_dot'
                 WHEN raw_path = '' THEN 'empty_path' END AS reason
  FROM v_parsed),
visits AS (
  SELECT visit_id, ts, url, reason, reason IS NULL AS ok,
         CASE WHEN reason IS NULL THEN raw_host END AS host,
         CASE WHEN reason IS NULL THEN split_part(raw_host, '.', 1) END AS subject,
         CASE WHEN reason IS NULL THEN substr(raw_path, 2) END AS teacher
  FROM v_judged),
unique_visits AS (
  SELECT * FROM visits
  QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY ts, url) = 1),
pairs AS (
  SELECT subject, teacher, count(*) AS cnt FROM unique_visits WHERE ok GROUP BY subject, teacher)
"""

# Rules parsed and validated; usable rules.
_RULES = r"""
r_fields AS (SELECT rule_id, line, string_split(line, '|') AS f FROM ip_rules),
r_raw AS (
  SELECT rule_id, line, len(f) AS n, f[7] AS prov,
         CASE WHEN regexp_matches(f[3], '^[0-9]+\z') THEN TRY_CAST(f[3] AS BIGINT) END AS lo_raw,
         CASE WHEN regexp_matches(f[4], '^[0-9]+\z') THEN TRY_CAST(f[4] AS BIGINT) END AS hi_raw
  FROM r_fields),
r_judged AS (
  SELECT *, CASE WHEN line IS NULL OR n < 7 THEN 'fields'
                 WHEN lo_raw IS NULL OR hi_raw IS NULL OR lo_raw > 4294967295
                      OR hi_raw > 4294967295 THEN 'number'
                 WHEN lo_raw > hi_raw THEN 'order'
                 WHEN prov = '' THEN 'province' END AS reason
  FROM r_raw),
rules_parsed AS (
  SELECT rule_id, line, reason, reason IS NULL AS ok,
         CASE WHEN reason IS NULL THEN lo_raw END AS lo,
         CASE WHEN reason IS NULL THEN hi_raw END AS hi,
         CASE WHEN reason IS NULL THEN prov END AS province
  FROM r_judged),
usable AS (SELECT DISTINCT lo, hi, province FROM rules_parsed WHERE ok)
"""

_IPV4 = r"""CASE WHEN regexp_matches({c}, '^[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}\.[0-9]{{1,3}}\z')
      AND TRY_CAST(split_part({c}, '.', 1) AS BIGINT) <= 255
      AND TRY_CAST(split_part({c}, '.', 2) AS BIGINT) <= 255
      AND TRY_CAST(split_part({c}, '.', 3) AS BIGINT) <= 255
      AND TRY_CAST(split_part({c}, '.', 4) AS BIGINT) <= 255
    THEN TRY_CAST(split_part({c}, '.', 1) AS BIGINT) * 16777216
       + TRY_CAST(split_part({c}, '.', 2) AS BIGINT) * 65536
       + TRY_CAST(split_part({c}, '.', 3) AS BIGINT) * 256
       + TRY_CAST(split_part({c}, '.', 4) AS BIGINT) END"""

# Access lines parsed; requests (earliest delivery per req_id); address lookup.
_ACCESS = r"""
a_fields AS (SELECT req_id, ingest_ts, line, string_split(line, '|') AS f FROM access_log),
a_parsed AS (
  SELECT req_id, ingest_ts, line, f,
         CASE WHEN line IS NOT NULL AND len(f) >= 2 THEN f[2] END AS client,
         CASE WHEN regexp_matches(f[1], '^[0-9]{17}')
              THEN try_strptime(substr(f[1], 1, 17), '%Y%m%d%H%M%S%g') END AS event_ts
  FROM a_fields),
access_parsed AS (SELECT *, """ + _IPV4.format(c="client") + r""" AS ip_num FROM a_parsed),
requests AS (
  SELECT *, count(*) OVER (PARTITION BY req_id) AS copies FROM access_parsed
  QUALIFY row_number() OVER (PARTITION BY req_id ORDER BY ingest_ts, line NULLS LAST) = 1),
matches AS (
  SELECT q.req_id, q.ip_num, u.lo, u.hi, u.province
  FROM requests q LEFT JOIN usable u ON q.ip_num BETWEEN u.lo AND u.hi),
lookups AS (
  SELECT req_id, ip_num, count(DISTINCT province) AS np, min(province) AS p
  FROM matches GROUP BY req_id, ip_num),
located AS (
  SELECT l.req_id, l.ip_num,
         CASE WHEN l.ip_num IS NULL THEN 'malformed' WHEN np = 0 THEN 'unmatched'
              WHEN np > 1 THEN 'ambiguous' ELSE 'matched' END AS status,
         CASE WHEN np = 1 AND l.ip_num IS NOT NULL THEN p END AS province,
         q.event_ts, q.f, q.line
  FROM lookups l JOIN requests q USING (req_id))
"""

# Corpus lines de-duplicated and split on single spaces (trailing empties dropped).
_TOKENS = r"""
c_lines AS (
  SELECT doc_id, line_no, any_value(line) AS line, any_value(source) AS source
  FROM corpus_lines WHERE line IS NOT NULL GROUP BY doc_id, line_no),
c_split AS (
  SELECT doc_id, line_no, source,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM c_lines),
tokens AS (
  SELECT doc_id, line_no, source, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos
  FROM c_split),
words AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
"""

# Person lines split like tokens.
_PEOPLE = r"""
p_split AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM person_lines WHERE line IS NOT NULL),
people AS (
  SELECT line_id, f[1] AS id, f[2] AS name,
         CASE WHEN regexp_matches(f[3], '^-?[0-9]+\z') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
         CASE WHEN regexp_matches(f[4], '^-?[0-9]+\z') THEN TRY_CAST(f[4] AS INTEGER) END AS fv,
         CASE WHEN regexp_matches(f[1], '^-?[0-9]+\z') THEN TRY_CAST(f[1] AS INTEGER) END AS id_int
  FROM p_split)
"""

_CODED = r"""
coded AS (
  SELECT line_id, string_split(line, ',')[1] AS code, string_split(line, ',')[2] AS payload
  FROM coded_lines WHERE line IS NOT NULL AND strpos(line, ',') > 0),
enriched AS (
  SELECT line_id, code,
         CASE code WHEN 'cn' THEN '中国' WHEN 'us' THEN '美国' WHEN 'jp' THEN '日本' ELSE '其他' END AS name,
         payload
  FROM coded)
"""

_SCORES = r"""
s_trim AS (
  SELECT class_code, regexp_replace(math, '^\s+|\s+$', '', 'g') AS t FROM math_scores),
s_parts AS (
  SELECT class_code, t,
         regexp_matches(t, '^([+-]?)([0-9]+(?:\.[0-9]+)?)(?:[eE]([+-]?[0-9]+))?$') AS valid,
         regexp_extract(t, '^([+-]?)([0-9]+(?:\.[0-9]+)?)(?:[eE]([+-]?[0-9]+))?$', 1) AS sgn,
         TRY_CAST(regexp_extract(t, '^([+-]?)([0-9]+(?:\.[0-9]+)?)(?:[eE]([+-]?[0-9]+))?$', 2) AS DOUBLE) AS mant,
         coalesce(TRY_CAST(NULLIF(regexp_extract(t, '^([+-]?)([0-9]+(?:\.[0-9]+)?)(?:[eE]([+-]?[0-9]+))?$', 3), '') AS DOUBLE), 0) AS expo
  FROM s_trim),
scores AS (
  SELECT class_code, coalesce(valid, false) AS valid,
         coalesce(valid, false) AND mant = 0 AS zero,
         coalesce(valid, false) AND mant <> 0 AND sgn = '-' AS neg,
         CASE WHEN coalesce(valid, false) AND mant <> 0 THEN ln(mant) + expo * ln(10) END AS ln_abs,
         CASE WHEN coalesce(valid, false) THEN TRY_CAST(t AS DOUBLE) END AS value
  FROM s_parts)
"""

_GM = """CASE WHEN count_if(valid) = 0 THEN NULL WHEN count_if(zero) > 0 THEN 0.0
            WHEN count_if(valid) = 1 THEN max(value)
            WHEN count_if(neg) % 2 = 1 THEN 'NaN'::DOUBLE
            ELSE exp(sum(ln_abs) / count_if(valid)) END"""


def _with(*fragments: str) -> str:
    return "WITH " + ",".join(f.strip() for f in fragments) + "\n"


PAIR_COUNTS = _with(_VISITS) + "SELECT subject, teacher, cnt FROM pairs"
URL_PARTS = _with(_VISITS) + "SELECT visit_id, url, host, subject, teacher, ok FROM visits"
TOP3_TEACHERS = _with(_VISITS) + """
SELECT subject, teacher, cnt, rank,
       '(' || subject || ',(' || teacher || ',' || cnt::VARCHAR || '))' AS value
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY cnt DESC, teacher) AS INTEGER) AS rank
      FROM pairs) WHERE rank <= 3"""
TOP2_LISTED_TEACHERS = _with(_VISITS) + """
SELECT subject, teacher, cnt, rank
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY subject ORDER BY cnt DESC, teacher) AS INTEGER) AS rank
      FROM pairs WHERE subject IN ('bigdata', 'java', 'php')) WHERE rank <= 2"""
SUBJECTS = _with(_VISITS) + "SELECT DISTINCT subject FROM visits WHERE ok"
TOP20_PAIRS = _with(_VISITS) + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, subject, teacher) AS INTEGER) AS pos, subject, teacher, cnt
FROM pairs ORDER BY cnt DESC, subject, teacher LIMIT 20"""
TEACHER_SHARES = _with(_VISITS) + """
SELECT subject, teacher, cnt, sum(cnt) OVER (PARTITION BY subject)::BIGINT AS subject_total,
       cnt / sum(cnt) OVER (PARTITION BY subject) AS share FROM pairs"""
DAILY_VISITS = _with(_VISITS) + """
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, subject, count(*) AS cnt
FROM unique_visits WHERE ok GROUP BY 1, 2"""
SAMPLED_PAIR_COUNTS = _with(_VISITS) + """
SELECT subject, teacher, count(*) AS sampled, count(*) * 10 AS est
FROM unique_visits
WHERE ok AND ('0x' || substr(md5(CAST(visit_id AS VARCHAR)), 1, 8))::UBIGINT % 10 = 0
GROUP BY subject, teacher"""
SUBJECT_TOTALS_AND_TOP = _with(_VISITS) + """
SELECT subject, total, teacher, cnt FROM (
  SELECT subject, teacher, cnt, sum(cnt) OVER (PARTITION BY subject)::BIGINT AS total,
         row_number() OVER (PARTITION BY subject ORDER BY cnt DESC, teacher) AS rn FROM pairs)
WHERE rn = 1"""
VISIT_QUARANTINE = _with(_VISITS) + "SELECT visit_id, ts, url, reason FROM visits WHERE NOT ok"
ALL_VISITS = "SELECT visit_id, ts, url FROM visit_log"

RULES_PARSED = _with(_RULES) + "SELECT rule_id, lo, hi, province, ok FROM rules_parsed"
RULE_REJECTS = _with(_RULES) + """
SELECT rule_id, line, reason FROM rules_parsed WHERE NOT ok
UNION ALL
SELECT rule_id, line, 'repeat' FROM (
  SELECT *, row_number() OVER (PARTITION BY lo, hi, province ORDER BY rule_id) AS n
  FROM rules_parsed WHERE ok) WHERE n > 1"""
RULE_OVERLAPS = _with(_RULES) + """
SELECT a.lo AS lo_a, a.hi AS hi_a, a.province AS province_a,
       b.lo AS lo_b, b.hi AS hi_b, b.province AS province_b,
       greatest(a.lo, b.lo) AS from_n, least(a.hi, b.hi) AS to_n
FROM usable a JOIN usable b
  ON a.lo <= b.hi AND b.lo <= a.hi
 AND (a.lo < b.lo OR (a.lo = b.lo AND (a.hi < b.hi OR (a.hi = b.hi AND a.province < b.province))))"""

ACCESS_PARSED = _with(_ACCESS.split("requests AS")[0].rstrip().rstrip(",")) + """
SELECT req_id, ingest_ts, event_ts, client, ip_num, ip_num IS NOT NULL AS ok FROM access_parsed"""
CLIENT_NUMBERS = _with(_ACCESS.split("requests AS")[0].rstrip().rstrip(",")) + """
SELECT DISTINCT client, ip_num FROM access_parsed WHERE client IS NOT NULL"""
REQUESTS = _with(_RULES, _ACCESS) + """
SELECT req_id, ingest_ts AS first_ingest_ts, line, copies FROM requests"""
RANGE_JOIN = _with(_RULES, _ACCESS) + """
SELECT req_id, ip_num, lo, hi, province FROM matches WHERE province IS NOT NULL"""
RANGE_LOOKUP = _with(_RULES, _ACCESS) + "SELECT req_id, ip_num, province, status FROM located"
PROVINCE_COUNTS_LOOKUP = _with(_RULES, _ACCESS) + """
SELECT province, count(*) AS cnt FROM located WHERE status = 'matched' GROUP BY province"""
PROVINCE_COUNTS_JOIN = _with(_RULES, _ACCESS) + """
SELECT province, count(*) AS cnt FROM matches WHERE province IS NOT NULL GROUP BY province"""
COVERAGE_SUMMARY = _with(_RULES, _ACCESS) + """
SELECT sum(copies)::BIGINT AS rows, count(*) AS requests, (sum(copies) - count(*))::BIGINT AS copies,
       count_if(status = 'malformed') AS malformed, count_if(status = 'unmatched') AS unmatched,
       count_if(status = 'ambiguous') AS ambiguous, count_if(status = 'matched') AS matched,
       (SELECT count(*) FROM usable) AS usable_rules,
       (SELECT count(*) FROM rules_parsed WHERE NOT ok) AS rejected_rules
FROM located JOIN (SELECT req_id, copies FROM requests) USING (req_id)"""
ACCESS_QUARANTINE = _with(_RULES, _ACCESS) + """
SELECT req_id, line, CASE WHEN line IS NULL THEN 'null_line' WHEN len(f) < 2 THEN 'few_fields'
                          ELSE 'bad_address' END AS reason
FROM requests WHERE ip_num IS NULL"""
CLIENTS_PER_PROVINCE = _with(_RULES, _ACCESS) + """
SELECT province, count(DISTINCT ip_num) AS clients, count(*) AS requests
FROM located WHERE status = 'matched' GROUP BY province"""
DAILY_PROVINCE_COUNTS = _with(_RULES, _ACCESS) + """
SELECT CAST(event_ts AS DATE) AS day, province, count(*) AS cnt
FROM located WHERE status = 'matched' AND event_ts IS NOT NULL GROUP BY 1, 2"""
TOP_CLIENTS = _with(_RULES, _ACCESS) + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, ip_num) AS INTEGER) AS pos, ip_num,
       concat_ws('.', ip_num // 16777216, (ip_num // 65536) % 256, (ip_num // 256) % 256, ip_num % 256) AS ip,
       cnt, cnt / (SELECT count(*) FROM requests WHERE ip_num IS NOT NULL) AS share
FROM (SELECT ip_num, count(*) AS cnt FROM requests WHERE ip_num IS NOT NULL GROUP BY ip_num)
ORDER BY cnt DESC, ip_num LIMIT 20"""
SUBJECT_REQUESTS = _with(_RULES, _ACCESS) + """
SELECT split_part(f[3], '.', 1) AS subject, count(*) AS cnt
FROM requests WHERE len(f) >= 3 AND strpos(f[3], '.') > 0 GROUP BY 1"""
PROVINCE_TOP_PAGES = _with(_RULES, _ACCESS) + r"""
SELECT province, rank, subject, teacher, cnt FROM (
  SELECT province, subject, teacher, cnt,
         CAST(row_number() OVER (PARTITION BY province ORDER BY cnt DESC, subject, teacher) AS INTEGER) AS rank
  FROM (SELECT province, split_part(f[3], '.', 1) AS subject,
               regexp_extract(f[4], '^/([^?#]*)', 1) AS teacher, count(*) AS cnt
        FROM located
        WHERE status = 'matched' AND len(f) >= 4 AND strpos(f[3], '.') > 0 AND starts_with(f[4], '/')
        GROUP BY 1, 2, 3))
WHERE rank <= 3"""
UNMATCHED_BLOCKS = _with(_RULES, _ACCESS) + """
SELECT ip_num // 65536 AS block,
       concat_ws('.', ip_num // 16777216, (ip_num // 65536) % 256, 0, 0) AS block_start,
       count(*) AS requests, count(DISTINCT ip_num) AS clients
FROM located WHERE status = 'unmatched' GROUP BY 1, 2"""

TOKENS = _with(_TOKENS) + "SELECT doc_id, line_no, CAST(pos AS INTEGER) AS pos, word FROM tokens"
WORD_COUNTS = _with(_TOKENS) + "SELECT word, cnt FROM words"
WORD_COUNT_LINES = _with(_TOKENS) + "SELECT word, cnt, '(' || word || ',' || cnt::VARCHAR || ')' AS value FROM words"
TOKEN_TOTALS = _with(_TOKENS) + """
SELECT (SELECT count(*) FROM c_lines) AS lines, count(*) AS tokens, count(DISTINCT word) AS words,
       count_if(word = '') AS empty_tokens FROM tokens"""
DOC_WORD_COUNTS = _with(_TOKENS) + "SELECT doc_id, word, count(*) AS cnt FROM tokens GROUP BY 1, 2"
DOC_TOP_WORDS = _with(_TOKENS) + """
SELECT doc_id, rank, word, cnt FROM (
  SELECT doc_id, word, cnt, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY cnt DESC, word) AS INTEGER) AS rank
  FROM (SELECT doc_id, word, count(*) AS cnt FROM tokens GROUP BY 1, 2)) WHERE rank <= 3"""
SOURCE_TOP_WORDS = _with(_TOKENS) + """
SELECT source, rank, word, cnt FROM (
  SELECT source, word, cnt, CAST(row_number() OVER (PARTITION BY source ORDER BY cnt DESC, word) AS INTEGER) AS rank
  FROM (SELECT source, word, count(*) AS cnt FROM tokens GROUP BY 1, 2)) WHERE rank <= 10"""
TOP20_WORDS = _with(_TOKENS) + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS pos, word, cnt
FROM words ORDER BY cnt DESC, word LIMIT 20"""
FORUM_WORD_COUNTS = _with(_TOKENS) + """
SELECT word, count(*) AS cnt FROM tokens WHERE source = 'forum' GROUP BY word"""
TEXT_LINES = "SELECT line AS value FROM corpus_lines WHERE line IS NOT NULL"

PEOPLE_RECORDS = _with(_PEOPLE) + "SELECT line_id, id, name, age, fv FROM people"
PEOPLE_TYPED = _with(_PEOPLE) + "SELECT line_id, id_int AS id, name, age FROM people"
PEOPLE_BY_FV = _with(_PEOPLE) + """
SELECT row_number() OVER (ORDER BY fv, line_id) AS pos, line_id, id, name, age, fv
FROM people WHERE fv IS NOT NULL"""

COUNTRY_NAMES = _with(_CODED) + "SELECT line_id, code, name, payload FROM enriched"
COUNTRY_COUNTS = _with(_CODED) + "SELECT name, count(*) AS cnt FROM enriched GROUP BY name"

GEOMETRIC_MEAN_ALL = _with(_SCORES) + f"SELECT count_if(valid) AS n, {_GM} AS gm FROM scores"
GEOMETRIC_MEAN_BY_CLASS = _with(_SCORES) + f"""
SELECT class_code, count_if(valid) AS n, {_GM} AS gm FROM scores GROUP BY class_code"""

RULE_INTERVALS = _with(_RULES) + """,
edges AS (SELECT lo AS n FROM usable UNION SELECT hi + 1 FROM usable),
stretches AS (SELECT n AS lo, lead(n) OVER (ORDER BY n) - 1 AS hi FROM edges),
judged AS (
  SELECT s.lo, s.hi, CASE WHEN count(DISTINCT province) = 1 THEN 'matched' ELSE 'ambiguous' END AS status,
         CASE WHEN count(DISTINCT province) = 1 THEN min(province) END AS province
  FROM stretches s JOIN usable u ON s.lo BETWEEN u.lo AND u.hi GROUP BY s.lo, s.hi),
marked AS (
  SELECT *, CASE WHEN lag(hi) OVER w + 1 = lo AND lag(status) OVER w = status
                  AND lag(province) OVER w IS NOT DISTINCT FROM province THEN 0 ELSE 1 END AS begins
  FROM judged WINDOW w AS (ORDER BY lo)),
numbered AS (SELECT *, sum(begins) OVER (ORDER BY lo) AS run FROM marked)
SELECT min(lo) AS lo, max(hi) AS hi, status, province FROM numbered GROUP BY run, status, province"""
_DETAILS = r"""
details AS (
  SELECT *, CASE WHEN strpos(f[3], '.') > 0 THEN split_part(f[3], '.', 1) END AS subject,
         CASE WHEN starts_with(f[4], '/') THEN regexp_extract(f[4], '^/([^?#]*)', 1) END AS teacher,
         CASE WHEN regexp_matches(f[7], '^[0-9]{3}\z') THEN CAST(f[7] AS INTEGER) END AS http_status,
         CASE WHEN regexp_matches(f[8], '^[0-9]{1,12}\r?\z') THEN CAST(rtrim(f[8], chr(13)) AS BIGINT) END AS bytes
  FROM requests)
"""
REQUEST_DETAILS = _with(_RULES, _ACCESS, _DETAILS) + """
SELECT req_id, d.event_ts, CAST(d.event_ts AS DATE) AS day, l.ip_num, l.province, l.status AS place_status, subject,
       teacher, nullif(d.f[5], '') AS agent, nullif(nullif(d.f[6], ''), '-') AS referrer, http_status, bytes
FROM details d JOIN located l USING (req_id)"""
CLIENT_SESSIONS = _with(_RULES, _ACCESS) + """,
begun AS (
  SELECT ip_num, event_ts,
         CASE WHEN event_ts - lag(event_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM requests WHERE ip_num IS NOT NULL AND event_ts IS NOT NULL
  WINDOW w AS (PARTITION BY ip_num ORDER BY event_ts)),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY ip_num ORDER BY event_ts) AS session_no FROM begun)
SELECT ip_num, CAST(session_no AS BIGINT) AS session_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts,
       count(*) AS requests
FROM numbered GROUP BY ip_num, session_no"""
PROVINCE_STATUS_CODES = _with(_RULES, _ACCESS, _DETAILS) + """
SELECT l.province, http_status, count(*) AS cnt, count(*) / sum(count(*)) OVER (PARTITION BY l.province) AS share
FROM details JOIN located l USING (req_id) WHERE l.status = 'matched' GROUP BY l.province, http_status"""
SUBJECT_BYTES = _with(_RULES, _ACCESS, _DETAILS) + """
SELECT subject, count(bytes) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM details WHERE subject IS NOT NULL GROUP BY subject"""
SUBJECT_REFERRERS = _with(_RULES, _ACCESS, _DETAILS) + r"""
SELECT subject, CAST(rank AS INTEGER) AS rank, host AS referrer_host, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY cnt DESC, host) AS rank
  FROM (SELECT subject, regexp_extract(f[6], '^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)', 1) AS host,
               count(*) AS cnt
        FROM details WHERE subject IS NOT NULL GROUP BY 1, 2)
  WHERE host <> '') WHERE rank <= 3"""
CRAWLER_SHARES = _with(_RULES, _ACCESS) + """
SELECT CAST(event_ts AS DATE) AS day, count(*) AS requests,
       count_if(regexp_matches(lower(f[5]), 'bot|crawler|spider')) AS crawler_requests,
       count_if(regexp_matches(lower(f[5]), 'bot|crawler|spider')) / count(*) AS share
FROM requests WHERE event_ts IS NOT NULL GROUP BY 1"""
PAGE_COMPARISON = _with(_VISITS, _RULES, _ACCESS, _DETAILS) + """,
pages AS (
  SELECT subject, teacher, count(*) AS requests FROM details
  WHERE subject IS NOT NULL AND teacher IS NOT NULL GROUP BY subject, teacher)
SELECT subject, teacher, coalesce(cnt, 0) AS visits, coalesce(requests, 0) AS requests,
       coalesce(cnt, 0) - coalesce(requests, 0) AS diff
FROM pairs FULL JOIN pages USING (subject, teacher)"""
DAILY_RANKS = _with(_VISITS) + """,
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, subject ORDER BY cnt DESC, teacher) AS INTEGER) AS rank
  FROM (SELECT CAST(ts AS DATE) AS day, subject, teacher, count(*) AS cnt FROM unique_visits WHERE ok GROUP BY 1, 2, 3))
SELECT a.day, a.subject, a.teacher, a.cnt, a.rank, b.rank AS prev_rank, b.rank - a.rank AS move
FROM ranked a LEFT JOIN ranked b ON a.subject = b.subject AND a.teacher = b.teacher AND b.day + 1 = a.day"""
WORD_WEIGHTS = _with(_TOKENS) + """,
counted AS (SELECT doc_id, word, count(*) AS cnt FROM tokens GROUP BY doc_id, word)
SELECT doc_id, word, cnt, count(*) OVER (PARTITION BY word) AS docs,
       cnt * ln((SELECT count(DISTINCT doc_id) FROM tokens) / count(*) OVER (PARTITION BY word)) AS weight
FROM counted"""


# Query name -> the reference SQL stating its result.
REFERENCE_SQL = {
    "parse_urls": URL_PARTS,
    "pair_counts": PAIR_COUNTS,
    "stream_pair_counts": PAIR_COUNTS,
    "pair_counts_table_roundtrip": PAIR_COUNTS,
    "top3_teachers_per_subject": TOP3_TEACHERS,
    "top2_teachers_listed_subjects": TOP2_LISTED_TEACHERS,
    "distinct_subjects": SUBJECTS,
    "top20_pairs": TOP20_PAIRS,
    "teacher_share_of_subject": TEACHER_SHARES,
    "daily_visits_per_subject": DAILY_VISITS,
    "skew_sample_pair_counts": SAMPLED_PAIR_COUNTS,
    "pair_counts_reuse": SUBJECT_TOTALS_AND_TOP,
    "visit_log_quarantine": VISIT_QUARANTINE,
    "parquet_folder_view": ALL_VISITS,
    "parse_ip_rules": RULES_PARSED,
    "ip_rule_validation": RULE_REJECTS,
    "ip_rule_overlaps": RULE_OVERLAPS,
    "parse_access_log": ACCESS_PARSED,
    "ipv4_to_long": CLIENT_NUMBERS,
    "access_log_dedup": REQUESTS,
    "range_join_requests": RANGE_JOIN,
    "range_lookup_requests": RANGE_LOOKUP,
    "province_requests_lookup": PROVINCE_COUNTS_LOOKUP,
    "stream_requests_per_province": PROVINCE_COUNTS_LOOKUP,
    "province_requests_sql_join": PROVINCE_COUNTS_JOIN,
    "province_coverage_summary": COVERAGE_SUMMARY,
    "access_log_quarantine": ACCESS_QUARANTINE,
    "distinct_clients_per_province": CLIENTS_PER_PROVINCE,
    "daily_requests_per_province": DAILY_PROVINCE_COUNTS,
    "top_client_ips": TOP_CLIENTS,
    "requests_per_subject": SUBJECT_REQUESTS,
    "top_teachers_per_province": PROVINCE_TOP_PAGES,
    "unmatched_blocks": UNMATCHED_BLOCKS,
    "stream_word_count": WORD_COUNTS,
    "country_name_enrichment": COUNTRY_NAMES,
    "records_per_country": COUNTRY_COUNTS,
    "province_atoms": RULE_INTERVALS,
    "requests_table_by_day": REQUEST_DETAILS,
    "client_sessions": CLIENT_SESSIONS,
    "status_codes_per_province": PROVINCE_STATUS_CODES,
    "bytes_per_subject": SUBJECT_BYTES,
    "top_referrers_per_subject": SUBJECT_REFERRERS,
    "user_agent_crawler_share": CRAWLER_SHARES,
    "visits_requests_reconciliation": PAGE_COMPARISON,
    "teacher_rank_changes": DAILY_RANKS,
}
