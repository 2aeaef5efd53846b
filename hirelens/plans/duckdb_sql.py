"""The jobs restated as DuckDB SQL over the landed tables.

Each constant is one self-contained query over views named ``raw_postings``,
``result_pages``, ``search_runs`` and ``skill_terms``.  They are an
independent statement of what the Spark jobs return and are used to check
them; they are not how the jobs run.

Dialect notes: DuckDB's regex engine has no look-behind, so the term boundary
is written with consuming groups; ``regexp_replace`` needs the ``'g'`` flag to
replace every match; ``\\s`` is spelled out as Java's six white-space
characters.
"""

from __future__ import annotations

WS = r"[ \t\n\x0B\f\r]"

# Records of finished (run, query) batches, one row per (batch_name, page, pos).
KEPT_RECORDS_CTE = f"""
per_page AS (
    SELECT fetched_at, query, page, max(n_results) AS n_results,
           bool_or(error IS NOT NULL) AS failed
    FROM result_pages GROUP BY fetched_at, query, page
),
caps AS (
    SELECT fetched_at, query, min(max_pages) AS max_pages FROM search_runs GROUP BY fetched_at, query
),
per_query AS (
    SELECT p.fetched_at, p.query,
           min(CASE WHEN p.n_results < 40 THEN p.page END) AS short_page,
           max(p.page) AS max_page
    FROM per_page p GROUP BY p.fetched_at, p.query
),
stops AS (
    SELECT q.fetched_at, q.query,
           coalesce(CASE WHEN c.max_pages IS NULL THEN q.short_page
                         WHEN q.short_page IS NULL THEN greatest(c.max_pages, 1) - 1
                         ELSE least(q.short_page, greatest(c.max_pages, 1) - 1) END,
                    q.max_page) AS last_page
    FROM per_query q LEFT JOIN caps c ON c.fetched_at = q.fetched_at AND c.query = q.query
),
finished AS (
    SELECT s.fetched_at, s.query, s.last_page
    FROM stops s JOIN per_page p ON p.fetched_at = s.fetched_at AND p.query = s.query
    WHERE p.page BETWEEN 0 AND s.last_page
    GROUP BY s.fetched_at, s.query, s.last_page
    HAVING count(*) = s.last_page + 1 AND NOT bool_or(p.failed)
),
kept AS (
    SELECT DISTINCT ON (r.batch_name, r.page, r.pos) r.*
    FROM raw_postings r JOIN finished f ON f.fetched_at = r.fetched_at AND f.query = r.query
    WHERE r.page <= f.last_page
    ORDER BY r.batch_name, r.page, r.pos
)"""


def _salary(expr: str) -> str:
    t = f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


def _date(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
            f"(T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\\.[0-9]+)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?)?') "
            f"THEN CAST(try_strptime(substr({expr}, 1, 10), '%Y-%m-%d') AS DATE) END")


def _list(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL THEN NULL "
            f"WHEN json_valid({expr}) AND json_type({expr}) = 'ARRAY' "
            f"THEN from_json({expr}, '[\"VARCHAR\"]') ELSE [{expr}] END")


# The clean jobs table: the first kept record of each id, converted.
JOBS_CTE = KEPT_RECORDS_CTE + f""",
ranked AS (
    SELECT k.*, row_number() OVER (PARTITION BY k.id
                                   ORDER BY k.fetched_at, k.query, k.page, k.pos) AS rn
    FROM kept k
),
jobs AS (
    SELECT id,
           job_information.title AS title,
           job_information.job_title_raw AS title_raw,
           v5_processed_job_data.core_job_title AS core_job_title,
           v5_processed_job_data.technical_tools AS technical_tools,
           v5_processed_job_data.seniority_level AS seniority_level,
           v5_processed_job_data.role_type AS role_type,
           v5_processed_job_data.job_category AS job_category,
           {_list('v5_processed_job_data.commitment')} AS commitment,
           v5_processed_job_data.workplace_type AS workplace_type,
           v5_processed_job_data.workplace_countries AS workplace_countries,
           {_list('v5_processed_job_data.workplace_cities')} AS workplace_cities,
           v5_processed_job_data.formatted_workplace_location AS location,
           {_salary('v5_processed_job_data.yearly_min_compensation')} AS salary_min,
           {_salary('v5_processed_job_data.yearly_max_compensation')} AS salary_max,
           v5_processed_job_data.listed_compensation_currency AS salary_currency,
           v5_processed_job_data.visa_sponsorship AS visa_sponsorship,
           enriched_company_data.name AS company_name,
           enriched_company_data.hq_country AS company_hq_country,
           {_list('enriched_company_data.industries')} AS company_industries,
           enriched_company_data.nb_employees AS company_size,
           apply_url, source,
           {_date('v5_processed_job_data.estimated_publish_date')} AS posted_date,
           DATE '2026-07-01' AS ingestion_date,
           trim(regexp_replace(regexp_replace(job_information.description, '<[^>]+>', ' ', 'g'),
                               '{WS}{{2,}}', ' ', 'g'), ' ') AS description
    FROM ranked WHERE rn = 1
)"""

# Default taxonomy terms matched against each posting's joined tools.
JOB_SKILLS_CTE = JOBS_CTE + f""",
terms AS (
    SELECT min(ordinal) AS ordinal, skill, arg_min(category, ordinal) AS category
    FROM (SELECT ordinal, lower(regexp_replace(term, '^{WS}+|{WS}+$', '', 'g')) AS skill, category
          FROM skill_terms WHERE taxonomy = 'default')
    WHERE skill <> '' GROUP BY skill
),
job_skills AS (
    SELECT j.id, j.title, j.posted_date, j.workplace_type, j.salary_min, j.salary_max,
           t.skill, t.category AS skill_category, t.ordinal
    FROM jobs j JOIN terms t
      ON regexp_matches(lower(coalesce(array_to_string(list_filter(j.technical_tools, lambda x: x IS NOT NULL), ' | '), '')),
                        '(^|[^a-z0-9])' || regexp_escape(t.skill) || '($|[^a-z0-9])')
)"""

ASSEMBLE_RESULT_PAGES = "WITH " + KEPT_RECORDS_CTE + """
SELECT batch_name, fetched_at, query, page, pos, id FROM kept"""

DEDUP_POSTINGS = "WITH " + KEPT_RECORDS_CTE + """
SELECT id, arg_min(batch_name, (fetched_at, query, page, pos)) AS batch_name,
       arg_min(page, (fetched_at, query, page, pos)) AS page,
       arg_min(pos, (fetched_at, query, page, pos)) AS pos,
       count(*) AS n_copies
FROM kept GROUP BY id"""

PUBLISH_JOBS = "WITH " + JOBS_CTE + """
SELECT * FROM jobs"""

COUNT_JOBS = "WITH " + JOBS_CTE + """
SELECT count(*) AS n_jobs FROM jobs"""

PUBLISH_JOB_SKILLS = "WITH " + JOB_SKILLS_CTE + """
SELECT id, title, posted_date, workplace_type, salary_min, salary_max, skill, skill_category
FROM job_skills"""

COUNT_BY_SKILL = "WITH " + JOB_SKILLS_CTE + """
SELECT skill, count(*) AS count FROM job_skills GROUP BY skill"""

TOP_SKILLS = COUNT_BY_SKILL + """
ORDER BY count DESC, skill LIMIT 20"""

COVERAGE_TOOLS = "WITH " + KEPT_RECORDS_CTE + """
SELECT count(*) FILTER (WHERE len(v5_processed_job_data.technical_tools) > 0) AS populated,
       count(*) AS total,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE len(v5_processed_job_data.technical_tools) > 0))
            / count(*) END AS share
FROM kept"""

COVERAGE_SALARY = "WITH " + KEPT_RECORDS_CTE + f""",
s AS (SELECT {_salary('v5_processed_job_data.yearly_max_compensation')} AS v FROM kept)
SELECT count(*) FILTER (WHERE v <> 0) AS populated, count(*) AS total,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE v <> 0)) / count(*) END AS share
FROM s"""

COVERAGE_COUNTRY = "WITH " + KEPT_RECORDS_CTE + """
SELECT count(*) FILTER (WHERE list_contains(v5_processed_job_data.workplace_countries, 'NL')) AS populated,
       count(*) AS total,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE list_contains(v5_processed_job_data.workplace_countries, 'NL')))
            / count(*) END AS share
FROM kept"""

AUDIT_RUN_VOLUME = "WITH " + KEPT_RECORDS_CTE + """
SELECT r.fetched_at, coalesce(t.total, 0) AS total, coalesce(t.total, 0) < 500 AS below_target
FROM (SELECT DISTINCT fetched_at FROM search_runs) r
LEFT JOIN (SELECT fetched_at, count(*) AS total FROM kept GROUP BY fetched_at) t USING (fetched_at)"""

DUPLICATE_RECORDS = """
SELECT batch_name, page, pos, count(*) AS n_rows FROM raw_postings
GROUP BY batch_name, page, pos HAVING count(*) > 1"""

LATE_BATCH_REPORT = """
SELECT batch_name,
       CAST(strptime(min(fetched_at) || '+0000', '%Y%m%d_%H%M%S%z') AS TIMESTAMPTZ) AS run_time,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       (epoch_us(max(landed_at)) - epoch_us(CAST(strptime(min(fetched_at) || '+0000', '%Y%m%d_%H%M%S%z') AS TIMESTAMPTZ)))
           / 3.6e9 AS delay_hours,
       count(*) AS n_rows
FROM raw_postings GROUP BY batch_name"""

POSTING_LIFETIME = "WITH " + KEPT_RECORDS_CTE + """
SELECT id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT fetched_at) AS n_runs, count(DISTINCT query) AS n_queries,
       CAST(datediff('day', CAST(strptime(substr(min(fetched_at), 1, 8), '%Y%m%d') AS DATE),
                     CAST(strptime(substr(max(fetched_at), 1, 8), '%Y%m%d') AS DATE)) AS INTEGER) AS days_listed
FROM kept WHERE id IS NOT NULL GROUP BY id"""

DAILY_FIRST_SEEN = "WITH " + KEPT_RECORDS_CTE + """
SELECT CAST(strptime(substr(first_seen, 1, 8), '%Y%m%d') AS DATE) AS day, count(*) AS n_new
FROM (SELECT id, min(fetched_at) AS first_seen FROM kept WHERE id IS NOT NULL GROUP BY id)
GROUP BY day"""

PREVIEW_JOBS = "WITH " + JOBS_CTE + """
SELECT id, title, posted_date, workplace_type, salary_min, salary_max
FROM jobs ORDER BY id NULLS FIRST LIMIT 5"""

JOBS_IN_COUNTRY = "WITH " + JOBS_CTE + """
SELECT id, title FROM jobs WHERE list_contains(workplace_countries, 'NL')"""

JOBS_WITH_SALARY = "WITH " + JOBS_CTE + """
SELECT id, salary_min, salary_max, salary_currency FROM jobs WHERE salary_max IS NOT NULL"""

RECENT_JOBS = "WITH " + JOBS_CTE + """
SELECT id, posted_date FROM jobs
WHERE posted_date BETWEEN DATE '2026-07-01' - INTERVAL 121 DAY AND DATE '2026-07-01'"""

JOBS_BY_WORKPLACE_TYPE = "WITH " + JOBS_CTE + """
SELECT id, workplace_type FROM jobs WHERE workplace_type IN ('Remote', 'Hybrid', 'Onsite')"""

JOBS_BY_COMMITMENT = "WITH " + JOBS_CTE + """
SELECT id FROM jobs
WHERE len(list_intersect(commitment, ['Full Time', 'Part Time', 'Contract', 'Internship'])) > 0"""

KEYWORD_SEARCH_HITS = "WITH " + JOBS_CTE + """
SELECT k.keyword, j.id
FROM jobs j JOIN (SELECT unnest(['data analyst', 'business analyst', 'python developer']) AS keyword) k
  ON strpos(lower(j.title), k.keyword) > 0"""

TITLE_COUNTS = "WITH " + JOBS_CTE + """
SELECT core_job_title, seniority_level, count(*) AS n_postings FROM jobs
GROUP BY core_job_title, seniority_level"""

SALARY_BY_SENIORITY = "WITH " + JOBS_CTE + """
SELECT seniority_level, salary_currency, count(*) AS n,
       avg(salary_min) AS mean_salary_min, avg(salary_max) AS mean_salary_max
FROM jobs WHERE salary_max > 0 GROUP BY seniority_level, salary_currency"""

TOP_EMPLOYERS = "WITH " + JOBS_CTE + f""",
keyed AS (SELECT lower(regexp_replace(regexp_replace(company_name, '^{WS}+|{WS}+$', '', 'g'),
                                      '{WS}+', ' ', 'g')) AS company_key FROM jobs)
SELECT company_key, count(*) AS n_postings FROM keyed
WHERE company_key IS NOT NULL AND company_key <> ''
GROUP BY company_key ORDER BY n_postings DESC, company_key LIMIT 20"""

SKILLS_BY_WORKPLACE_TYPE = "WITH " + JOB_SKILLS_CTE + """
SELECT workplace_type, skill, count(*) AS n_postings FROM job_skills GROUP BY workplace_type, skill"""

SKILL_DEMAND_BY_MONTH = "WITH " + JOB_SKILLS_CTE + """
SELECT CAST(date_trunc('month', posted_date) AS DATE) AS month, skill, count(*) AS n_postings
FROM job_skills GROUP BY month, skill"""

MATCH_TOOL_SKILLS = "WITH " + JOB_SKILLS_CTE + """
SELECT j.id, coalesce(list(s.skill ORDER BY s.ordinal) FILTER (WHERE s.skill IS NOT NULL), []) AS matched_skills
FROM jobs j LEFT JOIN job_skills s ON s.id IS NOT DISTINCT FROM j.id
GROUP BY j.id"""

SKILL_TAXONOMY = f"""
SELECT min(ordinal) AS ordinal, skill, arg_min(category, ordinal) AS category
FROM (SELECT ordinal, lower(regexp_replace(term, '^{WS}+|{WS}+$', '', 'g')) AS skill, category
      FROM skill_terms WHERE taxonomy = 'default')
WHERE skill <> '' GROUP BY skill"""

PAGE_ERROR_REPORT = """
WITH per_page AS (
    SELECT fetched_at, query, page, max(n_results) AS n_results,
           bool_or(error IS NOT NULL) AS failed,
           arg_min(error, (requested_at, error)) FILTER (WHERE error IS NOT NULL) AS err
    FROM result_pages GROUP BY fetched_at, query, page
),
caps AS (SELECT fetched_at, query, min(max_pages) AS max_pages FROM search_runs GROUP BY fetched_at, query),
per_query AS (
    SELECT fetched_at, query,
           min(CASE WHEN n_results < 40 THEN page END) AS short_page, max(page) AS max_page,
           count(*) AS n_pages, count(*) FILTER (WHERE failed) AS error_pages,
           arg_min(err, page) FILTER (WHERE failed) AS first_error
    FROM per_page GROUP BY fetched_at, query
),
stops AS (
    SELECT q.*, CASE WHEN c.max_pages IS NULL THEN q.short_page
                     WHEN q.short_page IS NULL THEN greatest(c.max_pages, 1) - 1
                     ELSE least(q.short_page, greatest(c.max_pages, 1) - 1) END AS stop_page
    FROM per_query q LEFT JOIN caps c USING (fetched_at, query)
),
checked AS (
    SELECT s.fetched_at, s.query,
           count(*) FILTER (WHERE p.page BETWEEN 0 AND coalesce(s.stop_page, s.max_page))
               <> coalesce(s.stop_page, s.max_page) + 1
           OR coalesce(bool_or(p.failed) FILTER (WHERE p.page BETWEEN 0 AND coalesce(s.stop_page, s.max_page)), false)
               AS failed
    FROM stops s JOIN per_page p USING (fetched_at, query)
    GROUP BY s.fetched_at, s.query, s.stop_page, s.max_page
)
SELECT r.fetched_at, r.query, coalesce(s.n_pages, 0) AS n_pages, coalesce(s.error_pages, 0) AS error_pages,
       coalesce(c.failed, false) AS failed,
       CASE WHEN coalesce(c.failed, false) THEN NULL ELSE s.stop_page END AS stop_page,
       s.first_error
FROM (SELECT DISTINCT fetched_at, query FROM search_runs) r
LEFT JOIN stops s USING (fetched_at, query)
LEFT JOIN checked c USING (fetched_at, query)"""

def _bad_number(expr: str) -> str:
    t = f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"
    return (f"({expr} IS NOT NULL AND NOT regexp_full_match({t}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))")


def _bad_date(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {_date(expr)} IS NULL)"


FLATTEN_POSTINGS = "WITH " + KEPT_RECORDS_CTE + """
SELECT batch_name, page, pos, id,
       job_information.title AS title, job_information.job_title_raw AS title_raw,
       job_information.description AS description_html,
       v5_processed_job_data.core_job_title AS core_job_title,
       v5_processed_job_data.technical_tools AS technical_tools,
       v5_processed_job_data.seniority_level AS seniority_level,
       v5_processed_job_data.role_type AS role_type,
       v5_processed_job_data.job_category AS job_category,
       v5_processed_job_data.commitment AS commitment,
       v5_processed_job_data.workplace_type AS workplace_type,
       v5_processed_job_data.workplace_countries AS workplace_countries,
       v5_processed_job_data.workplace_cities AS workplace_cities,
       v5_processed_job_data.formatted_workplace_location AS location,
       v5_processed_job_data.yearly_min_compensation AS salary_min,
       v5_processed_job_data.yearly_max_compensation AS salary_max,
       v5_processed_job_data.listed_compensation_currency AS salary_currency,
       v5_processed_job_data.estimated_publish_date AS posted_date_raw,
       v5_processed_job_data.visa_sponsorship AS visa_sponsorship,
       enriched_company_data.name AS company_name,
       enriched_company_data.hq_country AS company_hq_country,
       enriched_company_data.industries AS company_industries,
       enriched_company_data.nb_employees AS company_size,
       apply_url, source
FROM kept"""

VALIDATE_RAW_POSTINGS = f"""
WITH r AS (SELECT DISTINCT ON (batch_name, page, pos) * FROM raw_postings ORDER BY batch_name, page, pos),
p AS (
    SELECT batch_name, page, pos, id, 'null_id' AS problem, CAST(NULL AS VARCHAR) AS raw_value FROM r WHERE id IS NULL
    UNION ALL
    SELECT batch_name, page, pos, id, 'missing_title', NULL FROM r
    WHERE job_information.title IS NULL
       OR regexp_replace(job_information.title, '^{WS}+|{WS}+$', '', 'g') = ''
    UNION ALL
    SELECT batch_name, page, pos, id, 'bad_posted_date', v5_processed_job_data.estimated_publish_date FROM r
    WHERE {_bad_date('v5_processed_job_data.estimated_publish_date')}
    UNION ALL
    SELECT batch_name, page, pos, id, 'bad_salary_min', v5_processed_job_data.yearly_min_compensation FROM r
    WHERE {_bad_number('v5_processed_job_data.yearly_min_compensation')}
    UNION ALL
    SELECT batch_name, page, pos, id, 'bad_salary_max', v5_processed_job_data.yearly_max_compensation FROM r
    WHERE {_bad_number('v5_processed_job_data.yearly_max_compensation')}
    UNION ALL
    SELECT batch_name, page, pos, id, 'salary_min_above_max', v5_processed_job_data.yearly_min_compensation FROM r
    WHERE {_salary('v5_processed_job_data.yearly_min_compensation')} > {_salary('v5_processed_job_data.yearly_max_compensation')}
)
SELECT * FROM p"""

SOURCE_QUALITY_REPORT = "WITH " + KEPT_RECORDS_CTE + f"""
SELECT source, count(*) AS n_records,
       count(*) FILTER (WHERE len(v5_processed_job_data.technical_tools) > 0) AS with_tools,
       count(*) FILTER (WHERE {_salary('v5_processed_job_data.yearly_max_compensation')} <> 0) AS with_salary,
       count(*) FILTER (WHERE {_bad_date('v5_processed_job_data.estimated_publish_date')}) AS bad_date,
       count(*) FILTER (WHERE {_bad_number('v5_processed_job_data.yearly_min_compensation')}
                           OR {_bad_number('v5_processed_job_data.yearly_max_compensation')}) AS bad_salary,
       count(*) FILTER (WHERE enriched_company_data IS NULL) AS null_company
FROM kept GROUP BY source"""

LATEST_JOB_SNAPSHOT = PUBLISH_JOBS.replace(
    "ORDER BY k.fetched_at, k.query, k.page, k.pos", "ORDER BY k.fetched_at DESC, k.query DESC, k.page DESC, k.pos DESC")

SKILL_CATEGORY_COUNTS = "WITH " + JOB_SKILLS_CTE + """
SELECT skill_category, count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS n_postings,
       count(*) AS n_pairs
FROM job_skills GROUP BY skill_category"""

SALARY_RANGE_BY_COUNTRY = "WITH " + JOBS_CTE + """,
c AS (SELECT DISTINCT j.id, j.salary_currency, j.salary_min, j.salary_max, u.country
      FROM jobs j, unnest(j.workplace_countries) AS u(country)
      WHERE j.salary_max > 0 AND u.country IS NOT NULL)
SELECT country, salary_currency, count(*) AS n, avg(salary_min) AS mean_salary_min,
       avg(salary_max) AS mean_salary_max,
       count(*) FILTER (WHERE salary_min > salary_max) AS n_min_above_max
FROM c GROUP BY country, salary_currency"""

VISA_SPONSORSHIP_BY_COUNTRY = "WITH " + JOBS_CTE + """,
c AS (SELECT DISTINCT j.id, j.visa_sponsorship, u.country
      FROM jobs j, unnest(j.workplace_countries) AS u(country) WHERE u.country IS NOT NULL)
SELECT country, count(*) AS n_postings, count(visa_sponsorship) AS n_known,
       count(*) FILTER (WHERE visa_sponsorship) AS n_sponsored,
       CASE WHEN count(visa_sponsorship) > 0
            THEN (count(*) FILTER (WHERE visa_sponsorship)) / count(visa_sponsorship) END AS share
FROM c GROUP BY country"""

REMOTE_SHARE_BY_WEEK = "WITH " + JOBS_CTE + """
SELECT CAST(date_trunc('week', posted_date) AS DATE) AS week, count(*) AS n_postings,
       count(*) FILTER (WHERE lower(workplace_type) = 'remote') AS n_remote,
       (count(*) FILTER (WHERE lower(workplace_type) = 'remote')) / count(*) AS share
FROM jobs WHERE posted_date IS NOT NULL GROUP BY week"""

SKILL_COOCCURRENCE = "WITH " + JOB_SKILLS_CTE + """
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n_postings
FROM job_skills a JOIN job_skills b ON a.id IS NOT DISTINCT FROM b.id AND a.skill < b.skill
GROUP BY a.skill, b.skill"""

RISING_SKILLS = "WITH " + JOB_SKILLS_CTE + """
SELECT skill,
       count(*) FILTER (WHERE posted_date BETWEEN DATE '2026-07-01' - INTERVAL 27 DAY AND DATE '2026-07-01') AS recent,
       count(*) FILTER (WHERE posted_date BETWEEN DATE '2026-07-01' - INTERVAL 55 DAY
                                              AND DATE '2026-07-01' - INTERVAL 28 DAY) AS previous,
       CASE WHEN previous > 0 THEN (recent - previous) / previous END AS growth
FROM job_skills GROUP BY skill HAVING recent + previous > 0"""

SKILL_SALARY_STATS = "WITH " + JOB_SKILLS_CTE + """
SELECT s.skill, j.salary_currency, count(*) AS n, avg(j.salary_max) AS mean_salary_max,
       median(j.salary_max) AS median_salary_max, min(j.salary_max) AS min_salary_max,
       max(j.salary_max) AS max_salary_max
FROM job_skills s JOIN jobs j ON s.id IS NOT DISTINCT FROM j.id
WHERE j.salary_max > 0 GROUP BY s.skill, j.salary_currency"""

CONFLICTING_DUPLICATES = "WITH " + KEPT_RECORDS_CTE + """
SELECT id, count(*) AS n_records,
       count(DISTINCT job_information.title) + max(CASE WHEN job_information.title IS NULL THEN 1 ELSE 0 END) AS n_titles,
       count(DISTINCT job_information.description)
           + max(CASE WHEN job_information.description IS NULL THEN 1 ELSE 0 END) AS n_descriptions,
       count(DISTINCT v5_processed_job_data.yearly_max_compensation)
           + max(CASE WHEN v5_processed_job_data.yearly_max_compensation IS NULL THEN 1 ELSE 0 END) AS n_salary_max
FROM kept WHERE id IS NOT NULL GROUP BY id
HAVING n_titles > 1 OR n_descriptions > 1 OR n_salary_max > 1"""

TAG_WITH_EXTENDED_TAXONOMY = "WITH " + JOB_SKILLS_CTE.replace("taxonomy = 'default'", "taxonomy = 'extended'") + """
SELECT id, skill, skill_category FROM job_skills"""


# Query name -> SQL, for the queries with a DuckDB statement.
BY_QUERY = {
    "assemble_result_pages": ASSEMBLE_RESULT_PAGES,
    "dedup_postings": DEDUP_POSTINGS,
    "publish_jobs": PUBLISH_JOBS,
    "count_jobs": COUNT_JOBS,
    "publish_job_skills": PUBLISH_JOB_SKILLS,
    "count_by_skill": COUNT_BY_SKILL,
    "top_skills": TOP_SKILLS,
    "refresh_skill_report": TOP_SKILLS,
    "coverage_tools": COVERAGE_TOOLS,
    "coverage_salary": COVERAGE_SALARY,
    "coverage_country": COVERAGE_COUNTRY,
    "audit_run_volume": AUDIT_RUN_VOLUME,
    "duplicate_records": DUPLICATE_RECORDS,
    "late_batch_report": LATE_BATCH_REPORT,
    "posting_lifetime": POSTING_LIFETIME,
    "daily_first_seen": DAILY_FIRST_SEEN,
    "preview_jobs": PREVIEW_JOBS,
    "jobs_in_country": JOBS_IN_COUNTRY,
    "jobs_with_salary": JOBS_WITH_SALARY,
    "recent_jobs": RECENT_JOBS,
    "jobs_by_workplace_type": JOBS_BY_WORKPLACE_TYPE,
    "jobs_by_commitment": JOBS_BY_COMMITMENT,
    "keyword_search_hits": KEYWORD_SEARCH_HITS,
    "title_counts": TITLE_COUNTS,
    "salary_by_seniority": SALARY_BY_SENIORITY,
    "top_employers": TOP_EMPLOYERS,
    "skills_by_workplace_type": SKILLS_BY_WORKPLACE_TYPE,
    "skill_demand_by_month": SKILL_DEMAND_BY_MONTH,
    "match_tool_skills": MATCH_TOOL_SKILLS,
    "skill_taxonomy": SKILL_TAXONOMY,
    "page_error_report": PAGE_ERROR_REPORT,
    "flatten_postings": FLATTEN_POSTINGS,
    "validate_raw_postings": VALIDATE_RAW_POSTINGS,
    "source_quality_report": SOURCE_QUALITY_REPORT,
    "latest_job_snapshot": LATEST_JOB_SNAPSHOT,
    "skill_category_counts": SKILL_CATEGORY_COUNTS,
    "salary_range_by_country": SALARY_RANGE_BY_COUNTRY,
    "visa_sponsorship_by_country": VISA_SPONSORSHIP_BY_COUNTRY,
    "remote_share_by_week": REMOTE_SHARE_BY_WEEK,
    "skill_cooccurrence": SKILL_COOCCURRENCE,
    "rising_skills": RISING_SKILLS,
    "skill_salary_stats": SKILL_SALARY_STATS,
    "conflicting_duplicates": CONFLICTING_DUPLICATES,
    "tag_with_extended_taxonomy": TAG_WITH_EXTENDED_TAXONOMY,
}
