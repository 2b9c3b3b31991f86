"""Shared pieces of the DuckDB SQL that states what several jobs return.

The SQL constants beside each job describe its result over the warehouse
tables registered as views under their own names; tests run them in DuckDB
and compare with the Spark job.  The pieces here are the definitions most of
them share: current findings, critical vulnerabilities, IPv4 parsing and the
network assigned to each site target.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-07-01 00:00:00'"

CURRENT = """
SELECT DISTINCT f.asset_id, f.vulnerability_id, f.scan_id
FROM fact_asset_scan_vulnerability_finding f
JOIN fact_asset a ON a.asset_id = f.asset_id AND f.scan_id = a.last_scan_id
"""

CRITICAL = """
SELECT vulnerability_id, title, severity, riskscore
FROM dim_vulnerability
WHERE severity = 'Critical' OR riskscore > 650
"""

SINGLE_RE = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"
RANGE_RE = r"^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+-[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$"


def ip_value(text: str) -> str:
    """SQL for the numeric value of dotted IPv4 text, NULL unless every octet is 0 to 255."""
    octets = [f"TRY_CAST(split_part({text}, '.', {i}) AS BIGINT)" for i in range(1, 5)]
    ok = " AND ".join(f"{o} <= 255" for o in octets)
    value = f"{octets[0]} * 16777216 + {octets[1]} * 65536 + {octets[2]} * 256 + {octets[3]}"
    return f"(CASE WHEN regexp_matches({text}, '{SINGLE_RE}') AND {ok} THEN {value} END)"


def dotted(value: str) -> str:
    return " || '.' || ".join(f"CAST(({value} >> {s}) & 255 AS VARCHAR)" for s in (24, 16, 8, 0))


TARGET_NETWORKS = f"""
WITH t AS (
  SELECT site_id, target, included, regexp_matches(target, '{RANGE_RE}') AS is_range
  FROM dim_site_target WHERE type = 'ip'
), b AS (
  SELECT site_id, target, included, is_range,
         CASE WHEN is_range THEN {ip_value("split_part(target, '-', 1)")} ELSE {ip_value("target")} END AS lo,
         CASE WHEN is_range THEN {ip_value("split_part(target, '-', 2)")} ELSE {ip_value("target")} END AS hi
  FROM t
), v AS (
  SELECT *, CASE WHEN is_range THEN (CASE WHEN hi = lo THEN 0 ELSE CAST(floor(log2(hi - lo)) AS INTEGER) + 1 END) END AS host_bits
  FROM b WHERE lo IS NOT NULL AND hi IS NOT NULL AND hi >= lo
), n AS (
  SELECT *, CASE WHEN is_range THEN (lo >> host_bits) << host_bits ELSE lo END AS network_int FROM v
)
SELECT site_id, target, included,
       CASE WHEN is_range THEN 'range' ELSE 'single' END AS kind,
       lo, hi, CAST(host_bits AS INTEGER) AS host_bits, CAST(32 - host_bits AS INTEGER) AS mask_bits, network_int,
       CASE WHEN is_range THEN {dotted("network_int")} || '/' || CAST(32 - host_bits AS VARCHAR) ELSE target END AS network
FROM n
"""


def scoped(sites: str) -> str:
    return f"({sites} IS NOT NULL AND NOT regexp_matches({sites}, '^(SERVICE|UNKNOWNS|TEST)', 'i'))"


def scope(sites: str) -> str:
    return f"(CASE WHEN regexp_matches({sites}, 'External|Outside PFW', 'i') THEN 'External' ELSE 'Internal' END)"


def strip_prefix(text: str, prefix: str) -> str:
    return f"(CASE WHEN starts_with({text}, '{prefix}') THEN substr({text}, {len(prefix) + 1}) ELSE {text} END)"


def fractional_days(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 86400000000.0)"


ASSET_CONTEXT = f"""
SELECT d.asset_id, d.ip_address, d.host_name, d.system AS operating_system, d.sites,
       {scope("d.sites")} AS scope, m.asset_group_id,
       regexp_replace(g.name, '^DEPT DAG - |\\(Internal\\)|\\(External\\)', '', 'g') AS asset_group,
       nullif(fa.aggregated_credential_status_description, 'N/A') AS credential_status,
       fa.scan_finished,
       CAST(round({fractional_days("fa.scan_finished", AS_OF)}) AS BIGINT) AS scan_age
FROM dim_asset d
JOIN fact_asset fa ON fa.asset_id = d.asset_id
JOIN dim_asset_group_asset m ON m.asset_id = d.asset_id
JOIN dim_asset_group g ON g.asset_group_id = m.asset_group_id
WHERE {scoped("d.sites")} AND regexp_matches(g.name, '^DEPT DAG|Orphans', 'i')
"""

VULNERABILITY_CATEGORIES = """
SELECT vulnerability_id,
       CASE WHEN regexp_matches(title, '^ms\\d{2}-\\d{3}', 'i') THEN 'ms'
            WHEN regexp_matches(title, '^sun patch', 'i') THEN 'sun'
            WHEN regexp_matches(title, 'java[^sS]|jre', 'i') THEN 'java'
            WHEN regexp_matches(title, '^php', 'i') THEN 'php'
            WHEN regexp_matches(title, '^openssl', 'i') THEN 'openssl'
            WHEN regexp_matches(title, '^isc bind', 'i') THEN 'bind'
            WHEN regexp_matches(title, 'apache httpd', 'i') THEN 'apache' END AS category,
       nullif(regexp_extract(title, 'MS\\d{2}-\\d{3}'), '') AS ms_patch,
       CASE WHEN regexp_matches(title, '^sun patch', 'i') THEN title END AS sun_patch
FROM dim_vulnerability
"""

ADVISORY_IDS = """
SELECT vulnerability_id,
       nullif(regexp_extract(title, 'CVE-\\d{4}-\\d{4}'), '') AS cve_id,
       nullif(regexp_extract(title, 'MS\\d{2}-\\d{3}'), '') AS ms_patch
FROM dim_vulnerability
"""

VERSION_COLUMNS = """
       nullif(regexp_extract(proof, '(?s)Vulnerable software installed: (Oracle JRE.*)\\([CD/][^<>]*\\)', 1), '') AS java,
       nullif(regexp_extract(proof, '(?s)Vulnerable version of component.*-- (PHP[^<>]*)', 1), '') AS php,
       nullif(regexp_extract(proof, '(?s)Vulnerable version of component.*-- (OpenSSL[^<>]*)', 1), '') AS openssl,
       nullif(regexp_extract(proof, '(?s)Vulnerable version of product.*-- (BIND[^<>]*)', 1), '') AS bind,
       nullif(regexp_extract(proof, '(?s)Vulnerable version of product.*-- (Apache HTTPD[^<>]*)', 1), '') AS apache
"""


def html_to_text(html: str) -> str:
    out = f"regexp_replace({html}, '(?s)<!--.*?-->', '', 'g')"
    out = f"regexp_replace({out}, '(?is)<script\\b[^>]*>.*?</script\\s*>', '', 'g')"
    out = f"regexp_replace({out}, '(?is)<style\\b[^>]*>.*?</style\\s*>', '', 'g')"
    out = f"regexp_replace({out}, '(?i)</?(?:p|br|div|li|ul|ol|tr|td|h1|h2|h3|h4|h5|h6)\\b[^>]*>', ' ', 'g')"
    out = f"regexp_replace({out}, '</?[A-Za-z][^>]*>', '', 'g')"
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "''"), ("&nbsp;", " "), ("&amp;", "&")):
        out = f"replace({out}, '{entity}', '{char}')"
    out = f"regexp_replace({out}, '\\s+', ' ', 'g')"
    return f"trim({out})"


SOLUTION_TEXT = f"""
WITH latest AS (SELECT vulnerability_id, max(solution_id) AS solution_id FROM dim_solution GROUP BY vulnerability_id)
SELECT l.vulnerability_id, l.solution_id, {html_to_text("s.summary")} AS summary_text
FROM latest l JOIN dim_solution s ON s.solution_id = l.solution_id
"""
