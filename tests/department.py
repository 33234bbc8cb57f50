"""DuckDB SQL for the daily reports of a department that overrides every default setting."""

from epitally.sql import build_statement

_LARGEST_JURISDICTION_SQL = (
    "(SELECT lhj FROM main.area_zips GROUP BY lhj ORDER BY count(*) DESC, lhj LIMIT 1)"
)

_WIDE_RULES_STATUS_SQL = """coalesce((
    SELECT arg_min(gives_status, rule_id)
    FROM (SELECT *, CASE lab_field WHEN 'resulted_org' THEN resulted_org WHEN 'results' THEN results END AS tested
        FROM lab_rules)
    WHERE rule_set = 'wide' AND if(whole_value, tested = phrase, contains(tested, phrase))
        AND (resulted_org IS NULL OR NOT only_without_organism)), 'Unknown')"""

_LINE_LIST_SQL = """
    SELECT *, case_status AS final_stat
    FROM all_records
    WHERE case_status IN ('Positive', 'Unknown', 'Negative')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY first_name, last_name, dob, left(coalesce(zip, zipcode), 5)
        ORDER BY list_position(['Positive', 'Unknown', 'Negative'], case_status),
            lab_collection_date, feed, incident_id, screening_id, lab_result_date)"""


def department_reports_sql() -> str:
    """Build the daily reports query for the jurisdiction with the most ZIP codes.

    Uses the 'wide' rule set, adds ZIP code to the deduplication key and ranks Unknown above Negative.
    """

    def build_report_sql(report_name: str) -> str:
        reclassify_sql = (
            f"REPLACE ({_WIDE_RULES_STATUS_SQL} AS lab_status) FROM arrived_labs"
        )
        sql = build_statement(report_name).replace("FROM arrived_labs", reclassify_sql)
        return sql.replace("FROM line_list", f"FROM ({_LINE_LIST_SQL})")

    return f"""
        WITH registry_raw AS (FROM registry_raw WHERE trim(lhj, ' ' || chr(9)) = {_LARGEST_JURISDICTION_SQL}),
            area_zips AS (FROM area_zips WHERE lhj = {_LARGEST_JURISDICTION_SQL}),
            area_cities AS (FROM area_cities WHERE lhj = {_LARGEST_JURISDICTION_SQL})
        SELECT * EXCLUDE (figures), figures.*
        FROM (SELECT *, (SELECT t FROM ({build_report_sql("turnaround_stats")}) t) AS figures FROM ({build_report_sql("cases_by_date")}))"""
