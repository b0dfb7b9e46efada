-- One definition per check id, with its measure list cleaned; repeated ids get none.
SELECT check_id, count(*) > 1 AS repeated,
       CASE WHEN count(*) = 1 THEN any_value(target_sql) END AS target_sql,
       CASE WHEN count(*) = 1 THEN any_value(regexp_replace(formats, '\s+', '', 'g')) END AS formats,
       CASE WHEN count(*) = 1 THEN any_value(report) END AS report,
       CASE WHEN count(*) = 1 THEN any_value(list_filter(list_transform(string_split(measures, ','), lambda m: upper(trim(m))), lambda m: m <> '')) END AS measures
FROM check_catalog GROUP BY check_id
