SELECT
    uic AS bpuic,
    jahr_annee_anno AS count_year,
    try_cast(regexp_extract(replace(dtv_tjm_tgm, '’', ''), '^ *(\d{1,18}) *$', 1) AS BIGINT)
        AS avg_daily_traffic,
    try_cast(regexp_extract(replace(dwv_tmjo_tfm, '’', ''), '^ *(\d{1,18}) *$', 1) AS BIGINT)
        AS avg_daily_traffic_weekdays,
    try_cast(regexp_extract(replace(dnwv_tmjno_tmgnl, '’', ''), '^ *(\d{1,18}) *$', 1) AS BIGINT)
        AS avg_daily_traffic_weekends
FROM passenger_counts
WHERE uic IS NOT NULL AND jahr_annee_anno IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uic ORDER BY jahr_annee_anno DESC, ord) = 1
