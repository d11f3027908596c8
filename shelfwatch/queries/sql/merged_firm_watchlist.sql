-- uses: firm_alias_clusters, firm_watchlist
WITH years AS (
    SELECT cluster_key, cluster_size, initiated_year, count(*) AS recalls,
        count(*) FILTER (is_class_i = 1) AS class_i
    FROM silver_recall JOIN firm_alias_clusters USING (firm_key)
    WHERE initiated_on IS NOT NULL GROUP BY ALL
), latest AS (
    SELECT *, recalls + lag(recalls, 1, 0) OVER firm + lag(recalls, 2, 0) OVER firm AS recalls_rolling_3yr,
        if(recalls_rolling_3yr >= 12,
           if(100 * class_i >= 40 * recalls, 'chronic_high_severity', 'chronic'),
           if(100 * class_i >= 50 * recalls, 'acute_severe', 'watch')) AS firm_flag
    FROM years WINDOW firm AS (PARTITION BY cluster_key ORDER BY initiated_year)
    QUALIFY lead(initiated_year) OVER firm IS NULL
), members AS (
    SELECT cluster_key, arg_min(firm_flag, priority) AS worst_member_flag, min(priority) AS worst
    FROM firm_watchlist JOIN flag_order USING (firm_flag) JOIN firm_alias_clusters USING (firm_key)
    GROUP BY cluster_key
)
SELECT row_number() OVER (ORDER BY priority, recalls_rolling_3yr DESC, cluster_key) AS watch_rank,
    latest.*, worst_member_flag, priority < worst AS escalated
FROM latest JOIN flag_order USING (firm_flag) JOIN members USING (cluster_key)
